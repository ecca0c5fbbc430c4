"""Small synthetic corpora for tests. All text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows
from trailmark.llm.plans import CORPUS_TABLES
from trailmark.schemas import INT, LONG, STRING, build_struct

DOCUMENT_SCHEMA = build_struct(doc_id=LONG, text=STRING, lang=STRING, source=STRING)
LABEL_SCHEMA = build_struct(doc_id=LONG, label=INT)
BENCHMARK_ITEM_SCHEMA = build_struct(item_id=LONG, text=STRING)

SYLLABLES = {
    "aa": "ka ri to mu sen lo na vi pe dal go ne".split(),
    "bb": "sch ü berg ung zwe ach kei tz pf öl ich rau".split(),
    "cc": "да ми ро ку нет ли во за пе ст чи ёж".split(),
}
BLANK_TEXTS = [None, "", " \t\n"]


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int = 80, language: str = "aa") -> str:
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in words(rng, count, language)
    ).capitalize()


def junk(rng: random.Random, count: int = 80) -> str:
    """Generate low-quality text with excess symbols, all-caps words or a single repeated word."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}###",
            lambda word: f"{word.upper()}!!",
            lambda word: "buy",
        ]
    )
    return " ".join(map(corrupt_word, words(rng, count)))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add columns set to the sentinel "mine", to test name collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches the SQL query's rows, comparing only the columns the query returns."""
    connection = duckdb.connect()
    for table in CORPUS_TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert_same_rows(result.select(expected.columns), expected.fetchall())
