"""Tests that operators returning input rows preserve pass-through columns with unusual names and types."""

import os
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    LABEL_SCHEMA,
    BLANK_TEXTS,
    junk,
    prose,
)
from trailmark.llm import (
    decontamination,
    extraction,
    jaccard,
    language,
    mixing,
    quality,
    rules,
    tokens,
    toxicity,
)
from trailmark.llm.plans import TOKENIZER_FILE
from trailmark.sources.scratch import materialize

EXTRA_COLUMNS = {
    "`crawl.url`": "'dotted'",
    "`two words`": "'spaced'",
    "`back``tick`": "'quoted'",
    "KEY": "map('a', 1)",
    "Row": "struct(1 AS text)",
    "Doc": "X'FF00'",
    "label": "parse_json('[1]')",
    "_Fields": "array(1.5D)",
    "_key_hash": "'hashed'",
}


def make_labels_df(docs: DataFrame) -> DataFrame:
    return make_df(
        docs.sparkSession, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(20)]
    )


def identified(docs: DataFrame) -> DataFrame:
    return language.identify_language(docs, language.fit_language_model(docs))


def counted(docs: DataFrame) -> DataFrame:
    return tokens.with_prefix_counts(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def ranked(docs: DataFrame) -> DataFrame:
    strengths = quality.with_strength(
        docs,
        quality.fit_ranker(docs, quality.preferences_from_labels(make_labels_df(docs))),
    )
    low_quality_fraction = quality.estimate_low_quality_fraction(
        strengths, make_labels_df(docs)
    )
    return quality.with_quality_prediction(
        strengths, quality.quantile_threshold(strengths, low_quality_fraction)
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    return jaccard.drop_near_duplicates(docs)


def decontaminated(docs: DataFrame) -> DataFrame:
    return decontamination.drop_contaminated(
        docs, make_df(docs.sparkSession, BENCHMARK_ITEM_SCHEMA, [(0, "buy buy")])
    )


def mixed(docs: DataFrame) -> DataFrame:
    schedules = mixing.assign_schedules_round_robin(docs, [(1, 2)])
    return mixing.build_training_order(
        mixing.plan_curriculum(mixing.with_word_count(docs), schedules)
    )


def screened(docs: DataFrame) -> DataFrame:
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, make_labels_df(docs))
    )


def ruled(docs: DataFrame) -> DataFrame:
    signals = rules.with_signals(docs)
    return rules.apply_cutoffs(
        signals, rules.certify_cutoffs(signals, make_labels_df(docs))
    )


def extracted(docs: DataFrame) -> DataFrame:
    pages = docs.withColumn("html", F.concat(F.lit("<nav>Home</nav><article>"), "text"))
    return extraction.extract_main_text(
        pages, extraction.fit_extractor(extraction.label_by_markup(pages))
    )


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    rng = random.Random(0)
    texts = [
        prose(rng) if doc_id % 2 else junk(rng) for doc_id in range(20)
    ] + BLANK_TEXTS
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    base_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[1], (None,)]).coalesce(1)
    return materialize(
        base_df.selectExpr(
            "*", *[f"{value} AS {name}" for name, value in EXTRA_COLUMNS.items()]
        )
    )


@pytest.mark.parametrize(
    "operator",
    [
        identified,
        counted,
        ranked,
        deduplicated,
        decontaminated,
        mixed,
        screened,
        ruled,
        extracted,
    ],
)
def test_operator_preserves_extra_columns(docs, operator):
    extra_columns_json = F.to_json(F.struct(*map(F.expr, EXTRA_COLUMNS)))
    assert_same_rows(
        materialize(operator(docs)).select(extra_columns_json).distinct(),
        docs.select(extra_columns_json).distinct().collect(),
    )
