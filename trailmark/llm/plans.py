"""Predefined queries over a directory of corpus tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that train on labels exclude one fold of the documents from training and flag it as ``held_out``, so
accuracy can be measured from the result. ``plans_sql`` defines the exact results in DuckDB SQL.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    quality,
    rules,
    tokens,
    toxicity,
)
from trailmark.llm.frames import text_or_empty
from trailmark.llm.training import clean_binary_labels, in_fold
from trailmark.session import repartition_if_small
from trailmark.sources.scratch import materialize

CORPUS_TABLES = ("documents", "labels", "benchmark", "pages")

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Source weights at the start, middle and end of training, averaging 5, 2 and 1. The first schedule
# increases, the second is constant and the third decreases.
SCHEDULES = ((3.0, 5.0, 7.0), (2.0, 2.0, 2.0), (1.5, 1.0, 0.5))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    held_out = in_fold(4, 2)
    model = language.fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the number of its characters that fit in the context window."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.with_prefix_counts(
        _read_documents(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        tokens.token_count().alias("n_tokens"),
        (tokens.token_count() > CONTEXT_TOKENS).alias("over_limit"),
        tokens.max_chars_within_budget(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on 80% of the labels."""
    held_out = in_fold(5, 0)
    docs = _read_documents(spark, data_dir)
    labels = materialize(
        clean_binary_labels(
            read_table(spark, data_dir, "labels").filter(~held_out), "quality"
        )
    )
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    strengths = materialize(
        quality.with_strength(docs, ranker).select("doc_id", "strength")
    )
    predictions = quality.with_quality_prediction(
        strengths,
        quality.quantile_threshold(
            strengths, quality.estimate_low_quality_fraction(strengths, labels)
        ),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near-duplicates."""
    return jaccard.near_duplicates(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and with which items."""
    report = decontamination.build_contamination_report(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum takes from each document, ordered by first draw position."""
    word_counts = materialize(
        mixing.with_word_count(_read_documents(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    curriculum = mixing.plan_curriculum(
        word_counts, mixing.assign_schedules_round_robin(word_counts, SCHEDULES)
    )
    summary = curriculum.withColumns(
        {"n_draws": F.size("draws"), "first_position": F.array_min("draws.position")}
    )
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "n_draws",
        "first_position",
    )
    return summary.select(*columns).orderBy(
        F.asc_nulls_last("first_position"), "doc_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    held_out = in_fold(4, 2)
    docs = _read_documents(spark, data_dir)
    labels = materialize(
        clean_binary_labels(
            read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
        )
    )
    predictions = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_sentences"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the quality rules, using cutoffs certified per language."""
    signals = materialize(
        rules.with_signals(
            _read_documents(spark, data_dir).select("doc_id", "lang", "text")
        ).drop("text")
    )
    cutoffs = rules.certify_cutoffs(
        signals, clean_binary_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.apply_cutoffs(signals, cutoffs).select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )
