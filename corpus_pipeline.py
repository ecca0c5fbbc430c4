"""Corpus pipeline: quality filtering, language filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the
last only filters rows and leaves all columns unchanged. Empty input produces empty output at every stage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import decontamination, jaccard, language, mixing, quality
from trailmark.llm.plans import SCHEDULES, read_table
from trailmark.llm.training import clean_binary_labels
from trailmark.session import repartition_if_small
from trailmark.sources.scratch import materialize

# The predicted language must score higher than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def _filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Score each text and filter on ``condition``. Input columns are nested in a struct to avoid name collisions."""
    return (
        score_fn(repartition_if_small(docs).select("text", F.struct("*").alias("doc")))
        .filter(condition)
        .select("doc.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring documents, using the low-quality fraction estimated from the labels.

    All documents are kept unless both label classes are present.
    """
    labels = materialize(
        clean_binary_labels(read_table(spark, sf_dir, "labels"), "quality")
    )
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    strengths = materialize(
        quality.with_strength(repartition_if_small(docs), ranker).select(
            "doc_id", "strength"
        )
    )
    threshold = quality.quantile_threshold(
        strengths, quality.estimate_low_quality_fraction(strengths, labels)
    )
    is_high_quality = F.col("predicted") == 1
    return _filter_documents(
        docs,
        lambda df: quality.with_quality_prediction(
            quality.with_strength(df, ranker), threshold
        ),
        is_high_quality,
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language. Keep all if no document has a language label."""
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    return _filter_documents(
        docs,
        lambda df: language.identify_language(df, model),
        F.col("score") > MIN_LANGUAGE_SCORE,
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the smallest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the curriculum, in training order. Documents with no words are omitted."""
    schedules = mixing.assign_schedules_round_robin(docs, SCHEDULES)
    return mixing.build_training_order(
        mixing.plan_curriculum(mixing.with_word_count(docs), schedules)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
