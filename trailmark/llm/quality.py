"""Document quality scores learned from pairwise preferences.

The Bradley-Terry model assigns each document a strength, here a linear function of its text features.
The log-odds that one document is preferred to another equal the difference in strength. Strengths only
rank documents; the rejection threshold is a quantile of the strengths across the corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.columns import hash_to_unit_interval
from trailmark.llm.arrays import (
    sizes_to_offsets,
    unique_per_segment,
    run_start_mask,
    split_words,
    segment_sums,
)
from trailmark.llm.frames import with_text_fields
from trailmark.llm.numerics import fit_linear, logistic_loss
from trailmark.llm.training import (
    balanced_sample,
    count_rows_by_label,
    to_matrix,
    join_document_text,
)
from trailmark.operators.joins import skew_join
from trailmark.sources.scratch import materialize, staged

# Score of a document whose strength equals the strength threshold.
SCORE_THRESHOLD = 0.3

# Each class yields one text statistic: the fraction of the text's bytes that belong to it.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*@^~",
    "layout": b"|<>[]{}=_/\\",
    "line_breaks": b"\n",
}
WORD_STAT_NAMES = (
    "brevity",
    "short_words",
    "long_words",
    "stutter",
    "repeated_words",
    "repeated_trigrams",
)
TEXT_STAT_NAMES = (*BYTE_CLASSES, *WORD_STAT_NAMES)
# Each text statistic lies in [0, 1], and strength is piecewise linear in it with these knots.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 1])
# Quantiles are exact over binned strengths. Binning bounds the size of the histogram collected to the driver.
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 128.0


def compute_text_stats(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``TEXT_STAT_NAMES``."""
    class_masks = np.array(
        [
            np.isin(np.arange(256), list(byte_class))
            for byte_class in BYTE_CLASSES.values()
        ],
        float,
    )
    encoded = texts.cast(pa.large_binary()).to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    byte_fractions = (
        histograms @ class_masks.T / np.maximum(histograms.sum(axis=1), 1)[:, None]
    )

    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    repeats_previous = ~run_start_mask(words.hashes)
    repeats_previous[sizes_to_offsets(word_counts[word_counts > 0])[:-1]] = False
    stat_counts = [
        segment_sums(mask, words.bounds)
        for mask in (word_lengths <= 3, word_lengths > 20, repeats_previous)
    ]
    for hashes, offsets in ((words.hashes, words.bounds), words.shingles(3)):
        stat_counts.append(
            np.diff(offsets) - np.diff(unique_per_segment(hashes, offsets)[1])
        )
    return np.column_stack(
        [
            byte_fractions,
            1 / np.sqrt(1 + word_counts),
            *(stat_counts / np.maximum(word_counts, 1)),
        ]
    )


def _piecewise_linear_features(text_stats: np.ndarray) -> np.ndarray:
    ramps = np.clip((text_stats[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    return ramps.reshape(-1, len(TEXT_STAT_NAMES) * (len(_KNOTS) - 1))


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> list:
        return [
            np.clip(
                (
                    _piecewise_linear_features(compute_text_stats(texts)) * self.weights
                ).sum(axis=1),
                -_MAX_STRENGTH,
                _MAX_STRENGTH,
            )
        ]


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 8000, opponents: int = 4
) -> DataFrame:
    """Build pairs of a ``winner`` (``label`` 1) and a ``loser`` (``label`` 0) from at most ``max_examples`` documents.

    The two classes are shuffled and paired round-robin for ``opponents`` rounds, so every sampled
    document is used and the number of pairs is linear, not quadratic, in the sample size.
    """
    class_index = (
        F.row_number().over(Window.partitionBy("label").orderBy("priority", "doc_id"))
        - 1
    )
    indexed_df = materialize(
        balanced_sample(labels, max_examples).select(
            "doc_id", "label", class_index.alias("seat")
        )
    )
    class_sizes = count_rows_by_label(indexed_df)
    max_class_size = max(class_sizes.values(), default=0)
    round_index = F.expr(f"id div {max(max_class_size, 1)}")
    position = F.col("id") % max(max_class_size, 1)
    pairs_df = labels.sparkSession.range(max_class_size * opponents).select(
        (position % class_sizes.get(1, 1)).alias("winner_seat"),
        ((position + round_index) % class_sizes.get(0, 1)).alias("loser_seat"),
    )
    for label, side in enumerate(("loser", "winner")):
        class_df = indexed_df.filter(F.col("label") == label).selectExpr(
            f"seat AS {side}_seat", f"doc_id AS {side}"
        )
        pairs_df = pairs_df.join(F.broadcast(class_df), f"{side}_seat")
    return pairs_df.select("winner", "loser")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` document IDs.

    Minimizes logistic loss on the difference between the two texts' features. Pairs that reference a
    missing document are ignored. With no pairs, all documents get the same strength.
    """
    pairs_df = preferences.select("winner", "loser").dropna()
    sample_key = hash_to_unit_interval("winner", "loser")
    sample_df = (
        pairs_df.filter(sample_key * pairs_df.count() < 2 * max_pairs)
        .orderBy(sample_key, "winner", "loser")
        .limit(max_pairs)
    )
    with staged(sample_df) as staged_df:
        texts_df = join_document_text(
            staged_df.select(
                F.explode(F.array("winner", "loser")).alias("doc_id")
            ).distinct(),
            docs,
        )
        stats_df = with_text_fields(
            texts_df,
            lambda texts: [list(compute_text_stats(texts))],
            "traits array<double>",
        )
        stats_table = stats_df.select("doc_id", "traits").toArrow()
        pairs = sorted(staged_df.collect())

    features = _piecewise_linear_features(
        to_matrix(stats_table["traits"], len(TEXT_STAT_NAMES))
    ).astype(np.float32)
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(stats_table["doc_id"].to_pylist())
    }
    row_pairs = [
        (row_by_id[winner], row_by_id[loser])
        for winner, loser in pairs
        if winner in row_by_id and loser in row_by_id
    ]
    winners, losers = np.array(row_pairs, int).reshape(-1, 2).T
    return Ranker(
        fit_linear(features[winners] - features[losers], 1.0, logistic_loss, penalty)
    )


def with_strength(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add ``strength``, computed from the full ``text`` without a shuffle. Null is treated as empty; identical texts tie."""
    return with_text_fields(docs, ranker.strengths, "strength double")


def _strength_histogram(strengths: DataFrame, *keys: str) -> pa.Table:
    bin_index = F.floor(F.col("strength") * _BINS_PER_UNIT).alias("step")
    return strengths.groupBy(bin_index, *keys).count().toArrow().sort_by("step")


def _histogram_threshold(
    bins: np.ndarray, counts: np.ndarray, fraction: float
) -> float:
    """Return the strength midway between the lowest ``fraction`` of a histogram and the rest. Ties fall above it."""
    first_kept_index = np.searchsorted(
        np.cumsum(counts), round(fraction * counts.sum()), side="right"
    )
    if first_kept_index == len(bins):
        return float(bins.max(initial=0)) / _BINS_PER_UNIT + 1
    lower_bins = bins[bins < bins[first_kept_index]]
    lower_edge = lower_bins[-1] + 1 if len(lower_bins) else bins[0] - 2 * _BINS_PER_UNIT
    return float(lower_edge + bins[first_kept_index]) / 2 / _BINS_PER_UNIT


def quantile_threshold(strengths: DataFrame, fraction: float) -> float:
    """Return the ``strength`` threshold with ``fraction`` of the rows below it. Rows tied at the quantile fall above it."""
    histogram = _strength_histogram(strengths)
    return _histogram_threshold(
        histogram["step"].to_numpy(), histogram["count"].to_numpy(), fraction
    )


def estimate_low_quality_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of the corpus that would get ``label`` 0. Return 0 unless both labels are present.

    The labelled sample need not match the class balance of the corpus. It provides the true and false
    positive rates at a trial threshold, which are used to adjust the fraction of the corpus below it.
    """
    label_histogram = _strength_histogram(
        skew_join(strengths.select("doc_id", "strength"), labels, ["doc_id"]), "label"
    )
    bins = label_histogram["step"].to_numpy()
    counts = label_histogram["count"].to_numpy()
    is_low_quality = label_histogram["label"].to_numpy() == 0
    if is_low_quality.all() or not is_low_quality.any():
        return 0.0
    sample_fraction = np.average(is_low_quality, weights=counts)
    trial_threshold = (
        _histogram_threshold(bins, counts, sample_fraction) * _BINS_PER_UNIT
    )
    tpr, fpr = (
        np.average(bins[mask] < trial_threshold, weights=counts[mask])
        for mask in (is_low_quality, ~is_low_quality)
    )
    if tpr <= fpr:
        return float(sample_fraction)
    corpus_histogram = _strength_histogram(strengths)
    fraction_below = np.average(
        corpus_histogram["step"].to_numpy() < trial_threshold,
        weights=corpus_histogram["count"].to_numpy(),
    )
    return float(np.clip((fraction_below - fpr) / (tpr - fpr), 0, 1))


def with_quality_prediction(strengths: DataFrame, threshold: float) -> DataFrame:
    """Add ``score``, in [0, 1], and ``predicted``, which is 1 at or above the strength ``threshold`` and 0 otherwise.

    The score is the probability of being preferred to a fixed reference document, whose strength is
    chosen so that a document exactly at ``threshold`` scores ``SCORE_THRESHOLD``.
    """
    reference_strength = threshold + math.log(1 / SCORE_THRESHOLD - 1)
    score = F.round(1 / (1 + F.exp(reference_strength - F.col("strength"))), 6)
    return strengths.withColumns(
        {"score": score, "predicted": (score >= SCORE_THRESHOLD).cast("int")}
    )
