"""Detect benchmark passages in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A
document span that meets the containment threshold must include one of the first few shingles, called
the prefix. For full containment, the prefix is just the rarest shingle. Only prefixes are joined. Each
match aligns the window with the document; if the window is in bounds, it is verified against the words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Document texts
are never shuffled, and the benchmark can be of any size. Matches are tracked per distinct text, so
within each task a group of duplicates adds no more shuffle data than a single copy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.arrays import (
    NOT_ALPHANUMERIC,
    WordBatch,
    to_list_array,
    slices,
    split_words,
)
from trailmark.llm.frames import text_or_empty, join_lookup_table, with_text_fields
from trailmark.operators.joins import lookup_join
from trailmark.sources.scratch import materialize

# The bitmap filter uses 512 bits per shingle up to this cap. Beyond it, more false positives reach the join.
_MAX_SIEVE_BITS = 1 << 28
_SIGHTINGS = "n_words long, sightings array<struct<shingle long, place long, lead int, context array<string>>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark passages and flagging a document as contaminated."""

    window_words: int = 13
    shingle_words: int = 3
    # Percentage of a window's shingles that must match at the same position. At 100, every word must match.
    containment_percent: int = 100
    contaminated_percent: int = 5

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.containment_percent <= 100
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment must lie above 0 and up to 100"
            )


@dataclass(frozen=True)
class _ShingleBitmapFilter:
    """A bounded-size bitmap for shingle membership tests, with no false negatives and few false positives."""

    widths: tuple[int, ...]
    bits: np.ndarray

    def sift(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the shingles that pass the filter, their text indices and their word positions."""
        for width in self.widths:
            shingles, offsets = words.shingles(width)
            match_idx = np.flatnonzero(
                self.bits[(shingles >> 6) & (len(self.bits) - 1)] >> (shingles & 63) & 1
            )
            text_idx = np.searchsorted(offsets, match_idx, side="right") - 1
            yield shingles[match_idx], text_idx, match_idx - offsets[text_idx]


def _build_bitmap_filter(shingles: DataFrame) -> _ShingleBitmapFilter:
    count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
    bits = np.zeros(min(512 << count.bit_length(), _MAX_SIEVE_BITS) // 64, np.int64)
    bucket = F.shiftright("shingle", 6).bitwiseAND(len(bits) - 1).alias("cell")
    bucket_masks = (
        shingles.groupBy(bucket)
        .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
        .toArrow()
    )
    bits[bucket_masks["cell"].to_numpy()] = bucket_masks["bits"].to_numpy()
    return _ShingleBitmapFilter(tuple(sorted(widths)), bits)


def _compute_item_shingles(texts: pa.Array, width: int) -> list:
    words = split_words(texts, NOT_ALPHANUMERIC)
    return [
        list(map(words.spell, words.bounds[:-1], words.bounds[1:])),
        to_list_array(*words.shingles(width)),
    ]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], sieve: _ShingleBitmapFilter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"], 1 << 20):
            for shingles, _, _ in sieve.sift(split_words(texts, NOT_ALPHANUMERIC)):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)), ["shingle", "count"]
                )


def _text_key() -> Column:
    """Return a 128-bit content hash, so duplicate texts share a join key regardless of their IDs."""
    return F.md5(text_or_empty())


def _find_candidate_shingles(
    texts: pa.Array, sieve: _ShingleBitmapFilter, rule: OverlapConfig
) -> list:
    """Return each text's word count and the shingles that pass the filter, with enough context to verify a window.

    A shingle narrower than ``rule.shingle_words`` is an entire benchmark item. It may be a very common word,
    so it carries no surrounding context. For duplicate texts, only the first occurrence emits shingles.
    """
    encoded_texts = texts.dictionary_encode()
    text_ids = encoded_texts.indices.to_numpy()
    first_rows = np.unique(text_ids, return_index=True)[1].tolist()
    words = split_words(encoded_texts.dictionary, NOT_ALPHANUMERIC)
    candidates = [[] for _ in range(len(texts))]
    for width, matches in zip(sieve.widths, sieve.sift(words)):
        window_size = rule.window_words if width == rule.shingle_words else width
        for shingle, text_id, position in zip(*(values.tolist() for values in matches)):
            n_preceding = min(position, window_size - width)
            word_idx = words.bounds[text_id] + position
            context = words.spell(
                word_idx - n_preceding,
                min(word_idx + window_size, words.bounds[text_id + 1]),
            )
            candidates[first_rows[text_id]].append(
                (shingle, position, n_preceding, context)
            )
    return [np.diff(words.bounds)[text_ids], candidates]


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapConfig) -> DataFrame:
    """Return each benchmark item's distinct windows with their ``words``, ``shingles`` and shingle ``width``."""
    kernel = partial(_compute_item_shingles, width=rule.shingle_words)
    items = with_text_fields(
        benchmark.select("item_id", "text"),
        kernel,
        "words array<string>, shingles array<long>",
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - rule.window_words + 1, F.lit(1))
    )

    def slice_window(start: Column) -> Column:
        shingles = F.slice(
            "shingles", start, rule.window_words - rule.shingle_words + 1
        )
        return F.struct(
            F.slice("words", start, rule.window_words).alias("words"),
            shingles.alias("shingles"),
        )

    item_id = F.col("item_id").cast("string").alias("item_id")
    windows = (
        items.filter("size(words) > 0")
        .select(item_id, F.inline(F.transform(starts, slice_window)))
        .distinct()
    )
    window_key = F.unhex(F.md5(F.array_join("words", " ")))
    return materialize(
        windows.withColumns(
            {"window": window_key, "width": F.expr("size(words) - size(shingles) + 1")}
        )
    )


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, rule: OverlapConfig
) -> DataFrame:
    """Select the rarest shingles of each distinct window, one more than the number of mismatches allowed."""
    min_matches = F.expr(f"(size(shingles) * {rule.containment_percent} + 99) div 100")
    window_shingles = windows.dropDuplicates(["window"]).select(
        "window",
        "words",
        "width",
        min_matches.alias("needed"),
        (F.size("shingles") - min_matches + 1).alias("prefix_length"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    counter = partial(
        _count_shingles,
        sieve=_build_bitmap_filter(
            window_shingles.select("shingle", "width").distinct()
        ),
    )
    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    counts = (
        texts.mapInArrow(counter, "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "shingle", "offset"
        )
    )
    ranked = window_shingles.join(counts, "shingle", "left").withColumn("rank", rank)
    return materialize(
        ranked.filter("rank <= prefix_length").drop("rank", "prefix_length", "count")
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document word counts, verified window occurrences per text ``key``, and the window-to-item mapping."""
    windows = _build_benchmark_windows(benchmark, rule)
    prefixes = _select_prefix_shingles(docs, windows, rule)
    kernel = partial(
        _find_candidate_shingles, sieve=_build_bitmap_filter(prefixes), rule=rule
    )
    keyed_docs = docs.select("doc_id", "text", _text_key().alias("key"))
    doc_shingles = materialize(
        with_text_fields(keyed_docs, kernel, _SIGHTINGS).drop("text")
    )

    candidates = lookup_join(
        doc_shingles.select("key", "n_words", F.inline("sightings")),
        prefixes,
        ["shingle"],
    )
    aligned = candidates.withColumns(
        {
            "start": F.expr("place - offset"),
            "stop": F.expr("place - offset + size(words)"),
        }
    )
    in_bounds = F.expr("size(words) <= n_words AND start >= 0 AND stop <= n_words")
    matching_positions = F.filter(
        F.sequence(F.lit(1), F.expr("size(words) - width + 1")),
        lambda pos: F.slice("words", pos, "width")
        == F.slice("context", pos + F.expr("lead - offset"), "width"),
    )
    verified = aligned.filter(
        F.when(in_bounds, F.size(matching_positions) >= F.col("needed"))
    )
    occurrences = materialize(
        verified.select("key", "window", "start", "stop").distinct()
    )
    return (
        doc_shingles.drop("sightings"),
        occurrences,
        windows.select("window", "item_id"),
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every window occurrence: ``doc_id``, ``item_id`` as a string, and the word range ``[start, stop)``."""
    doc_sizes, occurrences, window_items = _search(docs, benchmark, rule)
    doc_occurrences = lookup_join(
        doc_sizes.select("doc_id", "key").distinct(), occurrences, ["key"]
    )
    return lookup_join(doc_occurrences, window_items, ["window"]).select(
        "doc_id", "item_id", "start", "stop"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row of contamination metrics per row of ``docs``.

    The columns are ``doc_id``, ``key`` (the text hash), ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.
    ``n_hit`` counts each word covered by any occurrence once, and ``item_ids`` is sorted as strings.

    ``benchmark`` must have ``item_id`` and ``text``. An item shorter than a window is treated as one window.
    Null or empty text has no words in either input. An item with a null ID counts toward ``n_hit`` but is
    not listed. Duplicate documents get identical rows, duplicate items count once, and other columns are ignored.
    """
    doc_sizes, occurrences, window_items = _search(docs, benchmark, rule)
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding_rows)),
        F.lit(0),
    )
    hit_counts = (
        occurrences.withColumn("fresh", newly_covered)
        .groupBy("key")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    matched_items = lookup_join(
        occurrences.select("key", "window").distinct(), window_items, ["window"]
    )
    items_by_key = matched_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    report = lookup_join(
        doc_sizes, materialize(hit_counts.join(items_by_key, "key")), ["key"], "left"
    ).fillna({"n_hit": 0})
    return report.selectExpr(
        "doc_id",
        "key",
        "n_words",
        "n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"n_hit > 0 AND 100 * n_hit >= {rule.contaminated_percent} * n_words AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, preserving all columns."""
    contaminated_keys = (
        build_contamination_report(docs, benchmark, rule)
        .filter("contaminated")
        .select("key")
        .distinct()
    )
    return join_lookup_table(
        docs, _text_key(), materialize(contaminated_keys), "left_anti"
    )
