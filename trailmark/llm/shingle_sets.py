"""Distinct shingle sets of a corpus, with an exact prefilter that prunes sets that cannot have a near-duplicate.

A set can reach 80% Jaccard similarity with another only if at most 20% of its shingles are unique to it.
For a typical document, a slice of the hash range 1.5 times that size (30%) is enough to exceed this limit.
Only that slice is counted across the corpus, and the sets it cannot rule out go on to the similarity join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.arrays import (
    sizes_to_offsets,
    unique_per_segment,
    to_list_array,
    mix64,
    run_start_mask,
    split_words,
    segment_sums,
)
from trailmark.llm.frames import row_key, with_text_fields
from trailmark.sources.scratch import materialize, staged

_SHINGLES_PER_BUCKET = 250_000


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return unique_per_segment(*split_words(texts).shingles(width))


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Add ``shingles``: the sorted, distinct 64-bit hashes of every ``width`` consecutive words of ``text``."""
    return with_text_fields(
        docs,
        lambda texts: [to_list_array(*_compute_shingle_sets(texts, width))],
        "shingles array<long>",
    )


def _compute_sketches(texts: pa.Array, width: int, slice_share: float) -> list:
    shingles, offsets = _compute_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    digest_halves = np.column_stack(
        [
            segment_sums(shingles, offsets),
            segment_sums(mix64(shingles.view(np.uint64)).view(np.int64), offsets),
        ]
    )
    digests = [
        pair.tobytes().hex() if size else None
        for pair, size in zip(digest_halves, sizes)
    ]
    in_slice = shingles & 255 < 256 * slice_share
    slice_sizes = segment_sums(in_slice, offsets)
    min_shingles = np.append(shingles, 0)[offsets[:-1]]
    return [
        sizes,
        digests,
        digest_halves[:, 0],
        min_shingles,
        slice_sizes,
        to_list_array(shingles[in_slice], sizes_to_offsets(slice_sizes)),
    ]


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's shingles and set IDs (``holders``) into one row per hash bucket.

    Shingles are deduplicated within the batch so that a frequent one cannot skew its bucket. IDs of sets that
    share a shingle within the batch go in ``known`` and can be sent to any bucket. Only the low 32 bits of
    a shingle are sent: a hash collision makes it look shared, which can only add candidates.
    """
    for batch in batches:
        shingles = batch["slice"].flatten().to_numpy().view(np.uint64)
        if not len(shingles):
            continue
        order = np.argsort(shingles)
        set_ids = np.repeat(
            batch["holder"].to_numpy(), batch["slice"].value_lengths().to_numpy()
        )[order]
        run_starts = np.flatnonzero(run_start_mask(shingles[order]))
        shingles = shingles[order[run_starts]]
        is_shared = np.minimum.reduceat(set_ids, run_starts) != np.maximum.reduceat(
            set_ids, run_starts
        )
        known_set_ids = set_ids[
            np.repeat(is_shared, np.diff(run_starts, append=len(set_ids)))
        ]

        bucket_ids = ((shingles >> 32) * np.uint64(buckets) >> 32).view(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
        columns = {
            "bucket": bucket_ids[offsets[:-1]],
            "shingles": to_list_array(shingles.astype(np.int32), offsets),
            "holders": to_list_array(
                np.where(is_shared, 0, set_ids[run_starts]), offsets
            ),
            "known": to_list_array(
                known_set_ids,
                np.linspace(0, len(known_set_ids), len(offsets)).astype(np.int32),
            ),
        }
        yield pa.record_batch(columns)


def _find_sets_sharing_shingles(bucket: pa.Table) -> pa.Table:
    """Emit each set's ID (``holder``) at least once for every shingle it shares with another set."""
    shingles, set_ids, known_set_ids = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "holders", "known")
    )
    order = np.argsort(shingles)
    set_ids = set_ids[order]
    run_starts = np.flatnonzero(run_start_mask(shingles[order]))
    is_shared = np.minimum.reduceat(set_ids, run_starts) != np.maximum.reduceat(
        set_ids, run_starts
    )
    matched_set_ids = set_ids[
        np.repeat(is_shared, np.diff(run_starts, append=len(set_ids)))
    ]
    return pa.table({"holder": np.concatenate([matched_set_ids, known_set_ids])})


def build_shingle_tables(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize two tables: all documents, and the distinct sets that may reach ``percent`` similarity with another.

    The first has ``doc_id``, the row ``key``, ``n_shingles`` and the 128-bit ``digest`` of the shingle set
    (null if the set is empty). The second has ``digest``, ``n_shingles``, the minimum shingle (``least``)
    and the ``key`` of one representative row.
    """
    kernel = partial(
        _compute_sketches, width=width, slice_share=1.5 * (100 - percent) / 100
    )
    sketch_schema = "n_shingles long, digest string, holder long, least long, n_sliced long, slice array<long>"
    sketched_docs_df = with_text_fields(
        docs.select("doc_id", "text", row_key().alias("key")), kernel, sketch_schema
    )
    with staged(sketched_docs_df.drop("text")) as sketches_df:
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(
            4 * n_partitions,
            (sketches_df.agg(F.sum("n_sliced")).first()[0] or 0)
            // _SHINGLES_PER_BUCKET,
        )
        bucketed_df = sketches_df.select("holder", "slice").mapInArrow(
            partial(_partition_shingles, buckets=n_buckets),
            "bucket long, shingles array<int>, holders array<long>, known array<long>",
        )
        shared_counts_df = (
            bucketed_df.groupBy("bucket")
            .applyInArrow(_find_sets_sharing_shingles, "holder long")
            .groupBy("holder")
            .count()
        )

        set_columns = ("key", "holder", "n_shingles", "least", "n_sliced")
        sets_df = (
            sketches_df.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(*[F.min(name).alias(name) for name in set_columns])
        )
        n_unshared = F.col("n_sliced") - F.zeroifnull("count")
        candidates_df = sets_df.join(shared_counts_df, "holder", "left").filter(
            100 * n_unshared <= (100 - percent) * F.col("n_shingles")
        )
        return (
            materialize(sketches_df.select("doc_id", "key", "n_shingles", "digest")),
            materialize(candidates_df.select("digest", "n_shingles", "least", "key")),
        )
