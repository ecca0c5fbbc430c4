"""Test that Timeline matches a sequential scan of each key's sorted rows, regardless of how keys are chunked."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows
from trailmark.operators.timeline import (
    CHUNK_ROWS_SETTING,
    WEIGHT_COLUMN,
    RateWindow,
    Timeline,
)
from trailmark.schemas import LONG, STRING, build_struct

ROW_SCHEMA = build_struct(key=STRING, timestamp=LONG, event_id=LONG)
TIMELINE = Timeline(("key",))
RATE = RateWindow(bucket_ms=10, earlier_buckets=3)


def make_skewed_rows() -> list[tuple]:
    """Generate rows for many small keys, one skewed key with most of the rows, and one key with a single timestamp."""
    rng = random.Random(1)
    rows = [(f"short{rng.randrange(30)}", rng.randint(-500, 500)) for _ in range(200)]
    rows += [("long", rng.choice([7, rng.randint(-2000, 2000)])) for _ in range(900)]
    rows += [("flood", 42)] * 300
    rng.shuffle(rows)
    return [
        (key, timestamp, index - 700) for index, (key, timestamp) in enumerate(rows)
    ]


def get_preceding_rows(rows: list[tuple], row: tuple) -> list[tuple]:
    return sorted(other for other in rows if other[0] == row[0] and other < row)


def expected_look_back(
    rows: list[tuple], target_rows: list[tuple], depth: int
) -> list[tuple]:
    results = []
    for row in target_rows:
        preceding = get_preceding_rows(rows, row)
        recent_count = sum(other[1] // 10 >= row[1] // 10 - 3 for other in preceding)
        results.append(
            (
                row[2],
                [
                    other[2]
                    for other in preceding[
                        len(preceding) - min(depth, len(preceding)) :
                    ]
                ],
                recent_count,
            )
        )
    return results


def look_back(df, depth: int):
    def add_preceding_ids(chunked_df, window):
        window_ids = F.collect_list("event_id").over(window.rowsBetween(-depth, 0))
        return chunked_df.withColumn(
            "earlier", F.array_remove(window_ids, F.col("event_id"))
        )

    return TIMELINE.look_back(df, depth, add_preceding_ids, RATE)


@pytest.mark.parametrize(
    ("piece_rows", "depth"), [(10**6, 3), (1, 1), (12, 0), (12, 30), (100, 2), (100, 9)]
)
def test_look_back_is_exact_for_any_chunk_size(spark, piece_rows, depth):
    session = spark.newSession()
    rows = make_skewed_rows()
    session.conf.set(CHUNK_ROWS_SETTING, piece_rows)
    result_df = look_back(make_df(session, ROW_SCHEMA, rows), depth)
    assert result_df.columns == [*ROW_SCHEMA.names, "earlier", "recent_rows"]
    assert_same_rows(
        result_df.select("event_id", "earlier", "recent_rows"),
        expected_look_back(rows, rows, depth),
    )


def test_input_is_sampled_only_if_row_count_bound_allows_skew(cramped):
    failing_df = cramped.range(10**6).selectExpr(
        "'a' AS key", "id AS timestamp", "id div 0 AS event_id"
    )
    assert TIMELINE.of_at_most(23).long_keys(failing_df) is None
    rows = make_skewed_rows()
    chunked_df = TIMELINE.of_at_most(len(rows)).with_piece(
        make_df(cramped, ROW_SCHEMA, rows), "piece"
    )
    assert chunked_df.filter("key = 'long'").select("piece").distinct().count() > 10


def test_running_max_propagates_across_chunks(cramped):
    rows = make_skewed_rows()
    sparse_value = F.when(
        F.col("event_id") % 97 == 0, F.struct("timestamp", "event_id")
    )
    non_null_rows = [row for row in rows if row[2] % 97 == 0]
    max_rows = [
        max(
            (other for other in non_null_rows if other[0] == row[0] and other <= row),
            default=None,
        )
        for row in rows
    ]
    result_df = TIMELINE.running_max(
        make_df(cramped, ROW_SCHEMA, rows), "last", sparse_value
    ).select("event_id", "last.event_id")
    assert_same_rows(
        result_df,
        [(row[2], max_row and max_row[2]) for row, max_row in zip(rows, max_rows)],
    )


def test_chunking_skewed_key_scans_input_once_and_writes_no_files(cramped):
    rows_read = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows = make_skewed_rows()
    result_df = TIMELINE.look_back(
        make_df(cramped, ROW_SCHEMA, rows).mapInArrow(count_rows, ROW_SCHEMA),
        3,
        lambda df, _: df,
    )
    assert (
        rows_read.value == len(rows)
        and result_df.inputFiles() == []
        and result_df.count() == len(rows)
    )


def test_look_back_with_context_matches_full_history(cramped):
    rows = make_skewed_rows()
    past_rows = [row for row in rows if row[1:] < (42, 0)]
    new_rows = [row for row in rows if row[1:] >= (42, 0)]
    context_df = TIMELINE.context(make_df(cramped, ROW_SCHEMA, past_rows), 4, RATE)
    assert context_df.groupBy("key").count().agg(F.max("count")).first()[0] <= 4 + 4

    combined_df = context_df.unionByName(
        make_df(cramped, ROW_SCHEMA, new_rows).withColumn(WEIGHT_COLUMN, F.lit(1))
    )
    result_df = look_back(combined_df, 4).filter("(timestamp, event_id) >= (42L, 0L)")
    assert_same_rows(
        result_df.select("event_id", "earlier", "recent_rows"),
        expected_look_back(rows, new_rows, 4),
    )


def test_skewed_key_with_single_timestamp_is_split_across_window_partitions(spark):
    skewed_df = spark.range(400_000).selectExpr(
        "'flood' AS key", "0L AS timestamp", "id AS event_id"
    )
    numbered_df = TIMELINE.look_back(
        skewed_df,
        10,
        lambda df, window: df.withColumn("n", F.row_number().over(window)),
    )
    row_count, max_window_size = numbered_df.agg(F.count("*"), F.max("n")).first()
    assert row_count == 400_000 and max_window_size < 40_000


def test_look_back_scales_to_thousands_of_chunks(spark):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, 10)
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    df = session.range(60_000).selectExpr(
        "'long' AS key", "id AS timestamp", "id AS event_id"
    )
    mismatch_condition = "get(earlier, 0) != event_id - 1 OR recent_rows != least(timestamp, 30 + timestamp % 10)"
    assert tuple(
        look_back(df, 1)
        .agg(F.count("*"), F.count_if(F.expr(mismatch_condition)))
        .first()
    ) == (60_000, 0)


def test_detects_skewed_keys(spark, cramped):
    assert TIMELINE.long_keys(make_df(spark, ROW_SCHEMA, make_skewed_rows())) is None
    assert_same_rows(
        TIMELINE.long_keys(make_df(cramped, ROW_SCHEMA, make_skewed_rows())),
        [("long",), ("flood",)],
    )
