import gzip
import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_START, column, event, make_df
from tests.compare import assert_same_rows
from tests.faults import crash_at, list_data_files
from trailmark.functions.clock import DAY_MS, HOUR_MS, Interval
from trailmark.operators.events import location_events
from trailmark.operators.movement import BY_USER
from trailmark.schemas import GAME_EVENTS, LONG, STRING, build_struct
from trailmark.sources.batches import BatchLog, KeyedTable
from trailmark.sources.feeds import LOCATION_FEED, FeedStore
from trailmark.sources.history import KeyedHistory
from trailmark.sources.inputs import read_input
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_dir,
    staged,
)
from trailmark.sources.tables import BUCKET_BYTES_SETTING, Table, UserTable
from trailmark.sources.warehouse import LOCATIONS_TABLE, Warehouse

ROW_SCHEMA = build_struct(user_id=STRING, value=LONG)


@pytest.mark.parametrize("layout", ["append", "append_arrays"])
def test_raw_store_round_trips_events(spark, rough_dir, tmp_path, layout):
    events_df = read_input(spark, rough_dir, "game_events")
    raw_store = RawEvents(spark, str(tmp_path))
    getattr(raw_store, layout)(events_df)
    assert_same_rows(raw_store.read().select(events_df.columns), events_df)
    assert (tmp_path / "year=2024" / "month=03" / "day=02").is_dir()


def test_raw_store_splits_large_day_into_array_files_and_reads_by_day(spark, tmp_path):
    raw_store = RawEvents(spark, str(tmp_path))
    rows = [event(event_id) for event_id in range(100)] + [
        event(100, DAY_START + DAY_MS)
    ]
    raw_store.append_arrays(make_df(spark, GAME_EVENTS, rows), events_per_file=20)
    arrays = [json.loads(path.read_text()) for path in list_data_files(tmp_path)]
    assert len(arrays) == 6 and sum(map(len, arrays)) == 101
    assert column(raw_store.read_days([date(2024, 3, 3)]), "event_id") == [100]


def test_raw_store_reads_external_files_with_mixed_layouts_compression_and_missing_ids(
    spark, tmp_path
):
    raw_store = RawEvents(spark, str(tmp_path / "raw events"))
    raw_store.append(make_df(spark, GAME_EVENTS, [event(1, user_id="landed")]))
    day_dir = tmp_path / "raw events" / "year=2024" / "month=03" / "day=02"
    (day_dir / "a.json").write_text(
        json.dumps([{"user_id": "array 1"}, {"user_id": "array 2"}], indent=2),
        "utf-8-sig",
    )
    (day_dir / "b.json").write_text('{"user_id": "line 1"}\n{"user_id": "line 2"}\n')
    (day_dir / "c.json.gz").write_bytes(
        gzip.compress(json.dumps([{"user_id": "zipped"}], indent=2).encode())
    )
    (day_dir / "empty.json").touch()
    assert column(raw_store.read(), "user_id") == [
        "array 1",
        "array 2",
        "landed",
        "line 1",
        "line 2",
        "zipped",
    ]
    assert len(set(column(raw_store.read(), "event_id")) - {None}) == 6


def test_read_interval_prunes_day_partitions(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(LOCATIONS_TABLE)
    assert table.read().isEmpty()
    table.append(
        location_events(
            make_df(
                spark,
                GAME_EVENTS,
                [event(day, DAY_START + day * DAY_MS) for day in range(-3, 3)],
            )
        )
    )
    interval_df = table.read_interval(
        Interval(DAY_START - DAY_MS - 1, DAY_START + DAY_MS)
    )
    assert (
        column(interval_df, "event_id") == [-2, -1, 0]
        and len(interval_df.inputFiles()) == 3
    )


def test_replace_days_uses_zstd_compression(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(LOCATIONS_TABLE)
    table.replace_days(
        location_events(make_df(spark, GAME_EVENTS, [event(1)])), [date(2024, 3, 2)]
    )
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_data_files(tmp_path)
    } == {"ZSTD"}
    assert column(table.read(), "event_id") == [1]


def test_append_ignores_temporary_files_from_aborted_write(spark, tmp_path):
    make_df(spark, ROW_SCHEMA, [("ghost", 0)]).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_0_m_000000")
    )
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    table.append(make_df(spark, ROW_SCHEMA, [("ann", 1)]))
    assert_same_rows(table.read(), [("ann", 1)])


def test_feed_export_limits_file_count_and_overwrites_only_exported_dates(
    spark, tmp_path
):
    feed_store = FeedStore(spark, str(tmp_path), LOCATION_FEED)
    rows = [
        event(event_id, DAY_START + event_id % 2 * DAY_MS) for event_id in range(400)
    ]
    feed_store.export(
        location_events(make_df(spark, GAME_EVENTS, rows).repartition(30))
    )
    assert (
        1 < len(list_data_files(tmp_path / "location_feed" / "date=2024-03-02")) <= 10
    )
    assert set(
        json.loads(min(list_data_files(tmp_path)).read_text().splitlines()[0])
    ) <= {"__time", *LOCATION_FEED.fields}
    feed_store.export(location_events(make_df(spark, GAME_EVENTS, rows[:1])))
    assert_same_rows(
        feed_store.read().groupBy("date").count(),
        [("2024-03-02", 1), ("2024-03-03", 200)],
    )


def test_catalog_table_is_external_and_discovers_new_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    for hour in range(2):
        warehouse.table(LOCATIONS_TABLE).append(
            location_events(
                make_df(spark, GAME_EVENTS, [event(hour, DAY_START + hour * HOUR_MS)])
            )
        )
        warehouse.register_location_table("explored")
        assert column(spark.table("explored"), "hour") == ["0", "1"][: hour + 1]
    with pytest.raises(ValueError, match="exists already"):
        Warehouse(spark, str(tmp_path / "elsewhere")).register_location_table(
            "explored"
        )
    spark.sql("DROP TABLE explored")
    assert warehouse.table(LOCATIONS_TABLE).read().count() == 2


def test_rewrite_modifies_only_affected_buckets_and_can_empty_a_bucket(spark, tmp_path):
    table = UserTable(spark, str(tmp_path), ROW_SCHEMA, buckets=1000)
    table.append(make_df(spark, ROW_SCHEMA, [("ann", 1), ("bob", 2)]))
    files_before = list_data_files(tmp_path)
    table.rewrite(
        make_df(spark, ROW_SCHEMA, [("ann", 0)]),
        lambda df: df.filter("user_id != 'ann'"),
    )
    assert_same_rows(table.read(), [("bob", 2)])
    assert len(files_before & list_data_files(tmp_path)) == 1 and not list(
        tmp_path.glob("_change*")
    )


def test_interrupted_rewrite_is_recovered_once_when_table_is_reopened(spark, tmp_path):
    table = UserTable(spark, str(tmp_path), ROW_SCHEMA, buckets=1)
    table.append(make_df(spark, ROW_SCHEMA, [("ann", 1), ("bob", 2)]))
    with crash_at(UserTable, "_replace"):
        table.rewrite(
            make_df(spark, ROW_SCHEMA, [("ann", 0)]),
            lambda df: df.filter("user_id != 'ann'"),
        )
    # Simulate the worst-case crash: the old files are deleted but the new ones are not yet in place.
    for path in list_data_files(tmp_path / "bucket=0"):
        path.unlink()
    UserTable(spark, str(tmp_path), ROW_SCHEMA, buckets=1).append(
        make_df(spark, ROW_SCHEMA, [("cat", 3)])
    )
    assert_same_rows(
        UserTable(spark, str(tmp_path), ROW_SCHEMA, buckets=1).read(),
        [("bob", 2), ("cat", 3)],
    )


def test_bucket_count_scales_with_table_size_and_user_lookup_reads_one_bucket(
    spark, tmp_path
):
    session, path = spark.newSession(), str(tmp_path)
    session.conf.set(BUCKET_BYTES_SETTING, 4000)
    df = session.range(20_000).selectExpr("string(id) AS user_id", "id AS value")
    UserTable(session, path, ROW_SCHEMA, buckets=1).append(
        session.range(1000).selectExpr("'first' AS user_id", "id AS value")
    )
    table = UserTable(session, path, ROW_SCHEMA, buckets=1)
    assert table.buckets == 2
    table.append(df)
    table.regroup()
    user_df = UserTable(session, path, ROW_SCHEMA).read_users(
        make_df(session, ROW_SCHEMA, [("77", 0)])
    )
    assert table.buckets > 20 and table.read().count() == 21_000
    assert user_df.collect() == [("77", 77)] and len(user_df.inputFiles()) == 1


def test_history_prunes_superseded_rows_and_can_replay_last_run(spark, tmp_path):
    history = KeyedHistory(
        spark,
        str(tmp_path),
        BY_USER,
        build_struct(timestamp=LONG, event_id=LONG),
        depth=2,
    )
    schema = build_struct(
        user_id=STRING, run=LONG, points=history.table.schema["points"].dataType
    )
    history.table.append(
        make_df(spark, schema, [("ann", run, [(run, run)]) for run in range(9)])
    )
    assert_same_rows(
        history.recall(make_df(spark, ROW_SCHEMA, [("ann", 0)]), 8), [("ann", 7, 7)]
    )
    assert column(history.table.read(), "run") == [7, 8]


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ROW_SCHEMA)
    with pytest.raises(Exception, match="broken"):
        log.write(
            spark.range(9).selectExpr(
                "'ann' AS user_id", "if(id = 8, raise_error('broken'), id) AS value"
            ),
            0,
        )
    assert log.read().isEmpty()
    for value in (1, 2):
        log.write(make_df(spark, ROW_SCHEMA, [("ann", value)]), 0)
    assert_same_rows(log.read(), [("ann", 1, 0)])


def test_keyed_table_compaction_preserves_state_before_last_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["user_id"], compact_every=2)
    for batch_id in range(7):
        table.upsert(
            make_df(
                spark, ROW_SCHEMA, [(None, batch_id), (f"user{batch_id % 3}", batch_id)]
            ),
            batch_id,
        )
    assert_same_rows(
        table.read(), [(None, 6), ("user0", 6), ("user1", 4), ("user2", 5)]
    )
    assert_same_rows(
        table.read(before=6, matching=make_df(spark, ROW_SCHEMA, [("user0", 0)] * 2)),
        [("user0", 3)],
    )
    assert table.log.batches() == [4, 5, 6]


def test_keyed_table_merges_small_batches_until_large_enough_for_full_compaction(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        total = F.sum("value").alias("value")
        return KeyedTable(
            spark,
            str(tmp_path),
            ROW_SCHEMA,
            ["user_id"],
            lambda df: df.groupBy("user_id").agg(total),
            3,
        )

    all_users_df = spark.range(20_000).selectExpr(
        "string(id) AS user_id", "1L AS value"
    )
    table = open_table()
    table.upsert(all_users_df, 0)
    for batch_id in (1, 2, 2, 3, 4, 5, 5, 6, 7, 7):
        table = open_table() if batch_id == 3 else table
        table.upsert(make_df(spark, ROW_SCHEMA, [("77", 1)]), batch_id)
    assert table.log.batches(having="_COMPLETE") == [0] and table.log.batches() == [
        0,
        1,
        2,
        5,
        6,
        7,
    ]
    for before_batch_id, expected_value in ((7, 7), (None, 8)):
        assert_same_rows(
            table.read(before_batch_id).filter("value > 1"), [("77", expected_value)]
        )

    for batch_id in (8, 9):
        table.upsert(all_users_df, batch_id)
    assert table.log.batches(having="_COMPLETE") == [0, 9]
    assert_same_rows(table.read().groupBy("value").count(), [(3, 19_999), (10, 1)])


def test_keyed_table_retains_batches_from_earlier_runs(spark, tmp_path):
    for batch_id in range(4):
        KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["user_id"]).replace(
            make_df(spark, ROW_SCHEMA, [("ann", batch_id)]), batch_id
        )
    assert BatchLog(spark, str(tmp_path), ROW_SCHEMA).batches() == [0, 1, 2, 3]


def test_scratch_files_use_checkpoint_dir_and_staged_files_are_cleaned_up(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        staged_df.agg(F.sum("id")).collect()


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
