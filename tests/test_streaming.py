"""Test that streaming jobs produce the same results regardless of batch boundaries, restarts and crashes."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_START,
    make_arrow_table,
    column,
    event,
    fix,
    make_df,
    moment,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.faults import crash_at
from tests.shuffles import watch_shuffles
from trailmark import schemas
from trailmark.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from trailmark.operators.alerts import PUBLISHED_ALERT_SCHEMA
from trailmark.operators.experiments import get_first_assignments
from trailmark.operators.exploration import USER_TILE_KEY
from trailmark.plans import streams_sql, tiles_sql
from trailmark.sources.batches import BatchLog
from trailmark.sources.inputs import INPUT_TABLES, read_input, read_inputs
from trailmark.sources.raw import RawEvents
from trailmark.sources.tables import Table
from trailmark.sources.warehouse import ACTIONS_TABLE, LOCATIONS_TABLE, Warehouse
from trailmark.streaming.alarms import HighRiskAlarm, VolumeAlarm
from trailmark.streaming.detectors import ArrivalOrderDetector, EventTimeDetector
from trailmark.streaming.ingest import IncrementalLoad, RetryDeduplicator, StreamArchive
from trailmark.streaming.serving import LiveActivity, LiveExperimentTotals, LiveSessions
from trailmark.streaming.sources import (
    kafka_to_stream_records,
    read_parquet_stream,
    replay,
)
from trailmark.streaming.tiles import LiveExploration, LiveTileVisits

FAR_FUTURE_MS = DAY_START + 100 * DAY_MS


class FileStreamSource:
    """A file-based streaming source that writes one Parquet file per ``deliver`` call."""

    def __init__(self, spark, base_dir, schema):
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), schema)

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def run_roughly(spark, rough_dir, tmp_path):
    """Return a runner that restarts a job for each third of a ``rough_dir`` table, crashing and retrying run two."""

    def run(
        make_job,
        table_name: str,
        sort_columns: list[str],
        crash_path_suffix: str,
        after: bool = False,
    ):
        rows = pq.read_table(f"{rough_dir}/{table_name}.parquet").to_pylist()
        rows.sort(key=lambda row: [row[name] for name in sort_columns])
        source = FileStreamSource(spark, tmp_path, INPUT_TABLES[table_name])
        batch_size = len(rows) // 3 + 1
        for batch_index in range(3):
            source.deliver(
                rows[batch_index * batch_size : (batch_index + 1) * batch_size]
            )
            if batch_index == 1:
                with crash_at(
                    BatchLog,
                    "write",
                    lambda log, *_: log.path.endswith(crash_path_suffix),
                    after,
                ):
                    make_job().catch_up(source.stream)
            make_job().catch_up(source.stream)
        return make_job(), source

    return run


@pytest.mark.parametrize("crash_in", ["alerts", "cooldowns"])
def test_arrival_order_detector(spark, state, rough_dir, run_roughly, crash_in):
    job, _ = run_roughly(
        lambda: ArrivalOrderDetector(spark, state),
        "stream_records",
        ["arrived_at", "record_id"],
        crash_in,
    )
    alerts_df = job.alerts.read().withColumnRenamed("event_id", "record_id")
    assert_matches_sql(
        alerts_df.select(alerts_df.columns[:8]),
        streams_sql.REALTIME_FRAUD_DETECTOR,
        rough_dir,
    )
    assert all(
        json.loads(row["message"])["details"] and row["alert_type"] in row["subject"]
        for row in alerts_df.collect()
    )
    quarantine_sql = f"""SELECT record_id, payload, status, reason FROM ({streams_sql.DECODE_PINGS})
        JOIN stream_records USING (record_id) WHERE status IN ('malformed', 'rejected')"""
    assert_matches_sql(
        job.quarantine.read().select("record_id", "payload", "status", "reason"),
        quarantine_sql,
        rough_dir,
    )


def test_micro_batch_updates_state_only_for_users_in_batch(spark, state, tmp_path):
    def make_records(users: range) -> list[tuple]:
        payloads = {
            user: event(user, user_id=f"user{user}") | {"received_at": None}
            for user in users
        }
        return [
            (user, "a", moment(DAY_START), json.dumps(payload))
            for user, payload in payloads.items()
        ]

    source = FileStreamSource(spark, tmp_path, schemas.STREAM_RECORDS)
    source.deliver(make_records(range(300)))
    ArrivalOrderDetector(spark, state).catch_up(source.stream)
    source.deliver(make_records(range(3)))
    query = ArrivalOrderDetector(spark, state).start(source.stream, every="0 seconds")
    query.processAllAvailable()
    query.stop()
    state_metrics = query.recentProgress[0]["stateOperators"][0]
    assert (state_metrics["numRowsTotal"], state_metrics["numRowsUpdated"]) == (300, 3)


def test_event_time_detector(spark, state, rough_dir, run_roughly):
    job, source = run_roughly(
        lambda: EventTimeDetector(spark, state),
        "stream_records",
        ["arrived_at", "record_id"],
        "waiting",
    )
    assert job.alerts.read().count() > 0, "alerts are written before the stream ends"
    job.advance_clock(FAR_FUTURE_MS)
    job.catch_up(source.stream)
    alerts_df = (
        job.alerts.read().withColumnRenamed("event_id", "record_id").drop("batch")
    )
    assert_matches_sql(alerts_df, streams_sql.STREAM_FRAUD_ALERTS, rough_dir)
    assert job.waiting.read().isEmpty()
    assert (
        job.set_aside.read()
        .agg(F.min(F.expr("abs(timestamp - arrived_ms)")))
        .first()[0]
        > 2 * MINUTE_MS
    )


def test_retry_deduplicator(spark, state, rough_dir, run_roughly):
    job, _ = run_roughly(
        lambda: RetryDeduplicator(spark, state),
        "game_events",
        ["received_at", "event_id"],
        "events",
        after=True,
    )
    expected_ids = [
        row[0]
        for row in connect_duckdb(rough_dir)
        .sql(streams_sql.STREAM_DEDUPE_RETRIES)
        .fetchall()
    ]
    expected_df = read_input(spark, rough_dir, "game_events").filter(
        f"event_id IN {tuple(expected_ids)}"
    )
    assert_same_rows(job.passed.read().drop("batch"), expected_df)


def test_retry_deduplicator_drops_chained_duplicates_and_expires_state(
    spark, state, tmp_path
):
    source = FileStreamSource(spark, tmp_path, schemas.GAME_EVENTS)
    job = RetryDeduplicator(spark, state)
    arrival_offsets = [
        [0, DAY_MS],
        [2 * DAY_MS, 3 * DAY_MS + 1],
        [30 * DAY_MS],
        [30 * DAY_MS + 1],
    ]
    for batch in arrival_offsets:
        source.deliver([event(offset, received=DAY_START + offset) for offset in batch])
        job.catch_up(source.stream)
    assert column(job.passed.read(), "event_id") == [0, 3 * DAY_MS + 1, 30 * DAY_MS]
    source.deliver([event(-1, received=DAY_START + 30 * DAY_MS + 2)])
    query = job.start(source.stream, every="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] == 2


def test_retry_deduplicator_passes_through_late_events_and_null_arrival_times(
    spark, state, tmp_path
):
    source = FileStreamSource(spark, tmp_path, schemas.GAME_EVENTS)
    job = RetryDeduplicator(spark, state)
    late_event = event(3, DAY_START - 9 * DAY_MS)
    null_arrival_event = event(4) | {"received_at": None}
    for batch in (
        [event(1, None, DAY_START)],
        [event(2, None, DAY_START)],
        [late_event, null_arrival_event],
    ):
        source.deliver(batch)
        job.catch_up(source.stream)
    assert column(job.passed.read(), "event_id") == [1, 3, 4]


def test_retry_deduplicator_does_not_shuffle_full_events(cramped, state, tmp_path):
    source = FileStreamSource(cramped, tmp_path, schemas.GAME_EVENTS)
    job = RetryDeduplicator(cramped, state)
    source.deliver(
        [event(event_id, DAY_START + event_id // 3) for event_id in range(300)]
    )
    with watch_shuffles() as shuffles:
        job.catch_up(source.stream)
    assert shuffles and not any("metadata" in columns for columns in shuffles)
    assert column(job.passed.read(), "event_id") == list(range(0, 300, 3))


def test_live_activity(spark, state, rough_dir, run_roughly):
    job, _ = run_roughly(
        lambda: LiveActivity(spark, state),
        "game_events",
        ["received_at"],
        "hours",
        after=True,
    )
    assert_matches_sql(job.table.read(), streams_sql.STREAM_LIVE_ACTIVITY, rough_dir)


def test_event_at_max_allowed_lateness_updates_its_hourly_bucket(
    spark, state, tmp_path
):
    source = FileStreamSource(spark, tmp_path, schemas.GAME_EVENTS)
    job = LiveActivity(spark, state)
    event_time_ms = DAY_START + HOUR_MS - 1
    now_ms = event_time_ms + 7 * DAY_MS
    future_event = event(1, now_ms + HOUR_MS, received=now_ms)
    just_in_time = event(2, event_time_ms, now_ms)
    too_late = event(3, event_time_ms, now_ms + 1, user_id="bob")
    for batch in (
        [event(0, event_time_ms), future_event],
        [future_event],
        [just_in_time, too_late],
    ):
        source.deliver(batch)
        job.catch_up(source.stream)
    assert_same_rows(
        job.table.read()
        .filter(f"bucket_ms = {DAY_START}")
        .select("events", "active_users"),
        [(2, 1)],
    )


def test_events_behind_watermark_or_without_arrival_time_are_counted_exactly(
    spark, state, tmp_path
):
    source = FileStreamSource(spark, tmp_path, schemas.GAME_EVENTS)
    job = LiveActivity(spark, state)
    later_event = event(1, DAY_START + 30 * DAY_MS)
    null_arrival_event = event(3, user_id="bob") | {"received_at": None}
    for batch in (
        [event(0), later_event],
        [later_event],
        [event(2), null_arrival_event, null_arrival_event],
    ):
        source.deliver(batch)
        job.catch_up(source.stream)
    assert_same_rows(
        job.table.read()
        .filter(f"bucket_ms = {DAY_START}")
        .select("events", "active_users"),
        [(4, 2)],
    )


def test_live_sessions(spark, state, rough_dir, run_roughly):
    job, _ = run_roughly(
        lambda: LiveSessions(spark, state), "game_events", ["event_id"], "sessions"
    )
    assert_matches_sql(job.table.read(), streams_sql.STREAM_SESSION_METRICS, rough_dir)


def test_live_experiment_totals(spark, state, rough_dir, run_roughly):
    assignments_df = get_first_assignments(
        read_input(spark, rough_dir, "stored_assignments")
    )
    job, _ = run_roughly(
        lambda: LiveExperimentTotals(spark, state, assignments_df),
        "conversion_calls",
        [],
        "totals",
    )
    assert_matches_sql(
        job.table.read(), streams_sql.STREAM_EXPERIMENT_TOTALS, rough_dir
    )


def test_live_tile_visits(spark, state, rough_dir, run_roughly):
    saved_tiles_df = read_input(spark, rough_dir, "saved_tiles")
    job, _ = run_roughly(
        lambda: LiveTileVisits(spark, state, saved_tiles_df),
        "gps_fixes",
        [],
        "tiles",
        after=True,
    )
    assert_matches_sql(job.table.read(), streams_sql.STREAM_TILE_VISITS, rough_dir)


def test_live_exploration(spark, state, rough_dir, run_roughly):
    static_dfs = read_inputs(
        spark, rough_dir, "players", "blocked_regions", "saved_tiles"
    )
    warehouse = Warehouse(spark, f"{state}/tables")
    make_job = partial(LiveExploration, spark, state, *static_dfs, warehouse=warehouse)
    job, _ = run_roughly(make_job, "gps_fixes", ["timestamp", "fix_id"], "rejected")
    discoveries_df = job.discoveries().select(
        *USER_TILE_KEY, "fix_id", "fraud_score", "exploration_suspicious"
    )
    assert_matches_sql(discoveries_df, streams_sql.STREAM_EXPLORE_TILES, rough_dir)
    new_keys_sql = f"SELECT fix_id, new_keys::BIGINT AS count FROM ({streams_sql.LIVE_MAP_PUBLISHING}) WHERE new_keys > 0"
    assert_matches_sql(
        job.maps.coverage.read().groupBy("fix_id").count().dropna(),
        new_keys_sql,
        rough_dir,
    )
    event_counts_sql = f"SELECT event_type, count(*) AS count FROM ({tiles_sql.BUILD_EVENTS}) GROUP BY 1"
    assert_matches_sql(
        job.events.read().groupBy("event_type").count(), event_counts_sql, rough_dir
    )
    assert warehouse.table(LOCATIONS_TABLE).read().count() == discoveries_df.count()
    assert (
        job.rejected.read().agg(F.min("risk_score")).first()[0] > 80
        and job.out_of_order.read().isEmpty()
    )


def test_live_exploration_ignores_duplicate_fix_and_quarantines_late_fix(
    spark, state, tmp_path
):
    empty_dfs = [
        make_df(spark, schema)
        for schema in (schemas.PLAYERS, schemas.BLOCKED_REGIONS, schemas.SAVED_TILES)
    ]
    source = FileStreamSource(spark, tmp_path, schemas.GPS_FIXES)
    job = LiveExploration(spark, state, *empty_dfs)
    teleport_fix = fix(2, 1001, 50.0)
    for batch in ([fix(1, 1000), teleport_fix], [teleport_fix, fix(3, 0, 30.0)]):
        source.deliver(batch)
        job.catch_up(source.stream)
    output_dfs = job.discoveries(), job.rejected.read(), job.out_of_order.read()
    assert [column(df, "fix_id") for df in output_dfs] == [[1], [2], [3]]


def test_archive_preserves_number_formatting_and_writes_each_record_exactly_once(
    spark, state, tmp_path
):
    # The second payload is intentionally truncated.
    payloads = [
        '{"metadata":\n{"tile_x": 12.70, "tile_y": 1e3}, "event_id": 99}',
        '{"event_type":"us',
        "{}",
    ]
    source = FileStreamSource(spark, tmp_path, schemas.STREAM_RECORDS)
    job = StreamArchive(spark, state, str(tmp_path / "raw"))
    source.deliver(
        [
            (record_id, "a", moment(DAY_START), payload)
            for record_id, payload in enumerate(payloads)
        ]
    )
    with crash_at(RawEvents, "append_lines", after=True):
        job.catch_up(source.stream)
    job.catch_up(source.stream)
    assert_same_rows(
        job.raw.read().select("event_id", "metadata"),
        [(0, {"tile_x": "12.70", "tile_y": "1e3"}), (2, None)],
    )
    assert column(job.quarantine.read(), "payload") == [payloads[1]]


def test_incremental_load_writes_each_event_exactly_once(spark, state, tmp_path):
    raw_store = RawEvents(spark, str(tmp_path / "raw"))
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    job = IncrementalLoad(spark, state, warehouse)
    raw_store.append(
        make_df(
            spark, schemas.GAME_EVENTS, [event(1), event(2, None, received=DAY_START)]
        )
    )
    job.catch_up(raw_store.stream())
    late_events = [
        event(3, received=DAY_START + DAY_MS),
        event(4, received=DAY_START + DAY_MS, event_type=schemas.ACTION_EVENT),
    ]
    raw_store.append(make_df(spark, schemas.GAME_EVENTS, late_events))
    with crash_at(Table, "append", lambda table, _: table.path.endswith(ACTIONS_TABLE)):
        job.catch_up(raw_store.stream())
    for _ in range(2):
        job.catch_up(raw_store.stream())
    output_tables = (
        warehouse.table(LOCATIONS_TABLE),
        warehouse.table(ACTIONS_TABLE),
        job.undated,
    )
    assert [column(table.read(), "event_id") for table in output_tables] == [
        [1, 3],
        [4],
        [2],
    ]


def test_volume_alarm_requires_two_consecutive_completed_periods(
    spark, state, tmp_path
):
    source = FileStreamSource(spark, tmp_path, schemas.STREAM_RECORDS)
    period_ms = 5 * MINUTE_MS

    def process_records(*period_indexes):
        source.deliver(
            [
                (0, "a", moment(DAY_START + index * period_ms), "")
                for index in period_indexes
            ]
        )
        VolumeAlarm(spark, state, [1]).catch_up(source.stream)

    process_records(0, 0, 1)
    process_records(1, 1, 3, 3, 4, 4)
    alarm = VolumeAlarm(spark, state, [1])
    assert_same_rows(alarm.read(), [(1, DAY_START + period_ms, 3, 2)])
    alarm.run_to_end(source.stream, FAR_FUTURE_MS)
    assert_same_rows(
        alarm.read(),
        [(1, DAY_START + period_ms, 3, 2), (1, DAY_START + 4 * period_ms, 2, 2)],
    )
    assert alarm.late.read().isEmpty()
    process_records(2)
    assert column(alarm.late.read(), "earliest") == ["2024-03-02T00:10:00.000Z"]


def test_high_risk_alarm_counts_alerts_across_restarts(spark, state, tmp_path):
    alert_log = BatchLog(
        spark, str(tmp_path / "alerts"), PUBLISHED_ALERT_SCHEMA, "json"
    )
    for batch_id, alerts in enumerate(
        [[("ann", 90.0), ("cat", 89.9)], [("ann", 95.0), ("bob", 90.0)]]
    ):
        rows = [
            {"user_id": user, "risk_score": score, "published_ms": DAY_START + batch_id}
            for user, score in alerts
        ]
        alert_log.write(make_df(spark, PUBLISHED_ALERT_SCHEMA, rows), batch_id)
        HighRiskAlarm(spark, state, threshold=2).catch_up(alert_log.stream())
    alarm = HighRiskAlarm(spark, state, threshold=2)
    alarm.run_to_end(alert_log.stream(), FAR_FUTURE_MS)
    assert_same_rows(alarm.read(), [(DAY_START, 3, 2)])


def test_replay_emits_ordered_batches_of_bounded_size(spark):
    batches = []
    rows_per_file = 1000 // spark.sparkContext.defaultParallelism
    with replay(
        spark.range(5000).repartition(3), ["id"], rows_per_file=rows_per_file
    ) as stream:
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(column(batch_df, "id"))
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert sum(batches, []) == list(range(5000)) and max(map(len, batches)) < 1500


def test_kafka_messages_convert_to_records_with_distinct_ids(spark):
    kafka_schema = schemas.build_struct(
        offset=schemas.LONG,
        partition=schemas.INT,
        timestamp=schemas.TIMESTAMP,
        value=schemas.BINARY,
    )
    records_df = kafka_to_stream_records(
        make_df(
            spark,
            kafka_schema,
            [(7, 0, moment(0), "é".encode()), (7, 1, moment(0), None)],
        )
    )
    assert records_df.schema.simpleString() == schemas.STREAM_RECORDS.simpleString()
    assert column(records_df, "payload", order="record_id") == ["é", ""]
