"""Tests for the batch jobs under reruns, late-arriving data and mid-run failures."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_START, column, event, fix, make_df, moment
from tests.compare import assert_same_rows
from tests.faults import crash_at, list_data_files
from trailmark import schemas
from trailmark.functions.clock import DAY_MS, HOUR_MS
from trailmark.jobs.daily import LoadReport, backfill_late_events, run_daily_etl
from trailmark.jobs.dashboard import DashboardRollups, refresh_dashboard
from trailmark.jobs.experiments import AttributionReport, ExperimentLedger
from trailmark.jobs.fraud_scan import ALERT_SCHEMA, IncrementalFraudScan
from trailmark.jobs.maps import PlayerMaps
from trailmark.jobs.resets import reset_users
from trailmark.jobs.uploads import UploadIngest
from trailmark.operators.events import location_events
from trailmark.operators.experiments import ASSIGNMENT_SCHEMA, build_user_attributes
from trailmark.operators.server_rules import fraud_alerts
from trailmark.plans.common import read_pings
from trailmark.sources.feeds import LOCATION_FEED, FeedStore
from trailmark.sources.history import KeyedHistory
from trailmark.sources.inputs import read_input, read_inputs
from trailmark.sources.raw import RawEvents
from trailmark.sources.tables import Day, UserTable
from trailmark.sources.warehouse import (
    DAILY_METRICS_TABLE,
    LOCATIONS_TABLE,
    TABLE_NAMES,
    Warehouse,
)

SATURDAY, SUNDAY, MONDAY = (date(2024, 3, day) for day in (2, 3, 4))


class DataLakeFixture:
    """Three daily raw partitions, one containing a late event, plus the daily ETL outputs."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.paths = [str(base_dir / name) for name in ("raw", "tables", "feeds")]
        self.tables = Warehouse(spark, self.paths[1])
        self.feed = FeedStore(spark, self.paths[2], LOCATION_FEED)
        rows = [event(day, DAY_START + day * DAY_MS) for day in range(3)]
        rows += [
            event(10, DAY_START + 5 * HOUR_MS, received=DAY_START + DAY_MS),
            event(11, None, received=DAY_START),
        ]
        RawEvents(spark, self.paths[0]).append(
            make_df(spark, schemas.GAME_EVENTS, rows)
        )

    def run(self, *dates):
        return run_daily_etl(self.spark, "test", *self.paths, dates)

    def stored_ids(self):
        return column(self.tables.table(LOCATIONS_TABLE).read(), "event_id")

    def files_of(self, day):
        """Return the data files in the day's partitions of the five tables and the feeds."""
        output_dirs = [
            self.folder / "feeds",
            *[self.folder / "tables" / name for name in TABLE_NAMES],
        ]
        partitions = {f"day={day.day}", f"date={day}"}
        return {
            path
            for output_dir in output_dirs
            for path in list_data_files(output_dir)
            if partitions & set(path.parts)
        }


@pytest.fixture
def lake(spark, tmp_path) -> DataLakeFixture:
    return DataLakeFixture(spark, tmp_path)


def test_failed_daily_run_can_be_retried_without_touching_other_partitions(lake):
    assert lake.run(SATURDAY) == LoadReport(loaded=2, left_out=1)
    saturday_files = lake.files_of(SATURDAY)
    with crash_at(FeedStore, "export"):
        lake.run(SUNDAY)
    assert lake.run(SUNDAY) == LoadReport(loaded=2, left_out=1)
    assert lake.stored_ids() == [0, 1] and lake.feed.read().count() == 2
    assert lake.files_of(SATURDAY) == saturday_files


def test_daily_run_fails_on_missing_raw_partition(lake):
    with pytest.raises(FileNotFoundError, match="2024-03-09"):
        lake.run(SATURDAY, date(2024, 3, 9))


def test_backfill_rebuilds_only_days_with_late_events(lake):
    lake.run(SATURDAY, SUNDAY, MONDAY)
    unaffected_files = lake.files_of(SUNDAY) | lake.files_of(MONDAY)
    for _ in range(2):
        assert backfill_late_events(lake.spark, *lake.paths) == [Day.of(SATURDAY)]
        assert lake.stored_ids() == [0, 1, 2, 10] and lake.feed.read().count() == 4
    assert column(
        lake.tables.table(DAILY_METRICS_TABLE).read(),
        "daily_tiles_explored",
        order="date",
    ) == [2, 1, 1]
    assert lake.files_of(SUNDAY) | lake.files_of(MONDAY) == unaffected_files

    lake.run(SATURDAY)
    assert lake.stored_ids() == [
        0,
        1,
        2,
    ], "a rerun replaces the whole day, also an hour for which it has no rows"


def test_single_partition_backfill_preserves_previously_backfilled_events(lake):
    lake.run(SATURDAY, SUNDAY, MONDAY)
    assert backfill_late_events(lake.spark, *lake.paths, [MONDAY]) == []
    backfill_late_events(lake.spark, *lake.paths, [SUNDAY])
    late_df = make_df(
        lake.spark, schemas.GAME_EVENTS, [event(20, received=DAY_START + 2 * DAY_MS)]
    )
    RawEvents(lake.spark, lake.paths[0]).append(late_df)
    assert backfill_late_events(lake.spark, *lake.paths, [MONDAY]) == [Day.of(SATURDAY)]
    assert lake.stored_ids() == [0, 1, 2, 10, 20]


def test_each_dashboard_refresh_writes_all_panels(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    rows = [
        event(0, DAY_START - 90 * DAY_MS),
        event(1, location={"latitude": 11.0, "longitude": 20.0}),
    ]
    warehouse.table(LOCATIONS_TABLE).append(
        location_events(make_df(spark, schemas.GAME_EVENTS, rows))
    )
    # Corrupt the old partition on purpose: the refresh must only need that day's stored last pings.
    for path in list_data_files(tmp_path / "tables" / LOCATIONS_TABLE / "year=2023"):
        path.write_bytes(b"unreadable")
    for hours in (1, 2):
        panels = refresh_dashboard(
            warehouse, str(tmp_path / "panels"), moment(DAY_START + HOUR_MS), hours
        )
    assert column(panels["user_activity"], "distance_covered", order="bucket_ms") == [
        0,
        pytest.approx(111.194927),
    ]
    assert len(list((tmp_path / "panels").glob("*/batch=1"))) == len(panels) == 8


def test_rollups_merge_late_events_without_double_counting_loads_or_users(
    spark, tmp_path
):
    rollups = DashboardRollups(spark, str(tmp_path / "summaries"))
    noon = moment(DAY_START + 12 * HOUR_MS)
    ab_events = [
        event(0, event_type=schemas.ACTION_EVENT, metadata={"test_name": name})
        for name in ("t", "other")
    ]
    second_batch = [
        event(2),
        event(3, DAY_START + HOUR_MS),
        event(4, user_id="bob"),
        event(5, DAY_START + 12 * HOUR_MS),
    ]
    for run_number, rows in (
        (1, [event(1), *ab_events]),
        (2, second_batch),
        (2, second_batch),
    ):
        rollups.load(make_df(spark, schemas.GAME_EVENTS, rows), run_number)
    panels = rollups.refresh(str(tmp_path / "panels"), noon, 24, "day", "t")
    assert_same_rows(panels["activity"], [(DAY_START, 4, 2)])
    assert_same_rows(panels["ab_test"], [(DAY_START, 1, 1, "t", None, 0)])
    with pytest.raises(ValueError, match="whole hours"):
        rollups.refresh(str(tmp_path / "panels"), moment(DAY_START + 1), 24, "day")


def test_upload_ingest_is_idempotent(spark, rough_dir, tmp_path):
    uploads = read_input(spark, rough_dir, "upload_batches")
    ingest = UploadIngest(spark, str(tmp_path / "raw"), str(tmp_path / "quarantine"))
    for batch_df in (uploads.filter("upload_id < 40"), uploads, uploads):
        ingest.run(batch_df)
    written_keys = (
        ingest.raw.read()
        .select("upload_id", "position")
        .union(ingest.quarantine.read().select("upload_id", "position"))
    )
    assert written_keys.count() == written_keys.distinct().count()
    assert written_keys.select("upload_id").distinct().count() == uploads.count()
    malformed = (
        ingest.quarantine.read().filter("status = 'malformed'").select(uploads.columns)
    )
    assert malformed.count() > 0 and malformed.exceptAll(uploads).isEmpty()


class PlayerSimulator:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.maps = PlayerMaps(spark, str(base_dir / "maps"), buckets=2)
        self.events = RawEvents(spark, str(base_dir / "raw"))

    def run(self, *fixes, number=None):
        empty_dfs = [
            make_df(self.spark, schema)
            for schema in (
                schemas.PLAYERS,
                schemas.BLOCKED_REGIONS,
                schemas.SAVED_TILES,
            )
        ]
        self.maps.explore(
            make_df(self.spark, schemas.GPS_FIXES, fixes),
            *empty_dfs,
            self.events,
            run=number,
        )

    def outcomes(self):
        return self.events.read().selectExpr(
            "int(metadata.fix_id)",
            "coalesce(metadata.action_type, metadata.suspicious_type, event_type)",
        )


def test_exploration_resumes_without_duplicates_and_detects_revisited_tiles(
    spark, tmp_path
):
    simulator = PlayerSimulator(spark, tmp_path)
    first_batch = [
        fix(1, DAY_START),
        fix(2, DAY_START + 60_000),
        fix(3, DAY_START + 60_001, 50.0),
    ]
    with crash_at(RawEvents, "append"):
        simulator.run(*first_batch)
    simulator.run(*first_batch)
    simulator.run(fix(4, DAY_START + DAY_MS))
    assert (
        column(simulator.maps.tiles.read(), "fix_id") == [1]
        and simulator.maps.coverage.read().count() == 20
    )
    assert_same_rows(
        simulator.outcomes(),
        [
            (1, "location_exploration"),
            (2, "tile_revisited"),
            (3, "location_rejected"),
            (3, "location_spoofing"),
            (4, "tile_revisited"),
        ],
    )
    events_by_type = {
        row["event_type"]: row for row in simulator.events.read().collect()
    }
    assert events_by_type["user_action"]["location"] is None
    expected_metadata = {"tile_z": "17", "event_type": "1", "exploration_radius": "100"}
    assert (
        expected_metadata.items()
        <= events_by_type["location_exploration"]["metadata"].items()
    )
    assert json.loads(events_by_type["suspicious_activity"]["metadata"]["details"])[
        "failed_checks"
    ] == ["teleportation"]


def test_incremental_exploration_matches_single_run(spark, tmp_path):
    rapid_fixes = [
        fix(step, DAY_START + step * 4000, 10 + step * 0.003) for step in range(14)
    ]
    fixes = [*rapid_fixes, fix(14, rapid_fixes[-1]["timestamp"] + 1, 50.0)]
    single_run = PlayerSimulator(spark, tmp_path / "once")
    incremental = PlayerSimulator(spark, tmp_path / "slices")
    single_run.run(*fixes)
    for run_number, batch in (
        (1, fixes[:6]),
        (2, fixes[6:14]),
        (2, fixes[6:14]),
        (3, fixes[14:]),
    ):
        incremental.run(*batch, number=run_number)
    assert column(
        single_run.maps.tiles.read().filter("exploration_suspicious"), "fix_id"
    ) == list(range(8, 14))
    assert_same_rows(incremental.maps.tiles.read(), single_run.maps.tiles.read())
    assert_same_rows(incremental.events.read(), single_run.events.read())
    alert_df = incremental.events.read().filter(
        "metadata.fix_id = 8 AND metadata.suspicious_type = 'rapid_exploration'"
    )
    details = json.loads(alert_df.first()["metadata"]["details"])
    assert (
        details["tiles_per_minute"],
        details["threshold"],
        len(set(details["recent_tiles"])),
    ) == (9, 8, 9)
    with pytest.raises(ValueError, match="higher number"):
        incremental.run(*fixes, number=0)


def test_reset_preserves_coverage_explored_after_it(spark, tmp_path):
    simulator = PlayerSimulator(spark, tmp_path)
    simulator.run(fix(1, DAY_START), fix(2, DAY_START + HOUR_MS, 10.01))
    simulator.maps.reset(make_df(spark, schemas.RESET_REQUESTS, [("ann", DAY_START)]))
    assert column(simulator.maps.tiles.read(), "fix_id") == [2]
    assert (
        column(simulator.maps.coverage.read(), "date")
        == [(DAY_START + HOUR_MS) // 1000] * 20
    )


def test_reloading_old_data_does_not_undo_reset(spark, tmp_path):
    simulator = PlayerSimulator(spark, tmp_path)
    fixes = [fix(1, DAY_START, 50.0), fix(2, DAY_START + 1)]
    saved_tiles = make_df(
        spark,
        schemas.SAVED_TILES,
        [("ann", 1, 1, 17, {"lat": 1.0, "lng": 1.0}, DAY_START)],
    )
    simulator.run(fixes[0], number=1)
    simulator.maps.reset(make_df(spark, schemas.RESET_REQUESTS, [("ann", DAY_START)]))
    assert simulator.maps.history().points().isEmpty()
    simulator.maps.merge_snapshot(saved_tiles)
    simulator.run(*fixes, number=2)
    assert_same_rows(
        simulator.maps.tiles.read().select("fix_id", "history_count"), [(2, 1)]
    )
    assert column(simulator.maps.coverage.read(), "fix_id") == [2] * 20


def test_incremental_and_repeated_snapshot_merges_match_single_merge(
    spark, rough_dir, tmp_path
):
    saved_tiles = read_input(spark, rough_dir, "saved_tiles")
    single_run, incremental = (
        PlayerMaps(spark, str(tmp_path / name), buckets=2) for name in ("once", "parts")
    )
    single_run.merge_snapshot(saved_tiles)
    for batch_df in (
        saved_tiles.filter("saved_ms > 5"),
        saved_tiles.filter("saved_ms <= 5"),
        saved_tiles,
    ):
        incremental.merge_snapshot(batch_df)
    assert_same_rows(incremental.tiles.read(), single_run.tiles.read())
    assert_same_rows(
        incremental.coverage.read().drop("date"),
        single_run.coverage.read().drop("date"),
    )


def test_assignments_are_sticky_and_recorded_once(spark, data_dir, tmp_path):
    attributes = build_user_attributes(
        *read_inputs(spark, data_dir, "players", "devices")
    )
    definitions, stored_df = read_inputs(
        spark, data_dir, "experiments", "stored_assignments"
    )
    store = ExperimentLedger(spark, str(tmp_path), buckets=2)
    events = RawEvents(spark, str(tmp_path / "raw"))
    noon = datetime(2024, 3, 3, 12)
    with crash_at(RawEvents, "append"):
        store.assign(attributes, definitions, stored_df, noon, events)
    initial_assignments = store.assignments.read().drop("config").collect()
    for _ in range(2):
        store.assign(attributes, definitions, stored_df, noon, events)
    store.assign(
        attributes,
        definitions.withColumn("variants", F.reverse("variants")),
        stored_df,
        datetime(2024, 3, 3, 13),
        events,
    )

    assert_same_rows(store.assignments.read().drop("config"), initial_assignments)
    assignment_events = events.read().filter(
        "metadata.action_type = 'ab_test_assignment'"
    )
    assert_same_rows(
        assignment_events.select(
            "user_id", "metadata.test_name", "metadata.variant_id"
        ),
        [row[:3] for row in initial_assignments if row["is_new"]],
    )
    assert store.assignments.read().filter("is_new AND config IS NULL").isEmpty()


def test_conversions_are_attributed_once_and_unattributed_calls_are_counted(
    spark, tmp_path
):
    store = ExperimentLedger(spark, str(tmp_path), buckets=2)
    events = RawEvents(spark, str(tmp_path / "raw"))
    calls = [(1, "ann", "t", "m", None, 20)] * 2 + [
        (2, "ann", "t", "m", None, 5),
        (3, "bob", "t", "m", None, 20),
    ]
    calls = make_df(spark, schemas.CONVERSION_CALLS, calls)
    assert store.attribute(calls, events) == AttributionReport(
        credited=0, unassigned=3, too_early=0
    )
    store.assignments.append(
        make_df(spark, ASSIGNMENT_SCHEMA, [("ann", "t", "v1", "treatment", 10)])
    )
    for _ in range(2):
        assert store.attribute(calls, events) == AttributionReport(
            credited=1, unassigned=1, too_early=1
        )
    assert store.attribute(calls.limit(0), events) == AttributionReport(0, 0, 0)
    assert column(store.conversions.read(), "conversion_id") == [1]
    assert_same_rows(
        events.read().select("metadata.action_type", "metadata.variant_name"),
        [("ab_test_conversion", "treatment")],
    )


def test_repeated_reset_does_not_rewrite_files(spark, tmp_path):
    table = UserTable(spark, str(tmp_path), schemas.GPS_FIXES)
    table.append(
        make_df(
            spark,
            schemas.GPS_FIXES,
            [fix(1, 10), fix(2, 11), fix(2, 11), fix(3, 0, user_id="bob")],
        )
    )
    requests = make_df(
        spark, schemas.RESET_REQUESTS, [("ann", 3), ("ann", 10), ("nobody", 99)]
    )
    assert_same_rows(reset_users(table, requests, "timestamp"), [("ann", 1)])
    files = list_data_files(tmp_path)
    assert reset_users(table, requests, "timestamp").isEmpty()
    assert list_data_files(tmp_path) == files and column(table.read(), "fix_id") == [
        2,
        2,
        3,
    ]


def test_incremental_fraud_scan_matches_full_scan_regardless_of_batch_boundaries(
    spark, rough_dir, tmp_path
):
    pings = read_pings(spark, rough_dir)
    high_rate_alerts = fraud_alerts(pings).filter("updates_per_minute > 25")
    alert_keys = sorted(high_rate_alerts.select("timestamp", "event_id").collect())
    boundaries = [(-(2**62), 0), *alert_keys[:: len(alert_keys) // 2][:2], (2**62, 0)]
    for run_number, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        batch_df = pings.filter(
            "({}L, {}L) <= (timestamp, event_id) AND (timestamp, event_id) < ({}L, {}L)".format(
                *start, *end
            )
        )
        with crash_at(KeyedHistory, "remember", after=run_number == 1):
            IncrementalFraudScan(spark, str(tmp_path)).run(batch_df, run_number)
        IncrementalFraudScan(spark, str(tmp_path)).run(batch_df, run_number)

    scan = IncrementalFraudScan(spark, str(tmp_path))
    assert_same_rows(
        scan.alerts.read().select(ALERT_SCHEMA.names),
        fraud_alerts(pings).select(ALERT_SCHEMA.names),
    )
    assert scan.history.table.read().agg(F.max(F.size("points"))).first()[0] <= 16
    with pytest.raises(ValueError):
        scan.run(pings, -1)
