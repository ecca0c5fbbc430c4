"""End-to-end CLI tests, from ingesting uploads to building the dashboard."""

import json

import pytest

from tests.builders import DAY_START, column, event, fix, make_df, moment
from tests.compare import assert_matches_sql
from tests.faults import list_data_files
from trailmark.cli import main
from trailmark.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from trailmark.plans import get_all_plans, streams_sql
from trailmark.schemas import CONVERSION_CALLS, GPS_FIXES, SAVED_TILES, STREAM_RECORDS
from trailmark.sources.inputs import INPUT_TABLES, read_input
from trailmark.sources.raw import RawEvents
from trailmark.streaming.ingest import RetryDeduplicator
from trailmark.streaming.serving import LiveActivity
from trailmark.streaming.tiles import LiveTileVisits


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a CLI runner that expands ``DATA`` to the input directory and ``@name`` to a temporary path."""

    def expand_arg(arg: str) -> str:
        return (
            str(tmp_path / arg[1:])
            if arg.startswith("@")
            else arg.replace("DATA", f"{data_root}/sf0.001")
        )

    return lambda command: main([expand_arg(arg) for arg in command.split()])


def test_list_prints_every_plan_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_plans()) and all(
        line.endswith(".") for line in lines
    )


def test_query_writes_plan_result_as_parquet(spark, run, tmp_path):
    run("query --name fraud_timeline --data DATA --output @result --as-of 2024-03-03")
    hours = column(spark.read.parquet(str(tmp_path / "result")), "bucket_ms")
    assert hours == list(range(DAY_START, DAY_START + DAY_MS, HOUR_MS))
    with pytest.raises(ValueError, match="no plan"):
        run("query --name nonsense --data DATA")


def test_batch_pipeline_runs_end_to_end(spark, run, tmp_path):
    run("uploads --data DATA --raw @raw --quarantine @quarantine")
    run("merge-tiles --data DATA --maps @maps")
    run("explore --data DATA --maps @maps --raw @raw")
    run("assign --data DATA --ledger @ledger --raw @raw --as-of 2024-03-02T12:00Z")
    run("attribute --data DATA --ledger @ledger --raw @raw")
    run(
        "daily --raw @raw --tables @tables --feeds @feeds --dates 2024-03-02 --any-file-count"
    )
    run(
        "scan --tables @tables --state @scan --number 1 --start 2024-03-02 --end 2024-03-03"
    )
    run("active-users --tables @tables --summaries @summaries --dates 2024-03-02")
    run(
        "dashboard --tables @tables --panels @panels --as-of 2024-03-03 --granularity day"
    )
    run("roll-up --raw @raw --summaries @hours --dates 2024-03-02 --lines")
    run(
        "rolled-up-panels --summaries @hours --panels @rolled --as-of 2024-03-03 --granularity all"
    )
    run("reset --data DATA --maps @maps --ledger @ledger")
    features = column(
        spark.read.json(str(tmp_path / "panels" / "feature_usage")), "action_type"
    )
    assert {"tile_revisited", "ab_test_assignment", "ab_test_conversion"} <= set(
        features
    )
    outputs = (
        "panels/user_activity",
        "rolled/all/activity",
        "panels/ab_test_results",
        "rolled/all/ab_test",
    )
    counts = [
        column(spark.read.json(str(tmp_path / output)), "events") for output in outputs
    ]
    assert (
        counts[0] == counts[1]
        and counts[2] == counts[3]
        and len(counts[2]) > len(counts[0]) == 1
    )


@pytest.mark.parametrize(
    ("command", "table", "output"),
    [
        ("archive --raw @state/raw", "stream_records", "raw"),
        ("live-totals --data DATA", "conversion_calls", "totals"),
        ("live-visits --data DATA", "gps_fixes", "tiles/batch=0"),
    ],
)
def test_streaming_command_processes_available_data_and_stops(
    spark, run, data_root, tmp_path, command, table, output
):
    read_input(spark, f"{data_root}/sf0.001", table).write.parquet(
        str(tmp_path / "stream")
    )
    run(f"{command} --source @stream --state @state --max-files 1")
    assert list_data_files(tmp_path / "state" / output)


def test_live_totals_exclude_assignments_cleared_by_reset(spark, run, tmp_path):
    assignments = [
        ("gone", "old", 5),
        ("again", "old", 5),
        ("again", "new", 6),
        ("kept", "old", 5),
    ]
    tables = {
        "stored_assignments": [
            (user, "phone", "test", variant, variant, time)
            for user, variant, time in assignments
        ],
        "reset_requests": [("gone", 5), ("again", 5)],
    }
    for name, rows in tables.items():
        make_df(spark, INPUT_TABLES[name], rows).write.parquet(
            str(tmp_path / "tables" / f"{name}.parquet")
        )
    conversions = [
        (i, user, "test", "buy", 1.0, 9)
        for i, user in enumerate(["gone", "again", "kept"])
    ]
    make_df(spark, CONVERSION_CALLS, conversions).write.parquet(
        str(tmp_path / "stream")
    )
    run("reset --data @tables --ledger @ledger")
    run("live-totals --data @tables --ledger @ledger --source @stream --state @state")
    totals_df = spark.read.parquet(str(tmp_path / "state" / "totals"))
    assert dict(totals_df.select("variant_name", "conversions").collect()) == {
        "old": 1,
        "new": 1,
    }


def test_live_visits_exclude_tiles_and_fixes_cleared_by_reset(spark, run, tmp_path):
    tables = {
        "saved_tiles": [(user, 1, 2, 17, None, 5) for user in ("gone", "kept")],
        "reset_requests": [("gone", 5), ("again", 5)],
    }
    for name, rows in tables.items():
        make_df(spark, INPUT_TABLES[name], rows).write.parquet(
            str(tmp_path / "tables" / f"{name}.parquet")
        )
    fix_times = [("gone", 5), ("again", 5), ("again", 6), ("kept", 5)]
    fixes = [fix(i, time, user_id=user) for i, (user, time) in enumerate(fix_times)]
    make_df(spark, GPS_FIXES, fixes).write.parquet(str(tmp_path / "stream"))
    run("reset --data @tables --maps @maps")
    run("live-visits --data @tables --maps @maps --source @stream --state @state")
    visits_df = LiveTileVisits(
        spark, f"{tmp_path}/state", make_df(spark, SAVED_TILES)
    ).table.read()
    first_visits = (
        visits_df.select("user_id", "first_ms").orderBy("user_id", "first_ms").collect()
    )
    assert first_visits == [("again", 6), ("kept", None), ("kept", 5)]


def test_detect_accepts_threshold_overrides(spark, run, data_root, tmp_path):
    read_input(spark, f"{data_root}/sf0.001", "stream_records").write.parquet(
        str(tmp_path / "stream")
    )
    run(
        "detect --source @stream --state @state --alerts @alerts --rules max_accuracy_meters=0.5 --cooldown seconds=1"
    )
    alerts_df = spark.read.json(str(tmp_path / "alerts"))
    assert (
        alerts_df.filter("""contains(message, '"threshold_meters":0.5')""").count()
        > 100
    )
    with pytest.raises(ValueError, match="unknown settings"):
        run("detect --source @stream --state @state --alerts @alerts --rules speed=1")


def test_out_of_order_file_backlog_matches_reference_sql(
    spark, run, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    RawEvents(spark, str(tmp_path / "raw")).append(
        read_input(spark, data_dir, "game_events").repartition(4)
    )
    run("live-activity --raw @raw --state @activity --max-files 15")
    run("drop-retries --raw @raw --state @retries")
    activity_table = LiveActivity(spark, f"{tmp_path}/activity").table
    deduplicated_table = RetryDeduplicator(spark, f"{tmp_path}/retries").passed
    assert len(activity_table.log.batches()) > 2
    assert_matches_sql(
        activity_table.read(), streams_sql.STREAM_LIVE_ACTIVITY, data_dir
    )
    first_deliveries_sql = f"SELECT event_id FROM ({streams_sql.STREAM_DEDUPE_RETRIES})"
    assert_matches_sql(
        deduplicated_table.read().select("event_id"), first_deliveries_sql, data_dir
    )


def test_advancing_clock_closes_last_window_and_flushes_buffered_events(
    spark, run, tmp_path
):
    records = []
    for i, offset in enumerate([0, 1, 5 * MINUTE_MS, 5 * MINUTE_MS + 1]):
        location = {"latitude": 10.0 * (i % 2), "longitude": 0.0, "accuracy": 5.0}
        payload = event(
            i, DAY_START + offset, user_id=f"user{i // 2}", location=location
        ) | {"received_at": None}
        records.append((i, "a", moment(DAY_START + offset), json.dumps(payload)))
    make_df(spark, STREAM_RECORDS, records).write.parquet(str(tmp_path / "stream"))

    run(
        "volume-alarm --source @stream --state @volume --thresholds 1 --until 2024-03-03"
    )
    run("detect-in-order --source @stream --state @ordered --until 2024-03-03")
    run("detect --source @stream --state @detector --alerts @alerts")
    run("tick --state @risk --now 2024-03-03")
    run("risk-alarm --alerts @alerts --state @risk --threshold 0")
    periods = [
        column(spark.read.json(f"{tmp_path}/{job}/alarms"), "period_start_ms")
        for job in ("volume", "risk")
    ]
    assert periods == [
        [DAY_START + 5 * MINUTE_MS],
        [DAY_START, DAY_START + 5 * MINUTE_MS],
    ]
    assert column(spark.read.parquet(f"{tmp_path}/ordered/alerts"), "event_id") == [
        1,
        3,
    ]
