"""Command-line interface. Each registered function is a subcommand, and its parameters define the options."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trailmark import schemas
from trailmark.functions.clock import Interval, epoch_ms
from trailmark.jobs.active_users import ActiveUserSketches
from trailmark.jobs.daily import backfill_late_events, run_daily_etl
from trailmark.jobs.dashboard import DashboardRollups, refresh_dashboard
from trailmark.jobs.experiments import ExperimentLedger
from trailmark.jobs.fraud_scan import IncrementalFraudScan
from trailmark.jobs.maps import PlayerMaps
from trailmark.jobs.resets import Cutoffs, reset_users
from trailmark.jobs.uploads import UploadIngest
from trailmark.operators.alarms import MAX_HIGH_RISK_ALERTS, MAX_RECORDS
from trailmark.operators.alerts import PUBLISHED_ALERT_SCHEMA
from trailmark.operators.cooldown import Cooldown
from trailmark.operators.experiments import get_first_assignments, build_user_attributes
from trailmark.operators.movement import select_pings
from trailmark.operators.phone_rules import PhoneRules
from trailmark.operators.server_rules import ServerRules
from trailmark.plans import Plan, get_all_plans
from trailmark.session import build_session
from trailmark.sources.batches import BatchLog
from trailmark.sources.feeds import FEEDS, Feed
from trailmark.sources.inputs import read_input, read_inputs
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import materialize
from trailmark.sources.tables import UserTable
from trailmark.sources.warehouse import LOCATIONS_TABLE, Warehouse
from trailmark.streaming.alarms import HighRiskAlarm, VolumeAlarm
from trailmark.streaming.base import ClockedJob, StreamJob, advance_clock
from trailmark.streaming.detectors import ArrivalOrderDetector, EventTimeDetector
from trailmark.streaming.ingest import (
    AuditedIngest,
    IncrementalLoad,
    RetryDeduplicator,
    StreamArchive,
)
from trailmark.streaming.serving import LiveActivity, LiveExperimentTotals, LiveSessions
from trailmark.streaming.sources import (
    MAX_FILES,
    read_parquet_stream,
    read_record_stream,
)
from trailmark.streaming.tiles import LiveExploration, LiveTileVisits

_COMMANDS: dict[str, Callable] = {}
_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

# Return types of streaming commands: the job and its input stream.
StreamRun = tuple[StreamJob, DataFrame]
ClockedStreamRun = tuple[ClockedJob, DataFrame]


def _command(function: Callable) -> Callable:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _build_settings[Settings](
    settings_cls: type[Settings], overrides: Sequence[str]
) -> Settings:
    """Instantiate a settings dataclass, applying ``name=value`` overrides to its defaults."""
    parsers = {field.name: field.type for field in dataclasses.fields(settings_cls)}
    raw_values = dict(override.partition("=")[::2] for override in overrides)
    if unknown := raw_values.keys() - parsers.keys():
        raise ValueError(f"unknown settings {sorted(unknown)}; use {sorted(parsers)}")
    return settings_cls(
        **{name: parsers[name](raw_value) for name, raw_value in raw_values.items()}
    )


def _resolve_feeds(any_file_count: bool) -> Sequence[Feed]:
    return (
        [dataclasses.replace(feed, max_files=None) for feed in FEEDS]
        if any_file_count
        else FEEDS
    )


def _get_as_of_arguments(plan: Plan, as_of: datetime) -> dict:
    """Return keyword arguments that run a plan as of the given time, keeping its default lookback duration."""
    parameters = inspect.signature(plan).parameters
    if "as_of" in parameters:
        return {"as_of": as_of}
    if "interval" not in parameters:
        raise ValueError(f"the plan {plan.__name__!r} doesn't report on a moment")
    default_interval = parameters["interval"].default
    end_ms = epoch_ms(as_of)
    return {
        "interval": Interval(
            end_ms - (default_interval.end_ms - default_interval.start_ms), end_ms
        )
    }


@_command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Run a predefined plan on a directory of input tables; write the result as Parquet or show its first rows."""
    plans = get_all_plans()
    if name not in plans:
        raise ValueError(
            f"there is no plan {name!r}; the command 'list' shows them all"
        )
    result_df = plans[name](
        spark, data, **(_get_as_of_arguments(plans[name], as_of) if as_of else {})
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


@_command
def uploads(spark: SparkSession, data: str, raw: str, quarantine: str) -> None:
    """Ingest client upload batches into the raw event store."""
    UploadIngest(spark, raw, quarantine).run(read_input(spark, data, "upload_batches"))


@_command
def daily(
    spark: SparkSession,
    raw: str,
    tables: str,
    feeds: str,
    dates: Sequence[date],
    job_name: str = "daily",
    any_file_count: bool = False,
    lines: bool = False,
) -> None:
    """Build the given dates' partitions of the five tables and four feeds from raw events."""
    run_daily_etl(
        spark,
        job_name,
        raw,
        tables,
        feeds,
        dates,
        _resolve_feeds(any_file_count),
        lines,
    )


@_command
def backfill(
    spark: SparkSession,
    raw: str,
    tables: str,
    feeds: str | None = None,
    arrivals: Sequence[date] = (),
    any_file_count: bool = False,
    lines: bool = False,
) -> None:
    """Rebuild the dates whose events arrived on a different day, optionally limited to the given arrival dates."""
    backfill_late_events(
        spark,
        raw,
        tables,
        feeds,
        arrivals or None,
        _resolve_feeds(any_file_count),
        lines,
    )


@_command
def incremental(
    spark: SparkSession,
    raw: str,
    tables: str,
    state: str,
    max_files: int = MAX_FILES,
    lines: bool = False,
) -> None:
    """Incrementally load unprocessed raw files into the event tables."""
    events_df = RawEvents(spark, raw, lines=lines).stream(max_files)
    IncrementalLoad(spark, state, Warehouse(spark, tables)).catch_up(events_df)


@_command
def intake(
    spark: SparkSession, raw: str, state: str, max_files: int = MAX_FILES
) -> None:
    """Ingest all new raw files, quarantine corrupt ones, and record each file in an audit ledger."""
    AuditedIngest(spark, state).catch_up(RawEvents(spark, raw).stream_files(max_files))


@_command
def register(spark: SparkSession, tables: str, name: str = LOCATIONS_TABLE) -> None:
    """Register the location events table in the SQL catalog, or discover its new partitions."""
    Warehouse(spark, tables).register_location_table(name)


@_command
def dashboard(
    spark: SparkSession,
    tables: str,
    panels: str,
    as_of: datetime,
    hours: int = 24,
    granularity: str = "hour",
    test_days: int = 7,
    test_name: str | None = None,
) -> None:
    """Write every dashboard panel as JSON, optionally limiting the A/B results to one test."""
    refresh_dashboard(
        Warehouse(spark, tables),
        panels,
        as_of,
        hours,
        granularity,
        test_days,
        test_name,
    )


@_command
def roll_up(
    spark: SparkSession,
    raw: str,
    summaries: str,
    dates: Sequence[date],
    lines: bool = False,
) -> None:
    """Merge the given dates' raw events into the dashboard's hourly rollups. Each day must have ended."""
    rollups = DashboardRollups(spark, summaries)
    for day in sorted(dates):
        rollups.load(
            RawEvents(spark, raw, lines=lines).read_days([day]), int(f"{day:%Y%m%d}")
        )


@_command
def rolled_up_panels(
    spark: SparkSession,
    summaries: str,
    panels: str,
    as_of: datetime,
    hours: int = 24,
    granularity: str = "hour",
    test_name: str | None = None,
) -> None:
    """Write the activity, fraud and A/B panels using only the hourly rollups."""
    DashboardRollups(spark, summaries).refresh(
        panels, as_of, hours, granularity, test_name
    )


@_command
def active_users(
    spark: SparkSession, tables: str, summaries: str, dates: Sequence[date]
) -> None:
    """Build user sketches for the given dates, and show daily, weekly and monthly active users."""
    sketches = ActiveUserSketches(spark, summaries)
    sketches.summarise(Warehouse(spark, tables).table(LOCATIONS_TABLE).read_days(dates))
    sketches.rolling().orderBy("date", ascending=False).show()


@_command
def scan(
    spark: SparkSession,
    tables: str,
    state: str,
    number: int,
    start: datetime,
    end: datetime,
    rules: Sequence[str] = (),
) -> None:
    """Run the server-side fraud rules on the next interval of stored location events."""
    interval = Interval.between(start, end)
    locations_df = (
        Warehouse(spark, tables)
        .table(LOCATIONS_TABLE)
        .read_interval(interval)
        .filter(interval.holds())
    )
    IncrementalFraudScan(spark, state, _build_settings(ServerRules, rules)).run(
        select_pings(locations_df), number
    )


@_command
def explore(
    spark: SparkSession,
    data: str,
    maps: str,
    raw: str,
    rules: Sequence[str] = (),
    run: int | None = None,
) -> None:
    """Derive new tiles and game events from GPS fixes. Numbered runs persist each device's history between runs."""
    input_dfs = read_inputs(
        spark, data, "gps_fixes", "players", "blocked_regions", "saved_tiles"
    )
    PlayerMaps(spark, maps).explore(
        *input_dfs, RawEvents(spark, raw), _build_settings(PhoneRules, rules), run
    )


@_command
def merge_tiles(spark: SparkSession, data: str, maps: str) -> None:
    """Merge the server's snapshot of saved tiles into the player maps."""
    PlayerMaps(spark, maps).merge_snapshot(read_input(spark, data, "saved_tiles"))


@_command
def assign(
    spark: SparkSession, data: str, ledger: str, raw: str, as_of: datetime
) -> None:
    """Assign every eligible player to the active experiments."""
    attributes_df = build_user_attributes(
        *read_inputs(spark, data, "players", "devices")
    )
    definitions_df, assignments_df = read_inputs(
        spark, data, "experiments", "stored_assignments"
    )
    ExperimentLedger(spark, ledger).assign(
        attributes_df, definitions_df, assignments_df, as_of, RawEvents(spark, raw)
    )


@_command
def attribute(spark: SparkSession, data: str, ledger: str, raw: str) -> None:
    """Attribute conversion calls to the variants in the experiment ledger."""
    ExperimentLedger(spark, ledger).attribute(
        read_input(spark, data, "conversion_calls"), RawEvents(spark, raw)
    )


@_command
def reset(
    spark: SparkSession,
    data: str,
    maps: str | None = None,
    ledger: str | None = None,
    fixes: str | None = None,
) -> None:
    """Apply reset requests to the player maps, the experiment ledger and a stored table of GPS fixes."""
    requests_df = read_input(spark, data, "reset_requests")
    if maps:
        PlayerMaps(spark, maps).reset(requests_df)
    if ledger:
        ExperimentLedger(spark, ledger).reset(requests_df)
    if fixes:
        reset_users(
            UserTable(spark, fixes, schemas.GPS_FIXES), requests_df, "timestamp"
        )


@_command
def archive(
    spark: SparkSession, source: str, state: str, raw: str, max_files: int = MAX_FILES
) -> StreamRun:
    """Archive the event stream to the raw event store."""
    return StreamArchive(spark, state, raw), read_record_stream(
        spark, source, max_files
    )


@_command
def detect(
    spark: SparkSession,
    source: str,
    state: str,
    alerts: str,
    rules: Sequence[str] = (),
    cooldown: Sequence[str] = (),
    max_files: int | None = None,
) -> StreamRun:
    """Run fraud detection on streamed pings in arrival order, and publish alerts."""
    settings = _build_settings(ServerRules, rules), _build_settings(Cooldown, cooldown)
    return ArrivalOrderDetector(spark, state, alerts, *settings), read_record_stream(
        spark, source, max_files
    )


@_command
def detect_in_order(
    spark: SparkSession,
    source: str,
    state: str,
    rules: Sequence[str] = (),
    max_files: int | None = None,
) -> ClockedStreamRun:
    """Run fraud detection on streamed pings in event-time order."""
    return EventTimeDetector(
        spark, state, _build_settings(ServerRules, rules)
    ), read_record_stream(spark, source, max_files)


@_command
def risk_alarm(
    spark: SparkSession,
    alerts: str,
    state: str,
    threshold: int = MAX_HIGH_RISK_ALERTS,
    disorder: str = "1 minute",
) -> ClockedStreamRun:
    """Raise an alarm when 'detect' publishes too many high-risk alerts."""
    alerts_df = BatchLog(spark, alerts, PUBLISHED_ALERT_SCHEMA, "json").stream()
    return HighRiskAlarm(spark, state, threshold, disorder=disorder), alerts_df


@_command
def volume_alarm(
    spark: SparkSession,
    source: str,
    state: str,
    thresholds: Sequence[int] = (MAX_RECORDS,),
    disorder: str = "1 minute",
) -> ClockedStreamRun:
    """Raise an alarm when event volume is too high for two consecutive periods. Any backlog is one micro-batch."""
    return VolumeAlarm(spark, state, thresholds, disorder), read_record_stream(
        spark, source
    )


@_command
def tick(spark: SparkSession, state: str, now: datetime) -> None:
    """Send a heartbeat to an alarm or 'detect-in-order' job, running or not, marking input complete up to --now."""
    advance_clock(spark, state, epoch_ms(now))


@_command
def drop_retries(
    spark: SparkSession, raw: str, state: str, lines: bool = False
) -> StreamRun:
    """Stream raw events and write them with retries deduplicated. Any backlog is one micro-batch."""
    return RetryDeduplicator(spark, state), RawEvents(spark, raw, lines=lines).stream()


@_command
def live_activity(
    spark: SparkSession,
    raw: str,
    state: str,
    max_files: int = MAX_FILES,
    lines: bool = False,
) -> StreamRun:
    """Stream raw events and update the hourly activity metrics."""
    return LiveActivity(spark, state), RawEvents(spark, raw, lines=lines).stream(
        max_files
    )


@_command
def live_sessions(
    spark: SparkSession,
    raw: str,
    state: str,
    max_files: int = MAX_FILES,
    lines: bool = False,
) -> StreamRun:
    """Stream raw events and update the session metrics."""
    return LiveSessions(spark, state), RawEvents(spark, raw, lines=lines).stream(
        max_files
    )


@_command
def live_totals(
    spark: SparkSession,
    source: str,
    state: str,
    data: str,
    ledger: str | None = None,
    max_files: int = MAX_FILES,
) -> StreamRun:
    """Stream conversion calls and update the experiment totals, applying the ledger's reset cutoffs if given."""
    assignments_df = read_input(spark, data, "stored_assignments")
    if ledger:
        assignments_df = Cutoffs.of(spark, ledger).since(
            assignments_df, "assignment_timestamp"
        )
    job = LiveExperimentTotals(
        spark, state, materialize(get_first_assignments(assignments_df))
    )
    return job, read_parquet_stream(spark, source, schemas.CONVERSION_CALLS, max_files)


@_command
def live_visits(
    spark: SparkSession,
    source: str,
    state: str,
    data: str,
    maps: str | None = None,
    max_files: int = MAX_FILES,
) -> StreamRun:
    """Stream GPS fixes and update each tile's first and last visit, applying the maps' reset cutoffs if given."""
    saved_tiles_df = read_input(spark, data, "saved_tiles")
    fixes_df = read_parquet_stream(spark, source, schemas.GPS_FIXES, max_files)
    if maps:
        cutoffs = Cutoffs.of(spark, maps)
        saved_tiles_df = cutoffs.since(saved_tiles_df, "saved_ms")
        fixes_df = cutoffs.since(fixes_df, "timestamp")
    return LiveTileVisits(spark, state, saved_tiles_df), fixes_df


@_command
def live_explore(
    spark: SparkSession,
    source: str,
    state: str,
    data: str,
    maps: str | None = None,
    raw: str | None = None,
    tables: str | None = None,
    rules: Sequence[str] = (),
    max_files: int | None = None,
) -> StreamRun:
    """Stream GPS fixes to award tiles, update the player maps and publish game events."""
    static_dfs = read_inputs(spark, data, "players", "blocked_regions", "saved_tiles")
    warehouse = Warehouse(spark, tables) if tables else None
    job = LiveExploration(
        spark,
        state,
        *static_dfs,
        _build_settings(PhoneRules, rules),
        maps,
        raw,
        warehouse,
    )
    return job, read_parquet_stream(spark, source, schemas.GPS_FIXES, max_files)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = parameter.annotation
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_sequence = typing.get_origin(option_type) is Sequence
    if is_sequence or isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=_ARGUMENT_PARSERS.get(option_type, option_type),
        nargs="+" if is_sequence else None,
        required=required,
        default=None if required else parameter.default,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailmark", description="Analytics jobs for location-based games."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser(
        "list", help="List the ready-made plans that 'query' can run."
    )
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation in (StreamRun, ClockedStreamRun):
            run_mode_group = subparser.add_mutually_exclusive_group()
            run_mode_group.add_argument(
                "--every", help="keep running at this interval, such as '10 seconds'"
            )
            if signature.return_annotation == ClockedStreamRun:
                run_mode_group.add_argument(
                    "--until",
                    type=_ARGUMENT_PARSERS[datetime],
                    help="catch up, then advance the clock to this",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Without ``--every``, a streaming command stops after processing all available input."""
    options = vars(_build_parser().parse_args(argv))
    command, trigger_interval, until = (
        options.pop(option, None) for option in ("command", "every", "until")
    )
    if command == "list":
        for plan_name, plan in get_all_plans().items():
            print(f"{plan_name:28}{plan.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trailmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"trailmark {options.get('job_name', command)}"
    )
    if stream_run := _COMMANDS[command](spark, **options):
        job, stream_df = stream_run
        if trigger_interval:
            job.follow(stream_df, trigger_interval)
        elif until:
            job.run_to_end(stream_df, epoch_ms(until))
        else:
            job.catch_up(stream_df)
