"""The daily ETL job and the backfill for late or early events."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.clock import (
    DAY_MS,
    DAY_PARTITION_COLUMNS,
    Interval,
    date_from_parts,
    day_parts,
    period_start,
    utc_date,
)
from trailmark.functions.columns import any_of, fill_null
from trailmark.operators.sessions import daily_user_metrics, session_metrics
from trailmark.schemas import ACTION_EVENT, EXPLORATION_EVENT, SUSPICIOUS_EVENT
from trailmark.session import run_concurrently
from trailmark.sources.feeds import FEEDS, Feed, FeedStore
from trailmark.sources.raw import RawEvents
from trailmark.sources.scratch import staged
from trailmark.sources.tables import DatePartitionedTable, Day
from trailmark.sources.warehouse import (
    ACTIONS_TABLE,
    DAILY_METRICS_TABLE,
    EVENT_TABLES,
    LOCATIONS_TABLE,
    SESSIONS_TABLE,
    Warehouse,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of raw events read, and of those excluded because their event date is missing or differs from the partition."""

    loaded: int
    left_out: int


def _is_on_time() -> Column:
    """Return whether a raw event's date matches its partition date, or null if it has no timestamp."""
    return utc_date("timestamp") == date_from_parts()


def _list_existing_days(raw_store: RawEvents, dates: Iterable[date | Day]) -> list[Day]:
    days = {Day.of(day) for day in dates}
    if missing_days := days.difference(raw_store.days()):
        raise FileNotFoundError(
            f"{raw_store.path} has no folder for {', '.join(map(str, sorted(missing_days)))}"
        )
    return sorted(days)


def rebuild_daily_partitions(
    events: DataFrame,
    days: Sequence[Day],
    warehouse: Warehouse,
    feed_path: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Recompute the partitions for ``days`` from ``events`` and overwrite them in the five tables and the feeds.

    The events are read once regardless of the number of outputs, and the outputs are written concurrently.
    """
    spark = warehouse.spark

    def build_write_tasks(tables: dict[str, DataFrame]) -> Iterator[Callable[[], None]]:
        for name, df in tables.items():
            yield partial(warehouse.table(name).replace_days, df, days)
        for feed in feeds:
            if feed_path and feed.table in tables:
                yield partial(
                    FeedStore(spark, feed_path, feed).export, tables[feed.table], days
                )

    def write_metrics(locations: DataFrame, actions: DataFrame) -> None:
        with staged(session_metrics(locations, actions)) as sessions:
            run_concurrently(
                spark,
                *build_write_tasks(
                    {
                        SESSIONS_TABLE: sessions,
                        DAILY_METRICS_TABLE: daily_user_metrics(sessions),
                    }
                ),
            )

    with staged(events) as parsed:
        flattened = {name: flatten(parsed) for name, flatten in EVENT_TABLES.items()}
        run_concurrently(
            spark,
            partial(
                write_metrics, flattened[LOCATIONS_TABLE], flattened[ACTIONS_TABLE]
            ),
            *build_write_tasks(flattened),
        )


def run_daily_etl(
    spark: SparkSession,
    job_name: str,
    raw_path: str,
    table_path: str,
    feed_path: str | None,
    dates: Iterable[date | Day],
    feeds: Sequence[Feed] = FEEDS,
    lines: bool = False,
) -> LoadReport:
    """Load the raw partitions for ``dates`` into five tables and four feeds.

    Only events whose date matches their partition are loaded, so a late event can never overwrite
    an older partition; ``backfill_late_events`` handles those. A rerun overwrites only these dates.
    A missing raw partition raises, so that a wrong path can't wipe a day's data. A corrupt file also
    raises before anything is overwritten. ``lines`` specifies the file layout, as in ``RawEvents``.
    """
    raw_store = RawEvents(spark, raw_path, lines=lines)
    days = _list_existing_days(raw_store, dates)
    observation = Observation()
    events = raw_store.read_days(days).withColumn(
        "kept", fill_null(_is_on_time(), False)
    )
    events = events.observe(
        observation,
        F.count("*").alias("loaded"),
        F.count_if(~F.col("kept")).alias("left_out"),
    )
    rebuild_daily_partitions(
        events.filter("kept").drop("kept", *DAY_PARTITION_COLUMNS),
        days,
        Warehouse(spark, table_path),
        feed_path,
        feeds,
    )
    report = LoadReport(**observation.get) if days else LoadReport(0, 0)
    log.info(
        "%s: loaded %d raw events of %d dates, left out %d",
        job_name,
        report.loaded,
        len(days),
        report.left_out,
    )
    return report


def backfill_late_events(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    feed_path: str | None = None,
    arrival_dates: Iterable[date | Day] | None = None,
    feeds: Sequence[Feed] = FEEDS,
    lines: bool = False,
) -> list[Day]:
    """Rebuild each day that has events in another day's raw partition, and return the rebuilt days.

    ``arrival_dates`` selects the raw partitions to scan (default: all). Late and early events are persisted
    alongside the tables, so a nightly run can scan only the latest partition without losing earlier results.
    """
    raw_store = RawEvents(spark, raw_path, lines=lines)
    scanned_days = (
        raw_store.days()
        if arrival_dates is None
        else _list_existing_days(raw_store, arrival_dates)
    )
    late_events_table = DatePartitionedTable(
        spark, f"{table_path}/stray_events", raw_store.schema, DAY_PARTITION_COLUMNS
    )
    is_stored_type = F.col("event_type").isin(
        EXPLORATION_EVENT, ACTION_EVENT, SUSPICIOUS_EVENT
    )
    late_events_table.replace_days(
        raw_store.read_days(scanned_days).filter(is_stored_type & ~_is_on_time()),
        scanned_days,
    )

    event_date_columns = [
        period_start("timestamp", DAY_MS),
        *day_parts(utc_date("timestamp")).values(),
    ]
    date_rows = sorted(
        late_events_table.read_days(scanned_days)
        .select(event_date_columns)
        .toDF("ms", *DAY_PARTITION_COLUMNS)
        .distinct()
        .dropna()
        .collect()
    )
    days = [Day(*row[1:]) for row in date_rows]
    if days:
        in_affected_days = any_of(
            [Interval(row["ms"], row["ms"] + DAY_MS).holds() for row in date_rows]
        )
        events = (
            raw_store.read_days(days)
            .filter(_is_on_time())
            .unionByName(late_events_table.read().filter(in_affected_days))
        )
        rebuild_daily_partitions(
            events.drop(*DAY_PARTITION_COLUMNS),
            days,
            Warehouse(spark, table_path),
            feed_path,
            feeds,
        )
    log.info("rebuilt %d days with late or early events", len(days))
    return days
