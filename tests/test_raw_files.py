"""Tests for ingesting hand-written raw files in every JSON layout, some of them deliberately malformed."""

import json
import os
import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import DAY_START, column, event, make_df
from tests.compare import assert_same_rows
from tests.faults import crash_at, list_data_files
from trailmark.jobs.daily import run_daily_etl
from trailmark.schemas import EXPLORATION_EVENT, GAME_EVENTS
from trailmark.sources.batches import BatchLog
from trailmark.sources.raw import RawEvents
from trailmark.sources.warehouse import LOCATIONS_TABLE, Warehouse
from trailmark.streaming.ingest import AuditedIngest, IncrementalLoad


def make_raw_event(event_id: int, **overrides) -> dict:
    defaults = {
        "event_id": event_id,
        "event_type": EXPLORATION_EVENT,
        "timestamp": DAY_START,
        "user_id": "ann",
    }
    return defaults | {"metadata": {"message": '}{ ] "\n'}} | overrides


def to_json_lines(*events: dict) -> str:
    return "".join(json.dumps(record) + "\r\n" for record in events)


VALID_FILES = {
    "part-0.json": json.dumps(
        [make_raw_event(0), make_raw_event(1, location="mistyped")], indent=2
    ),
    "part-1.json": "\n"
    + to_json_lines(
        make_raw_event(2, location={"latitude": "north"}), make_raw_event(3)
    )
    + "  \n",
    "part-2.json": json.dumps(make_raw_event(4), indent=0),
    "part-3.json": json.dumps([make_raw_event(5)]),
    "part-4.json": "[]",
}
MALFORMED_FILES = {
    "cut-array.json": json.dumps([make_raw_event(10), make_raw_event(11)], indent=2)[
        :-40
    ],
    "unclosed.json": json.dumps([make_raw_event(12), make_raw_event(13)])[:-1],
    "cut-line.json": to_json_lines(make_raw_event(14), make_raw_event(15))[:-9],
    "cut-single.json": json.dumps(make_raw_event(16), indent=2)[:-1],
    "glued.json": json.dumps(make_raw_event(17)) + json.dumps(make_raw_event(18)),
    "two-arrays.json": to_json_lines([make_raw_event(19)], [make_raw_event(20)]),
    "no-objects.json": json.dumps([make_raw_event(21), 7]),
}


@pytest.fixture
def raw(spark, tmp_path) -> RawEvents:
    return RawEvents(spark, str(tmp_path / "raw"))


@pytest.fixture
def deliver(tmp_path):
    partition_dir = tmp_path / "raw" / "year=2024" / "month=03" / "day=02"
    partition_dir.mkdir(parents=True)

    def write_files(files: dict[str, str], mtime: int | None = None) -> None:
        for name, text in files.items():
            (partition_dir / name).write_bytes(text.encode())
            os.utime(partition_dir / name, mtime and (mtime, mtime))

    return write_files


def test_batch_and_incremental_loads_read_all_layouts_regardless_of_file_age(
    spark, raw, deliver, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    for files, mtime in (
        (VALID_FILES, None),
        ({"ancient.json": json.dumps([make_raw_event(6)], indent=1)}, 86_400),
    ):
        deliver(files, mtime)
        IncrementalLoad(spark, str(tmp_path / "state"), warehouse).catch_up(
            raw.stream()
        )
    assert_same_rows(
        raw.read().select("event_id", "metadata"),
        [(event_id, make_raw_event(0)["metadata"]) for event_id in range(7)],
    )
    assert column(warehouse.table(LOCATIONS_TABLE).read(), "event_id") == list(range(7))


@pytest.mark.parametrize(
    ("name", "lines"), [("cut-array.json", False), ("cut-line.json", True)]
)
def test_malformed_file_fails_daily_run_and_preserves_existing_partition(
    spark, raw, deliver, tmp_path, name, lines
):
    job_args = (
        spark,
        "test",
        raw.path,
        str(tmp_path / "tables"),
        None,
        [date(2024, 3, 2)],
    )
    deliver({"part-1.json": VALID_FILES["part-1.json"]})
    assert run_daily_etl(*job_args, lines=lines).loaded == 2
    files_before = list_data_files(tmp_path / "tables")
    deliver({name: MALFORMED_FILES[name]})
    with pytest.raises(Exception, match=f"{name} is damaged"):
        run_daily_etl(*job_args, lines=lines)
    assert list_data_files(tmp_path / "tables") == files_before


def test_ingest_quarantines_entire_malformed_files_and_accepts_redelivery(
    spark, raw, deliver, tmp_path
):
    ingest = AuditedIngest(spark, str(tmp_path / "state"))
    deliver(VALID_FILES | MALFORMED_FILES)
    with crash_at(
        BatchLog, "write", lambda log, *_: log.path.endswith("events"), after=True
    ):
        ingest.catch_up(raw.stream_files())
    ingest.catch_up(raw.stream_files())
    deliver(
        {"again.json": json.dumps([make_raw_event(10), make_raw_event(11)])}, 86_400
    )
    ingest.catch_up(raw.stream_files())

    layouts = ["array", "array", "lines", "lines", "single", "array"]
    expected = [(event_id, layout, 1) for event_id, layout in enumerate(layouts)] + [
        (10, "array", 2),
        (11, "array", 2),
    ]
    assert_same_rows(
        ingest.events.read().select("event_id", "layout", "run_number"), expected
    )
    filename_expr = "substring_index(file, '/', -1)"
    assert_same_rows(
        ingest.quarantine.read().selectExpr(filename_expr, "string(content)"),
        MALFORMED_FILES.items(),
    )
    stored_rows = [
        (file, "stored", count)
        for file, count in zip([*VALID_FILES, "again.json"], [2, 2, 1, 1, 0, 2])
    ]
    quarantined_rows = [(file, "quarantined", 0) for file in MALFORMED_FILES]
    assert_same_rows(
        ingest.ledger.read().selectExpr(filename_expr, "status", "events"),
        stored_rows + quarantined_rows,
    )


def test_insert_missing_parses_json_only_after_a_crash(spark, raw, monkeypatch):
    read_calls = []
    original_read_days = RawEvents.read_days
    monkeypatch.setattr(
        RawEvents,
        "read_days",
        lambda self, days: read_calls.append(days) or original_read_days(self, days),
    )

    def insert_events(count: int) -> None:
        raw.insert_missing(
            make_df(spark, GAME_EVENTS, map(event, range(count))), ["event_id"]
        )

    insert_events(2)
    insert_events(3)
    with crash_at(RawEvents, "append", after=True):
        insert_events(4)
    assert read_calls == []
    insert_events(5)
    insert_events(6)
    assert len(read_calls) == 1 and column(raw.read(), "event_id") == list(range(6))


def test_large_quarantined_files_are_stored_in_separate_row_groups(
    spark, raw, deliver, tmp_path
):
    # Truncated JSON arrays filled with synthetic random data.
    files = {
        f"{seed}.json": f'["{random.Random(seed).randbytes(600_000).hex()}'
        for seed in range(3)
    }
    deliver(files)
    ingest = AuditedIngest(spark, str(tmp_path / "state"))
    ingest.catch_up(raw.stream_files().coalesce(1))
    assert (
        sum(
            pq.read_metadata(path).num_row_groups
            for path in list_data_files(tmp_path / "state" / "quarantine")
        )
        == 3
    )
    assert {
        row["content"].decode() for row in ingest.quarantine.read().collect()
    } == set(files.values())


def test_append_arrays_limits_files_per_task(spark, raw, tmp_path):
    raw.append_arrays(
        make_df(spark, GAME_EVENTS, map(event, range(1200))), events_per_file=10
    )
    files_per_task = Counter(
        path.name.split("-")[1] for path in list_data_files(tmp_path)
    )
    assert max(files_per_task.values()) <= 12 and column(
        raw.read(), "event_id"
    ) == list(range(1200))
