"""Tests for the on-disk size of a daily raw partition."""

from datetime import date

from tests.builders import column, event, make_df
from tests.faults import list_data_files
from trailmark.jobs.daily import LoadReport, run_daily_etl
from trailmark.schemas import GAME_EVENTS
from trailmark.sources.raw import RawEvents
from trailmark.sources.warehouse import LOCATIONS_TABLE, Warehouse


def test_raw_partition_is_compact_and_loads_fully_as_json_lines(spark, tmp_path):
    raw_store = RawEvents(spark, str(tmp_path / "raw"))
    warehouse_path = str(tmp_path / "tables")
    raw_store.append(make_df(spark, GAME_EVENTS, map(event, range(400))))
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 400 * 50
    assert run_daily_etl(
        spark,
        "test",
        raw_store.path,
        warehouse_path,
        None,
        [date(2024, 3, 2)],
        lines=True,
    ) == LoadReport(400, 0)
    assert column(
        Warehouse(spark, warehouse_path).table(LOCATIONS_TABLE).read(), "event_id"
    ) == list(range(400))
