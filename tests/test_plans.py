"""Tests that every plan with reference SQL returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table
from tests.compare import assert_matches_sql, get_reference_sql
from trailmark.plans import get_all_plans
from trailmark.sources.inputs import INPUT_TABLES

PLANS = {
    name: plan for name, plan in get_all_plans().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, cramped, data_dir, rough_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a plan uses only one core on small data."""
    setups = {"ordinary": (spark, data_dir), "rough": (cramped, rough_dir)}

    def compare(name: str, tables: str) -> int:
        session, input_dir = setups[tables]
        return assert_matches_sql(
            PLANS[name](session, input_dir), get_reference_sql(PLANS[name]), input_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["ordinary", "rough"])
def test_plan_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0, "an empty result proves nothing"


@pytest.mark.parametrize(
    "name", ["daily_etl", "explore_tiles", "account_rings", "stream_dedupe_retries"]
)
def test_job_handles_empty_input_tables(spark, tmp_path, name):
    for table, schema in INPUT_TABLES.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{table}.parquet")
    assert (
        assert_matches_sql(
            PLANS[name](spark, str(tmp_path)),
            get_reference_sql(PLANS[name]),
            str(tmp_path),
        )
        == 0
    )
