import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import DAY_START, column
from tests.compare import assert_same_rows
from trailmark.operators.sessions import session_action_metrics
from trailmark.operators.timeline import Timeline

ACTION_COUNT = 3000


def flood(spark: SparkSession, timestamp_expr: str) -> DataFrame:
    """Build the actions of a single session with a null session ID, all with the same timestamp."""
    return spark.range(ACTION_COUNT).selectExpr(
        "id AS event_id",
        "'bot' AS user_id",
        "string(NULL) AS session_id",
        "'ios' AS platform",
        "2024 AS year",
        "3 AS month",
        "2 AS day",
        f"bigint({timestamp_expr}) AS timestamp",
        "nullif(string(id % 7), '0') AS action_type",
    )


@pytest.mark.parametrize("timestamp", [str(DAY_START), "NULL"])
def test_action_sequence_preserves_order_for_identical_timestamps(cramped, timestamp):
    metrics_df = session_action_metrics(flood(cramped, timestamp))
    expected_sequence = ",".join(
        str(event_id % 7) for event_id in range(ACTION_COUNT) if event_id % 7
    )
    actual_df = metrics_df.select(
        "total_actions", "unique_action_types", "action_sequence"
    )
    assert_same_rows(actual_df, [(ACTION_COUNT, 6, expected_sequence)])


def test_actions_with_identical_timestamps_are_split_into_small_ordered_chunks(cramped):
    chunk_ids = column(
        Timeline(("user_id",)).with_piece(flood(cramped, str(DAY_START)), "piece"),
        "piece",
        "event_id",
    )
    assert len(chunk_ids) == ACTION_COUNT and chunk_ids == sorted(chunk_ids)
    assert max(map(chunk_ids.count, set(chunk_ids))) < ACTION_COUNT / 20
