"""Builders for small synthetic test records and DataFrames."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmark import schemas
from trailmark.schemas import DOUBLE, LONG, STRING, build_struct

# 2024-03-02 00:00 UTC.
DAY_START = 1_709_337_600_000

PING_SCHEMA = build_struct(
    event_id=LONG,
    user_id=STRING,
    timestamp=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    accuracy=DOUBLE,
)


def moment(epoch_ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=epoch_ms)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def event(
    event_id: int,
    timestamp: int | None = DAY_START,
    received: int | None = None,
    **fields,
) -> dict:
    """Build an event record. By default it is an exploration event whose arrival time equals its event time."""
    return {
        "event_id": event_id,
        "received_at": moment(timestamp if received is None else received),
        "event_type": schemas.EXPLORATION_EVENT,
        "timestamp": timestamp,
        "user_id": "ann",
        "session_id": "s1",
        "device_info": {"device_id": "d1", "platform": "ios"},
        "location": {"latitude": 10.0, "longitude": 20.0, "accuracy": 5.0},
        "metadata": {"tile_x": "1", "tile_y": "2", "tile_z": "17"},
        **fields,
    }


def fix(
    fix_id: int,
    timestamp: int,
    latitude: float | None = 10.0,
    longitude: float | None = 20.0,
    **fields,
) -> dict:
    return {
        "fix_id": fix_id,
        "user_id": "ann",
        "device_id": "d1",
        "session_id": "s1",
        "platform": "ios",
        "timestamp": timestamp,
        "latitude": latitude,
        "longitude": longitude,
        "accuracy": 5.0,
        **fields,
    }


def make_pings_df(spark: SparkSession, points: Iterable[tuple]) -> DataFrame:
    """Create one user's pings from ``(timestamp, latitude[, longitude[, accuracy]])`` tuples, with IDs starting at 0."""
    defaults = (None, None, 0.0, 5.0)
    return make_df(
        spark,
        PING_SCHEMA,
        [
            (event_id, "ann", *point, *defaults[len(point) :])
            for event_id, point in enumerate(points)
        ],
    )


def column(df: DataFrame, name: str, order: str | None = None) -> list:
    """Collect a column's values, sorted by the ``order`` column if given and by value otherwise."""
    return [row[name] for row in df.orderBy(order or name).collect()]
