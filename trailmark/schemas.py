"""The declared shapes of the game's data, and the names that the app gives to things."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four kinds of event that the app sends.
EXPLORATION_EVENT = "location_exploration"
ACTION_EVENT = "user_action"
SUSPICIOUS_EVENT = "suspicious_activity"
LIFECYCLE_EVENT = "app_lifecycle"
EVENT_TYPES = (EXPLORATION_EVENT, ACTION_EVENT, SUSPICIOUS_EVENT, LIFECYCLE_EVENT)

# The ids that the app sends for signed-out play and for a phone without an id.
ANONYMOUS_USER = "anonymous"
UNKNOWN_DEVICE = "unknown"

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_MAP = MapType(STRING, STRING)


def build_struct(*parts: StructType, **fields: DataType) -> StructType:
    """A struct with the fields of ``parts`` followed by ``fields``, all nullable."""
    inherited = [field for part in parts for field in part.fields]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in fields.items()]
    )


DEVICE_INFO = build_struct(
    device_id=STRING,
    platform=STRING,
    app_version=STRING,
    os_version=STRING,
    network_type=STRING,
)
LOCATION = build_struct(
    latitude=DOUBLE,
    longitude=DOUBLE,
    accuracy=DOUBLE,
    speed=DOUBLE,
    altitude=DOUBLE,
    heading=DOUBLE,
)

# An event as the phone sends it. ``timestamp`` is the phone's clock in epoch milliseconds.
ENVELOPE = build_struct(
    event_type=STRING,
    timestamp=LONG,
    user_id=STRING,
    session_id=STRING,
    device_info=DEVICE_INFO,
    location=LOCATION,
    metadata=STRING_MAP,
)

# An event once it has landed: the server adds an id to break ties, and its own clock.
GAME_EVENTS = build_struct(build_struct(event_id=LONG, received_at=TIMESTAMP), ENVELOPE)

STREAM_RECORDS = build_struct(
    record_id=LONG, shard_id=STRING, arrived_at=TIMESTAMP, payload=STRING
)
UPLOAD_BATCHES = build_struct(upload_id=LONG, received_at=TIMESTAMP, body=STRING)

GPS_FIXES = build_struct(
    fix_id=LONG,
    user_id=STRING,
    device_id=STRING,
    session_id=STRING,
    platform=STRING,
    app_version=STRING,
    timestamp=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    accuracy=DOUBLE,
    speed=DOUBLE,
)
SAVED_TILES = build_struct(
    user_id=STRING,
    tile_x=INT,
    tile_y=INT,
    tile_z=INT,
    center_point=build_struct(lat=DOUBLE, lng=DOUBLE),
    saved_ms=LONG,
)
BLOCKED_REGIONS = build_struct(
    region_id=LONG,
    region_name=STRING,
    min_lat=DOUBLE,
    max_lat=DOUBLE,
    min_lng=DOUBLE,
    max_lng=DOUBLE,
)

PLAYERS = build_struct(
    user_id=STRING,
    level=INT,
    created_at=STRING,
    platform=STRING,
    app_version=STRING,
    device_id=STRING,
    upload_enabled=BOOLEAN,
    review_label=INT,
)
DEVICES = build_struct(device_id=STRING, model=STRING)
RESET_REQUESTS = build_struct(user_id=STRING, requested_ms=LONG)

VARIANT = build_struct(
    variant_id=STRING, variant_name=STRING, traffic_weight=DOUBLE, config=STRING_MAP
)
TARGETING_RULE = build_struct(
    attribute=STRING, operator=STRING, value=build_struct(s=STRING, n=DOUBLE, b=BOOLEAN)
)
EXPERIMENTS = build_struct(
    list_position=LONG,
    test_name=STRING,
    test_id=STRING,
    variants=ArrayType(VARIANT),
    targeting_rules=ArrayType(TARGETING_RULE),
    traffic_allocation=DOUBLE,
    start_date=STRING,
    end_date=STRING,
    status=STRING,
    primary_metric=STRING,
    secondary_metrics=ArrayType(STRING),
)
STORED_ASSIGNMENTS = build_struct(
    user_id=STRING,
    device_id=STRING,
    test_name=STRING,
    variant_id=STRING,
    variant_name=STRING,
    assignment_timestamp=LONG,
    config=STRING_MAP,
)
CONVERSION_CALLS = build_struct(
    conversion_id=LONG,
    user_id=STRING,
    test_name=STRING,
    metric_name=STRING,
    value=DOUBLE,
    timestamp=LONG,
)
