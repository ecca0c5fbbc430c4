"""Parse events from JSON files. Each file's layout is detected from its content, on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.functions.columns import with_column_evaluated_once
from trailmark.functions.parsing import STRICT_JSON_OPTIONS
from trailmark.schemas import ENVELOPE, STRING, build_struct

# Supported layouts: JSON Lines, a JSON array of events, or a single multiline event.
LAYOUT_LINES = "lines"
LAYOUT_ARRAY = "array"
LAYOUT_SINGLE = "single"

# Holds the raw text of any record Spark could not fully parse, including records with a field type mismatch.
CORRUPT_RECORD_COLUMN = "_unread"
READ_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Matches a closing brace followed by text that cannot continue the object. Matches inside strings are false positives.
_TRAILING_TEXT_PATTERN = r'\}\s*+(?:,\s*+(?!")|[^,}\]\s])'


def _is_single_json_value(text: Column) -> Column:
    """Check for exactly one JSON value. Spark ignores trailing text, so wrap it in an array and check the length."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2)


def corruption_reason(text: Column) -> Column:
    """Return the reason the text is not a valid event, or null if it is exactly one JSON object."""
    return F.when(
        ~(text.rlike(r"^\s*+\{") & _is_single_json_value(text)),
        "an event is not one complete JSON object",
    )


def parse_event_files(files: DataFrame, event_schema: StructType) -> DataFrame:
    """Parse each file's full text (``value``) into rows of ``layout``, ``event`` and ``damage`` (the parse error).

    Every file yields at least one row; ``event`` is null for blank or corrupt records.
    A type mismatch does not count as corruption: the field is read as null and other fields are unaffected.
    """
    text = F.col("text")
    record = F.col("piece")
    layout = F.col("layout")
    has_bom = F.col("value").startswith("\N{BYTE ORDER MARK}")
    df = with_column_evaluated_once(
        files,
        "text",
        F.when(has_bom, F.substr("value", F.lit(2))).otherwise(F.col("value")),
    )
    is_array = text.rlike(r"^\s*+\[")
    is_single = _is_single_json_value(text) & text.rlike(r"\S[^\S\n]*+\n\s*+\S")
    df = with_column_evaluated_once(
        df,
        "layout",
        F.when(is_array, LAYOUT_ARRAY)
        .when(is_single, LAYOUT_SINGLE)
        .otherwise(LAYOUT_LINES),
    )

    array_elements = F.when(
        _is_single_json_value(text),
        F.array_append(F.from_json(text, "array<string>", STRICT_JSON_OPTIONS), ""),
    )
    records = (
        F.when(layout == LAYOUT_LINES, F.split(text, "\n"))
        .when(layout == LAYOUT_SINGLE, F.array(text))
        .otherwise(array_elements)
    )
    df = df.withColumn("piece", F.explode_outer(records))
    df = with_column_evaluated_once(
        df,
        "event",
        F.from_json(
            record,
            build_struct(event_schema, **{CORRUPT_RECORD_COLUMN: STRING}),
            READ_OPTIONS,
        ),
    )

    maybe_corrupt = (
        F.isnotnull(f"event.{CORRUPT_RECORD_COLUMN}")
        | record.rlike(_TRAILING_TEXT_PATTERN)
    ) & record.rlike(r"\S")
    parse_error = F.when(record.isNull(), "the array is cut off or malformed").when(
        maybe_corrupt, corruption_reason(record)
    )
    df = with_column_evaluated_once(df, "damage", parse_error)
    event = F.when(
        F.isnull("damage") & record.contains("{"),
        F.col("event").dropFields(CORRUPT_RECORD_COLUMN),
    )
    return df.select(
        *files.drop("value").columns, "layout", event.alias("event"), "damage"
    )


def with_event_ids(events: DataFrame) -> DataFrame:
    """Fill missing ``event_id`` values with a content hash. Devices send events without an id."""
    return events.withColumn(
        "event_id",
        F.coalesce("event_id", F.xxhash64(F.to_json(F.struct(*ENVELOPE.names)))),
    )
