"""Parse typed values from loosely typed text. Invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.columns import ColumnOrName

_INTEGER_PATTERN = r"^ *+([+-]?[0-9]++) *+\z"
_NUMBER_PATTERN = (
    r"^ *+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *+\z"
)

# Reader options that make Spark accept standard JSON only.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def try_parse_int(text: ColumnOrName) -> Column:
    """Parse an optionally signed 32-bit integer. Anything else, such as ``12.7``, returns null."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def try_parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal with an optional exponent. ``NaN``, ``1d`` and ``0x1p3`` return null."""
    return finite_or_null(F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace infinities with null. Unlike ``when``, this references the input once, so it is parsed only once."""
    return F.get(F.array_remove(F.array_remove(F.array(value), math.inf), -math.inf), 0)


def try_parse_json_object(text: ColumnOrName) -> Column:
    """Parse the text as a variant if it is exactly one complete JSON object, otherwise return null.

    Spark's parser stops after the first value and ignores trailing content. To detect trailing content,
    the text is wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap_if_valid(array: Column) -> Column:
        sentinel_matches = F.try_variant_get(array, "$[1]", "long") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(array, "$[0]", "variant"))

    return F.when(
        F.rlike(text, F.lit(r"^\s*+\{")),
        F.transform(F.array(wrapped), unwrap_if_valid)[0],
    )


def json_type(document: ColumnOrName, path: str) -> Column:
    """Return the Spark type name at ``path``, such as ``STRING`` or ``BIGINT``, or null if the path is missing."""
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))


def json_string(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string."""
    return F.when(
        json_type(document, path) == "STRING",
        F.try_variant_get(document, path, "string"),
    )


def json_integer(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON number with no fraction or exponent that fits in 64 bits."""
    return F.when(
        json_type(document, path) == "BIGINT", F.try_variant_get(document, path, "long")
    )


def json_number(document: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a finite JSON number. Quoted numbers return null."""
    is_numeric = json_type(document, path).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(
        is_numeric, finite_or_null(F.try_variant_get(document, path, "double"))
    )


def to_sorted_json(mapping: ColumnOrName) -> Column:
    """Serialize a map to JSON with sorted keys, so that equal maps produce identical strings."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(mapping))))
