"""The string hash that the app uses to assign players to experiment buckets.

It is the standard base-31 polynomial hash over UTF-16 code units, modulo 2**32. Since
``hash(a + b) = hash(a) * 31**len(b) + hash(b)``, each user ID and each test name is hashed once,
and combining a pair costs one multiplication.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.columns import ColumnOrName, as_column

_HASH_BASE = 31
_HASH_MODULUS = 1 << 32


def _utf16_code_units(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("...."), 0)


def _to_signed_int32(value: Column) -> Column:
    half_modulus = _HASH_MODULUS // 2
    return F.pmod(value + half_modulus, F.lit(_HASH_MODULUS)) - half_modulus


def text_hash(text: ColumnOrName) -> Column:
    """Return the hash of a string as a signed 32-bit value in a long column."""

    def update_hash(acc: Column, code_unit: Column) -> Column:
        return _to_signed_int32(
            acc * _HASH_BASE + F.conv(code_unit, 16, 10).cast("long")
        )

    return F.aggregate(_utf16_code_units(text), F.lit(0).cast("long"), update_hash)


def text_hash_multiplier(text: ColumnOrName) -> Column:
    """Return the multiplier applied to a prefix's hash when ``text`` is appended to it."""
    return F.aggregate(
        _utf16_code_units(text),
        F.lit(1).cast("long"),
        lambda acc, _: _to_signed_int32(acc * _HASH_BASE),
    )


def combine_hashes(
    prefix_hash: ColumnOrName,
    suffix_hash: ColumnOrName,
    suffix_multiplier: ColumnOrName,
) -> Column:
    """Compute the hash of two concatenated strings from their individual hashes and the suffix's multiplier."""
    return _to_signed_int32(
        as_column(prefix_hash) * as_column(suffix_multiplier) + as_column(suffix_hash)
    )
