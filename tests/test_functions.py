from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from trailmark.functions.clock import Interval, epoch_ms, iso_to_ms, time_parts
from trailmark.functions.columns import hash_to_unit_interval, floor_div, alias_columns
from trailmark.functions.geo import Point, tile_to_anchor, distance_km, point_to_tile
from trailmark.functions.hashing import combine_hashes, text_hash, text_hash_multiplier
from trailmark.functions.parsing import (
    try_parse_int,
    try_parse_double,
    try_parse_json_object,
    to_sorted_json,
)
from trailmark.schemas import DOUBLE, LONG, STRING, STRING_MAP, build_struct


def evaluate_expression(spark, data_type, inputs, expression) -> list:
    """Load the inputs into column ``x`` and return the expression's value for each row."""
    return [
        row[0]
        for row in make_df(
            spark, build_struct(x=data_type), [(value,) for value in inputs]
        )
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, data_type, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


def point(lat, lng) -> Point:
    return Point(F.lit(lat).cast("double"), F.lit(lng).cast("double"))


def test_try_parse_int_accepts_only_signed_32_bit_integers(spark):
    valid = {
        "7": 7,
        " +7 ": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2147483648",
        "12.7",
        "12.",
        "1e2",
        "",
        " ",
        "-",
        "1 2",
        "7\n",
        "\t7",
        "٧",
        "0x1",
        None,
    ]
    assert_expression_results(
        spark, STRING, try_parse_int("x"), valid | dict.fromkeys(invalid)
    )


def test_try_parse_double_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, " -.5 ": -0.5, "5.": 5.0, "1E-7": 1e-7, "+3e2": 300.0}
    invalid = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1,4",
        ".",
        "e5",
        "1\n",
        "",
        None,
    ]
    assert_expression_results(
        spark, STRING, try_parse_double("x"), valid | dict.fromkeys(invalid)
    )


def test_try_parse_json_object_requires_single_complete_object(spark):
    # The invalid inputs are synthetic.
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\r\n']
    invalid = [
        "",
        "null",
        "42",
        "[{}]",
        '{"a":1',
        "{}{}",
        "{} x",
        "{},1",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        None,
    ]
    assert_expression_results(
        spark,
        STRING,
        try_parse_json_object("x").isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_sorted_json_orders_keys_by_code_point_and_keeps_nulls(spark):
    serialized = evaluate_expression(
        spark,
        STRING_MAP,
        [{"😀": "/", "￮": None, "B": 'a"\n', "a": "é"}, {}, None],
        to_sorted_json("x"),
    )
    assert serialized == ['{"B":"a\\"\\n","a":"é","￮":null,"😀":"/"}', "{}", None]


def test_floor_div_rounds_down_and_is_exact_beyond_double_precision(spark):
    assert_expression_results(
        spark,
        LONG,
        floor_div("x", 10),
        {19: 1, -1: -1, -10: -1, 2**62 + 5: (2**62 + 5) // 10, None: None},
    )


def test_time_parts_use_utc_and_handle_out_of_range_timestamps(spark):
    cases = {
        1_709_251_199_999: ("2024-02-29 23:59:59", 2024, 2, 29, 23),
        -1: ("1969-12-31 23:59:59", 1969, 12, 31, 23),
        None: (None,) * 5,
    }
    parts = F.struct(*alias_columns(time_parts("x")))
    assert_expression_results(spark, LONG, parts, cases)
    assert evaluate_expression(spark, LONG, [2**63 - 1], parts)[0]["year"] is None


def test_iso_to_ms_defaults_to_utc_without_offset(spark):
    noon_ms = epoch_ms(datetime(2024, 3, 3, 12, tzinfo=timezone.utc))
    noon_inputs = [
        "2024-03-03T12:00Z",
        "2024-03-03T12:00:00",
        "2024-03-03T07:00:00.000-05:00",
        "2024-03-03T21:00+0900",
    ]
    invalid = ["", "soon", "2024-02-30", "2024-03-03T25:00Z", None]
    cases = (
        {"2024-03-03": noon_ms - 12 * 3_600_000}
        | dict.fromkeys(noon_inputs, noon_ms)
        | dict.fromkeys(invalid)
    )
    assert_expression_results(spark, STRING, iso_to_ms("x"), cases)


def test_interval_includes_start_and_excludes_end(spark):
    interval = Interval.before(
        datetime(1970, 1, 1, 3, tzinfo=timezone(timedelta(hours=1))), hours=2
    )
    assert_expression_results(
        spark,
        LONG,
        interval.holds("x"),
        {-1: False, 0: True, 7_199_999: True, 7_200_000: False},
    )
    with pytest.raises(ValueError):
        Interval(5, 5)


@pytest.mark.parametrize(
    ("start", "end", "km"),
    [
        ((10, 20), (10, 20), 0.0),
        ((0, 0), (1, 0), 111.194927),
        ((0, 179.5), (0, -179.5), 111.194927),
        ((12.3, 45.6), (-12.3, -134.4), 20015.086796),
    ],
)
def test_great_circle_distance(spark, start, end, km):
    assert evaluate_expression(
        spark, LONG, [0], distance_km(point(*start), point(*end))
    ) == [pytest.approx(km, rel=1e-8, abs=0)]


def test_distance_is_null_for_null_coordinate(spark):
    assert evaluate_expression(
        spark, LONG, [0], distance_km(point(None, 0), point(1, 0))
    ) == [None]


def test_tile_coordinates_are_out_of_bounds_at_poles(spark):
    tile = F.struct(*alias_columns(point_to_tile(Point(F.col("x"), F.lit(-122.4194)))))
    cases = {
        37.7749: (20964, 50662),
        90.0: (20964, -37761),
        -90.0: (20964, 168832),
        0.0: (20964, 65536),
        None: (20964, None),
    }
    assert_expression_results(spark, DOUBLE, tile, cases)


def test_tile_anchor_is_midpoint_of_west_edge(spark):
    assert evaluate_expression(
        spark, LONG, [50662], F.struct(*tile_to_anchor(F.lit(20964), "x"))
    ) == [(37.7739712953, -122.4206542969)]


def test_text_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    cases = {
        "": 0,
        "hello": 99162322,
        "user_1_exp_a": 585422013,
        "polygenelubricants": 2**31,
        "a😀": 1866116,
    }
    assert_expression_results(spark, STRING, F.abs(text_hash("x")), cases)


def test_combined_hash_equals_hash_of_concatenated_text(spark):
    suffix = F.lit("été🧭 and a tail long enough to wrap")
    combined_hash = combine_hashes(
        text_hash("x"), text_hash(suffix), text_hash_multiplier(suffix)
    )
    assert all(
        evaluate_expression(
            spark,
            STRING,
            ["", "polygenelubricants", "😀" * 50],
            combined_hash == text_hash(F.concat("x", suffix)),
        )
    )


def test_hash_to_unit_interval_is_uniform(spark):
    unit_hash = hash_to_unit_interval("id")
    min_value, max_value, first_quartile_count = (
        spark.range(20_000)
        .agg(F.min(unit_hash), F.max(unit_hash), F.count_if(unit_hash < 0.25))
        .first()
    )
    assert (
        0 <= min_value
        and max_value < 1
        and first_quartile_count == pytest.approx(5000, abs=250)
    )
