"""Tests for number parsing, date parsing and rounding expressions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barmart.functions.parsing import parse_date, parse_number
from barmart.functions.rounding import round_half_away
from barmart.session import scoped_settings, create_small_dataframe


def evaluate(spark, column_fn, data_type, values):
    input_df = create_small_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return [row[0] for row in input_df.select(column_fn(col("x"))).collect()]


def round_half_up(value, scale):
    return float(
        Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_returns_finite_value_or_null(spark, ansi):
    valid_inputs = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "3.": 3.0,
        "11071e2": 1107100.0,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1.2.3",
        "1 204",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
    ]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, parse_number, "string", [*valid_inputs, *invalid_inputs]
        ) == [*valid_inputs.values(), *[None] * len(invalid_inputs)]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date_returns_valid_date_or_null(spark, ansi):
    valid_inputs = [
        "2024-02-29",
        " 2024-02-29 ",
        "2024-02-29T00:00:00",
        "2024-02-29 23:00:00-05:00",
    ]
    invalid_inputs = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "12/31/2024",
        "2024-02-291",
        "2024-02-29x",
        "NaT",
    ]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, parse_date, "string", valid_inputs + invalid_inputs)
    assert parsed == [date(2024, 2, 29)] * len(valid_inputs) + [None] * len(
        invalid_inputs
    )


@pytest.mark.parametrize("places", [0, 2, 4, 10])
def test_decimal_ties_round_away_from_zero(spark, places):
    rng = random.Random(places)
    ties = [
        float(
            (Decimal(rng.randrange(-(10**7), 10**7)) + Decimal("0.5")).scaleb(-places)
        )
        for _ in range(2000)
    ]
    rounded = evaluate(spark, lambda x: round_half_away(x, places), "double", ties)
    assert rounded == [round_half_up(value, places) for value in ties]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e15, 1e15), min_size=50, max_size=200))
def test_rounding_matches_decimal_arithmetic(spark, values):
    rounded = evaluate(spark, lambda x: round_half_away(x, 4), "double", values)
    assert rounded == [round_half_up(value, 4) for value in values]
