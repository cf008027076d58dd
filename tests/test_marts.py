"""Tests for type casting, the quality gate, the marts and their checks, using rows with known expected results."""

import pytest
from pyspark.sql.functions import col
from barmart.operators.bars import (
    union_batches,
    enrich,
    normalize,
    select_universe,
    with_ingestion_timestamp,
)
from barmart.operators.marts import build_facts, build_staging, build_ticker_summary
from barmart.plans import inputs
from barmart.schemas import MART_COLUMNS, STORED_NAMES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import START_DATE, RUN_TS, make_bar, day, make_table_df, make_raw_bar

# Synthetic prices for tickers in the default universe.
GOLDEN_CSV_LINES = [
    "2024-01-02,100.0,103.0,99.0,102.0,1000,AAPL",
    "2024-01-03,102.0,104.5,98.25,99.0,2001,AAPL",
    "2024-01-04,99.0,99.0,99.0,99.0,0,AAPL",
    "2024-01-02,300.0,305.0,295.0,301.0,3000000000,MSFT",
    "2024-01-03,301.0,312.0,300.0,310.126,1000000000,MSFT",
]

# Case name -> (synthetic CSV line, passes the quality gate, included in the fact table).
EDGE_CASES = {
    "null_date": (",10,11,9,10,5,AAPL", True, False),
    "bad_date": ("n/a,10,11,9,10,5,AAPL", True, False),
    "null_close": ("2024-01-02,10,11,9,,5,AAPL", True, False),
    "nan_close": ("2024-01-02,10,11,9,NaN,5,AAPL", True, False),
    "null_volume": ("2024-01-02,10,11,9,10,,AAPL", True, False),
    "negative_volume": ("2024-01-02,10,11,9,10,-5,AAPL", True, False),
    "bad_open": ("2024-01-02,abc,11,9,10,5,AAPL", True, True),
    "zero_open": ("2024-01-02,0,11,0,10,5,AAPL", True, True),
    "flat_bar": ("2024-01-02,10,10,10,10,5,AAPL", True, True),
    "close_above_high": ("2024-01-02,10,11,9,12,5,AAPL", True, True),
    "negative_low": ("2024-01-02,,11,-1,10,5,AAPL", False, True),
    "inverted": ("2024-01-02,10,9,11,10,5,AAPL", False, True),
    "inverted_no_volume": ("2024-01-02,10,9,11,10,0,AAPL", False, False),
    "exactly_50": ("2024-01-02,10,15,10,15,5,AAPL", True, True),
    "rounds_to_50": ("2024-01-02,0.3,0.45,0.3,0.45,5,AAPL", True, True),
    "above_50": ("2024-01-02,10,16,10,15.01,5,AAPL", True, True),
    "below_minus_50": ("2024-01-02,10,10,4,4.99,5,AAPL", True, True),
    "unknown_ticker": ("2024-01-02,10,11,9,10,5,ZZZZ", True, True),
    "unknown_ticker_again": ("2024-01-03,10,11,9,10,5,ZZZZ", True, True),
    "null_ticker": ("2024-01-02,10,11,9,10,5,", True, True),
}


def make_fact_df(spark, csv_lines):
    return build_facts(
        with_ingestion_timestamp(
            enrich(
                normalize(
                    make_table_df(
                        spark, "raw_bars", [make_raw_bar(line) for line in csv_lines]
                    )
                )
            ),
            RUN_TS,
        )
    )


@pytest.mark.parametrize("kept", [True, False])
def test_fact_table_filters_edge_case_rows(spark, kept):
    csv_lines = [line for line, _, is_fact in EDGE_CASES.values() if is_fact == kept]
    assert make_fact_df(spark, csv_lines).count() == (len(csv_lines) if kept else 0)


def test_mean_return_rounds_ties_away_from_zero(spark):
    closes_by_ticker = {"UP": (100.0001, 100.0002), "DOWN": (99.9999, 99.9998)}
    bars = [
        make_bar(ticker, open=100.0, close=close)
        for ticker, closes in closes_by_ticker.items()
        for close in closes
    ]
    summary_df = build_ticker_summary(
        build_facts(
            enrich(
                make_table_df(
                    spark,
                    "daily_bars",
                    [*bars, make_bar("NONE", open=0.0, close=1.005)],
                )
            )
        )
    )
    assert collect_sorted_rows(
        summary_df, "ticker", "avg_daily_return", "all_time_low"
    ) == [
        ("DOWN", -0.0002, 100.0),
        ("NONE", None, 1.01),
        ("UP", 0.0002, 100.0),
    ]


def test_duplicating_facts_only_doubles_trading_day_count(spark, sample_dir):
    facts_df = inputs.facts(spark, sample_dir)
    expected_df = build_ticker_summary(facts_df).withColumn(
        "total_trading_days", 2 * col("total_trading_days")
    )
    assert_same_rows(
        build_ticker_summary(facts_df.union(facts_df).repartition(7)),
        expected_df,
        tolerance=0,
    )


def test_staging_renames_and_drops_columns_but_keeps_all_rows(spark):
    raw_df = enrich(
        make_table_df(spark, "daily_bars", [make_bar(None, None, volume=0.0)])
    ).withColumnsRenamed(STORED_NAMES)
    assert (build_staging(raw_df).columns, build_staging(raw_df).count()) == (
        list(MART_COLUMNS),
        1,
    )


def test_normalize_nulls_only_non_finite_values_in_typed_input(spark):
    normalized_df = normalize(
        make_table_df(
            spark,
            "daily_bars",
            [make_bar(open=float("nan"), high=float("inf"), bar_id=1)],
        )
    )
    assert collect_sorted_rows(
        normalized_df, "bar_id", "date", "open", "high", "low"
    ) == [(1, START_DATE, None, None, 9.0)]


def test_universe_includes_start_date_and_excludes_end_date(spark):
    bars_df = make_table_df(
        spark,
        "daily_bars",
        [
            make_bar(ticker, day(offset))
            for ticker in ("AAA", "aaa")
            for offset in range(5)
        ],
    )
    universe_df = make_table_df(
        spark,
        "watchlists",
        [{"ticker": "AAA", "start_date": day(offset)} for offset in (1, 2)],
    )
    assert collect_sorted_rows(
        select_universe(bars_df, universe_df, day(3)), "ticker", "date"
    ) == [("AAA", day(1)), ("AAA", day(2))]


def test_batches_are_unioned_by_column_name(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 3 AS c, 4 AS a")
    assert collect_sorted_rows(union_batches([first_df, first_df, second_df])) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]
    with pytest.raises(ValueError):
        union_batches([])
