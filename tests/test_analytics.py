"""Test recursive indicators against pure-Python references, and analytics against hand-computed results."""

from datetime import date, datetime
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from barmart.analytics import anomalies, indicators, prices, risk
from barmart.operators import coverage, history
from barmart.plans import tickers
from barmart.plans.statements import with_shared_views
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import make_bar, make_bars_from_closes, day, make_table_df


def load_bar_histories(data_dir):
    query = "SELECT list(current_bars ORDER BY date) AS bars FROM current_bars GROUP BY ticker"
    return run_sql(data_dir, with_shared_views(query))["bars"].to_pylist()


def build_indicator_records(bars, **lines):
    return [
        {
            "ticker": bar["ticker"],
            "date": bar["date"],
            **dict(zip(lines, values, strict=True)),
        }
        for bar, *values in zip(bars, *lines.values(), strict=True)
    ]


def exponential_average(values, span):
    return list(
        accumulate(
            values, lambda average, value: average + 2 / (span + 1) * (value - average)
        )
    )


def wilder_average(values):
    seeded = [sum(values[:14]) / 14, *values[14:]]
    return list(accumulate(seeded, lambda average, value: (13 * average + value) / 14))


def subtract_series(first, second):
    return [left - right for left, right in zip(first, second, strict=True)]


def make_daily_bars_df(spark, closes):
    return make_table_df(spark, "daily_bars", make_bars_from_closes("AAA", closes))


def make_corporate_actions_df(spark, *actions):
    records = [
        {
            "action_id": action_id,
            "ticker": "AAA",
            "ex_date": day(offset),
            "action_type": action_type,
            "amount": amount,
        }
        for action_id, (offset, action_type, amount) in enumerate(actions)
    ]
    return make_table_df(spark, "corporate_actions", records)


def test_macd_matches_reference_implementation(spark, data_dir):
    expected = []
    for bars in load_bar_histories(data_dir):
        fast_ema, slow_ema = (
            exponential_average([bar["close"] for bar in bars], span)
            for span in (12, 26)
        )
        macd = subtract_series(fast_ema, slow_ema)
        signal = exponential_average(macd, 9)
        lines = {
            "ema_12": fast_ema,
            "ema_26": slow_ema,
            "macd": macd,
            "signal_line": signal,
        }
        expected += build_indicator_records(
            bars, **lines, histogram=subtract_series(macd, signal)
        )
    assert_same_rows(tickers.ema_macd(spark, data_dir), pa.Table.from_pylist(expected))


def test_rsi_and_atr_match_reference_implementation(spark, data_dir):
    expected = []
    for bars in (bars for bars in load_bar_histories(data_dir) if len(bars) >= 15):
        changes, true_ranges = [], []
        for prev_bar, bar in pairwise(bars):
            valid_prices = [
                price
                for price in (bar["high"], bar["low"], bar["close"], prev_bar["close"])
                if (price or 0) > 0
            ]
            changes.append(bar["close"] - prev_bar["close"])
            true_ranges.append(max(valid_prices) - min(valid_prices))
        avg_gains, avg_losses = (
            wilder_average([max(sign * change, 0) for change in changes])
            for sign in (1, -1)
        )
        rsi = [
            100 * gain / (gain + loss) if gain + loss else 50.0
            for gain, loss in zip(avg_gains, avg_losses, strict=True)
        ]
        expected += build_indicator_records(
            bars[14:], rsi=rsi, atr=wilder_average(true_ranges)
        )
    assert_same_rows(
        tickers.smoothed_rsi_atr(spark, data_dir), pa.Table.from_pylist(expected)
    )


def test_bollinger_bands_have_zero_width_for_constant_closes_after_outlier(spark):
    bands_df = indicators.bollinger_bands(
        make_daily_bars_df(spark, [1e15, *[0.1] * 21])
    )
    assert collect_sorted_rows(bands_df)[-1] == ("AAA", day(21), 0.1, 0.1, 0.1, 0.0)


def test_rolling_high_uses_364_day_lookback(spark):
    bars = [
        make_bar(on=day(offset), close=close)
        for offset, close in {0: 9.0, 364: 5.0, 365: 6.0, 730: 7.0}.items()
    ]
    rolling_highs = collect_sorted_rows(
        indicators.rolling_highs_and_lows(make_table_df(spark, "daily_bars", bars)),
        "date",
        "high_52w",
        "new_high",
    )
    assert [row[1:] for row in rolling_highs] == [
        (9.0, False),
        (9.0, False),
        (6.0, True),
        (7.0, False),
    ]


def test_max_drawdown_ties_use_earliest_trough_and_latest_preceding_peak(spark):
    drawdowns_df = risk.max_drawdowns(
        make_daily_bars_df(spark, [8, 6, 8, 4, 7, 8, 10, 5])
    )
    assert collect_sorted_rows(drawdowns_df) == [("AAA", 0.5, day(2), day(3), day(5))]


def test_price_adjustment_uses_only_latest_version_of_subsequent_actions(spark):
    actions_df = make_corporate_actions_df(
        spark,
        (1, "split", 3.0),
        (1, "split", 2.0),
        (2, "dividend", 12.5),
        (9, "dividend", 40.0),
    )
    adjusted_rows = collect_sorted_rows(
        prices.adjusted_prices(make_daily_bars_df(spark, [100, 50, 40]), actions_df),
        "date",
        "adj_close",
        "adj_volume",
    )
    assert adjusted_rows == [
        (day(0), 37.5, 200.0),
        (day(1), 37.5, 100.0),
        (day(2), 40.0, 100.0),
    ]


def test_jump_detection_uses_split_adjusted_returns(spark):
    actions_df = make_corporate_actions_df(spark, (1, "split", 2.0), (2, "split", 2.0))
    jumps_df = anomalies.find_unexplained_jumps(
        make_daily_bars_df(spark, [100, 50, 50, 65, 130]), actions_df
    )
    assert collect_sorted_rows(jumps_df, "date", "split_factor", "adjusted_return") == [
        (day(2), 2.0, 1.0),
        (day(4), 1.0, 1.0),
    ]


def test_missing_session_gaps_span_non_trading_days(spark):
    sessions_df = make_table_df(
        spark,
        "trading_days",
        [{"session_date": day(offset)} for offset in (0, 1, 4, 5, 6)],
    )
    listings_df = make_table_df(
        spark, "listings", [{"ticker": "AAA"}, {"ticker": "BBB", "delisted_on": day(4)}]
    )
    bars_df = make_table_df(
        spark, "daily_bars", [make_bar(), make_bar(on=day(2)), make_bar(on=day(5))]
    )
    gaps_df = coverage.find_missing_sessions(
        bars_df, listings_df, sessions_df, day(0), day(9)
    )
    assert collect_sorted_rows(gaps_df) == [
        ("AAA", day(1), day(5), 2),
        ("AAA", day(6), day(7), 1),
        ("BBB", day(0), day(2), 2),
    ]


def test_point_in_time_cutoff_is_exclusive(spark):
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    bars_df = make_table_df(
        spark,
        "daily_bars",
        [make_bar(close=1.0), make_bar(close=2.0, at=datetime(2024, 2, 1))],
    )
    as_of_closes = collect_sorted_rows(
        history.closes_as_known(bars_df, february, march),
        "cutoff",
        "close_known",
        "restated",
    )
    assert as_of_closes == [(february, 1.0, True), (march, 2.0, False)]
    with pytest.raises(ValueError, match="first days"):
        history.closes_as_known(bars_df, day(0), march)
