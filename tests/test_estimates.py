"""Tests that compare sketch estimates and samples with exact results."""

import math

import pytest

from barmart.analytics import sketches
from barmart.plans import inputs, market, quality
from barmart.sources.tables import read_table
from tests.compare import assert_same_rows, select

SECTOR_FACTS_SQL = """
    SELECT coalesce(sector, 'unknown') AS sector, date_trunc('month', date)::DATE AS month, facts.*
    FROM facts LEFT JOIN listings USING (ticker)"""


@pytest.fixture(autouse=True)
def merges_in_two_levels(monkeypatch):
    """Lower the merge fan-in so small inputs use the same two-level sketch merge as large tables."""
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 2)


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    facts_pdf = select(data_dir, SECTOR_FACTS_SQL).dropna(subset="daily_return")
    estimates_pdf = market.approx_return_quantiles(spark, data_dir).toPandas()
    assert set(estimates_pdf.sector) == {"all", *facts_pdf.sector}
    for sector, quantiles_pdf in estimates_pdf.sort_values("pct").groupby("sector"):
        returns = (
            facts_pdf.daily_return
            if sector == "all"
            else facts_pdf.daily_return[facts_pdf.sector == sector]
        )
        assert (
            tuple(quantiles_pdf.pct) == sketches.PERCENTILES
            and quantiles_pdf.estimate.is_monotonic_increasing
        )
        for row in quantiles_pdf.itertuples():
            assert row.observations == len(returns)
            assert (returns < row.estimate).sum() <= (row.pct / 100 + 0.001) * len(
                returns
            ) + 1
            assert (returns <= row.estimate).sum() >= (row.pct / 100 - 0.001) * len(
                returns
            ) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, count(*) AS n, count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS bars
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM deliveries)
        WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY period ORDER BY period"""
    estimates = sorted(market.approx_distinct_coverage(spark, data_dir).collect())
    for actual, expected in zip(
        estimates, select(data_dir, exact_sql).itertuples(index=False), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    deliveries_df = inputs.deliveries(spark, sample_dir)
    duplicated_df = deliveries_df.union(deliveries_df).repartition(5)
    baseline_df, actual_df = (
        sketches.estimate_distinct_counts(sketches.build_monthly_sketches(df))
        for df in (deliveries_df, duplicated_df)
    )
    assert_same_rows(
        actual_df, baseline_df.withColumn("row_count", 2 * baseline_df.row_count)
    )


def test_heavy_hitters_approximate_exact_ticker_counts(spark, data_dir):
    exact_counts = select(
        data_dir, "SELECT ticker FROM raw_bars WHERE ticker IS NOT NULL"
    ).ticker.value_counts()
    assert_heavy_hitters(market.approx_heavy_tickers(spark, data_dir), exact_counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 3 = 1 THEN concat('T', floor(sqrt(id) / 4)) ELSE string(id) END"
    tickers_df = spark.range(0, 300_000, 1, 9).selectExpr(f"{ticker_expr} AS ticker")
    assert_heavy_hitters(
        sketches.find_heavy_hitters(tickers_df),
        tickers_df.toArrow().to_pandas().ticker.value_counts(),
    )


def assert_heavy_hitters(result_df, exact_counts):
    total_rows = exact_counts.sum()
    heavy_hitters = result_df.collect()
    assert set(exact_counts.index[exact_counts > 0.001 * total_rows]) <= {
        row.ticker for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_rows == total_rows
        assert (
            abs(row.approx_rows - exact_counts[row.ticker])
            <= 0.0005 * total_rows
            <= exact_counts[row.ticker]
        )


def test_audit_sample_covers_all_strata_without_bias(spark, data_dir):
    facts_pdf = (
        select(data_dir, SECTOR_FACTS_SQL)
        .drop_duplicates("bar_id")
        .sort_values("bar_id")
    )
    strata = facts_pdf.groupby(["sector", "month"])
    facts_pdf = facts_pdf.assign(
        place=strata.cumcount() + 1, stratum_rows=strata.bar_id.transform("size")
    )
    sample_pdf = quality.stratified_audit_sample(spark, data_dir).toArrow().to_pandas()

    joined_pdf = sample_pdf.merge(facts_pdf).sort_values("bar_id")
    assert (
        len(joined_pdf)
        == len(sample_pdf)
        == sample_pdf.bar_id.nunique()
        == strata.size().clip(upper=25).sum()
    )
    assert (
        joined_pdf.draw_no == joined_pdf.groupby(["sector", "month"]).cumcount() + 1
    ).all()
    assert abs(
        ((joined_pdf.place - 0.5) / joined_pdf.stratum_rows).mean() - 0.5
    ) <= 1.5 / math.sqrt(len(joined_pdf))
