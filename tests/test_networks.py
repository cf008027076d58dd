"""Test correlation networks, nearest neighbours and risk parity against single-machine reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barmart.analytics import neighbours, peers, risk_parity
from barmart.operators.bars import get_current_bars
from barmart.plans import inputs, market
from barmart.plans.statements import get_sql_statement
from barmart.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    return_matrix,
    collect_sorted_rows,
    run_sql,
    select,
)
from tests.tables import make_bars_from_closes, make_table_df


def reference_minimum_spanning_tree(data_dir):
    sorted_edges = select(
        data_dir,
        "SELECT * FROM correlations ORDER BY round(correlation, 6) DESC, ticker_a, ticker_b",
    )
    components, tree_edges = {}, []
    for edge in sorted_edges.itertuples():
        component_a, component_b = (
            components.get(ticker, {ticker})
            for ticker in (edge.ticker_a, edge.ticker_b)
        )
        if component_a != component_b:
            components |= dict.fromkeys(
                component_a | component_b, component_a | component_b
            )
            tree_edges.append(
                (
                    edge.industry_id,
                    edge.ticker_a,
                    edge.ticker_b,
                    pytest.approx(edge.correlation, abs=1e-9),
                )
            )
    return sorted(tree_edges)


def assert_equal_risk_contributions(weights: pd.DataFrame, data_dir):
    returns = return_matrix(data_dir, moving=True)
    members = select(data_dir, "SELECT DISTINCT watchlist_id, ticker FROM watchlists")
    expected = members[members.ticker.isin(returns.index)]
    assert sorted(zip(weights.watchlist_id, weights.ticker, strict=True)) == sorted(
        map(tuple, expected.values)
    )
    for _, watchlist in weights.groupby("watchlist_id"):
        member_returns = returns.loc[watchlist.ticker].to_numpy()
        member_weights = watchlist.weight.to_numpy()
        gram_matrix = member_returns @ member_returns.T
        risk_contributions = member_weights * (
            (gram_matrix + np.diag(gram_matrix.diagonal())) / 2 @ member_weights
        )
        assert (member_weights > 0).all() and member_weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-8
        )


def assert_valid_neighbours(result: pd.DataFrame, returns: pd.DataFrame):
    unit_vectors = returns.to_numpy() / np.linalg.norm(returns, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    ticker_idx, neighbour_idx = (
        returns.index.get_indexer(result[column]) for column in ("ticker", "neighbour")
    )
    np.testing.assert_allclose(
        result.similarity, similarities[ticker_idx, neighbour_idx], atol=1e-12
    )
    assert (
        result.similarity >= np.sort(similarities, axis=1)[ticker_idx, -5] - 1e-12
    ).mean() >= 0.8

    ranked = result.sort_values(
        ["ticker", "similarity", "neighbour"], ascending=[True, False, True]
    )
    assert list(ranked.place) == [1, 2, 3, 4, 5] * len(returns)
    assert not result.duplicated(["ticker", "neighbour"]).any()


def test_spanning_forest_matches_kruskal(spark, data_dir):
    assert collect_sorted_rows(
        market.correlation_spanning_forest(spark, data_dir)
    ) == reference_minimum_spanning_tree(data_dir)


def test_industries_split_across_tasks_match_reference(spark, odd_dir):
    bars = inputs.bars(spark, odd_dir)
    listings = read_table(spark, odd_dir, "listings")
    assert collect_sorted_rows(
        peers.correlation_forest(bars, listings, block_tickers=4)
    ) == reference_minimum_spanning_tree(odd_dir)
    for compute in (peers.peer_correlations, peers.correlation_clusters):
        assert_same_rows(
            compute(bars, listings, block_tickers=4),
            run_sql(odd_dir, get_sql_statement(compute.__name__)),
        )


def test_risk_parity_weights_give_equal_risk_contributions(spark, data_dir):
    assert_equal_risk_contributions(
        market.risk_parity_weights(spark, data_dir).toPandas(), data_dir
    )


def test_risk_parity_holds_for_watchlists_split_across_tasks(spark, odd_dir):
    watchlists = read_table(spark, odd_dir, "watchlists")
    weights = risk_parity.risk_parity_weights(
        inputs.bars(spark, odd_dir), watchlists, chunk_members=4
    )
    assert_equal_risk_contributions(weights.toPandas(), odd_dir)


def test_approximate_neighbours_meet_recall_threshold(spark, data_dir):
    result = market.approx_similar_tickers(spark, data_dir)
    assert_valid_neighbours(result.toPandas(), return_matrix(data_dir, moving=True))


def test_sharded_cells_return_valid_neighbours(spark, sample_dir):
    result, _ = neighbours.find_similar_tickers(
        inputs.bars(spark, sample_dir), shard_tickers=4
    )
    assert_valid_neighbours(result.toPandas(), return_matrix(sample_dir, moving=True))


@pytest.mark.parametrize("count", [1, 3, 12])
def test_identical_series_break_ties_by_ticker_and_exclude_self(spark, count):
    tickers = [f"T{i:02d}" for i in range(count)]
    bars = make_table_df(
        spark,
        "daily_bars",
        [
            bar
            for ticker in tickers
            for bar in make_bars_from_closes(ticker, [100, 101, 103] * 25)
        ],
    )
    expected = [
        (ticker, neighbour)
        for ticker in tickers
        for neighbour in [other for other in tickers if other != ticker][:5]
    ]
    assert (
        collect_sorted_rows(
            neighbours.find_similar_tickers(get_current_bars(bars))[0],
            "ticker",
            "neighbour",
        )
        == expected
    )


def test_probe_count_increases_to_maintain_recall_on_large_unclustered_market(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    tickers = np.array([f"T{i:04d}" for i in range(4000)])
    num_days = 250
    simulated_returns = rng.uniform(0.5, 1.5, (4000, 1)) * rng.normal(
        0, 0.008, num_days
    ) + rng.normal(0, 0.02, (4000, num_days))
    prices = np.cumprod(1 + simulated_returns, axis=1)
    dates = np.datetime64("2023-01-01") + np.arange(num_days)
    bars = pa.table(
        {
            "ticker": tickers.repeat(num_days),
            "date": np.tile(dates, 4000),
            "close": prices.ravel(),
        }
    )
    pq.write_table(bars, tmp_path / "bars.parquet")

    result, report = neighbours.find_similar_tickers(spark.read.parquet(str(tmp_path)))
    returns = pd.DataFrame(
        (prices[:, 1:] / prices[:, :-1] - 1).clip(-0.1, 0.1), tickers
    )
    assert_valid_neighbours(result.toPandas(), returns)
    assert report["recall"] >= 0.9 and 12 < report["probes"] < report["cells"]
