"""Return correlations between tickers in the same industry.

Each industry is partitioned into blocks of bounded size. Every pair of blocks forms a tile, whose correlations one
task computes by matrix multiplication. Nearly all industries fit in a single tile; a very large one spans many tasks.
Clusters and forests keep only a spanning forest per tile, so the full set of pairs is never shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
)

from barmart.functions.arrays import explode_range
from barmart.operators.graphs import compute_spanning_forest
from barmart.operators.joins import lookup_join
from barmart.operators.series import MIN_RETURNS, to_day_matrix, build_return_series
from barmart.scratch import materialize
from barmart.session import default_task_count

BLOCK_TICKERS = 1024

# Quantize correlations to millionths so that floating-point error does not affect comparisons.
_STRENGTH_SCALE = 1e6
# A one-pass variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_TRUSTED_SHARE = 1e-4

_PAIR_SCHEMA = "industry_id bigint, ticker_a string, ticker_b string, common_days bigint, correlation double, strength int"
_CLUSTER_SCHEMA = "ticker string, cluster_ticker string, cluster_size bigint"


def peer_correlations(
    bars: DataFrame, listings: DataFrame, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Compute the Pearson correlation of capped returns for same-industry pairs with enough overlapping days.

    Output size is quadratic in industry size, so this is intended for peer groups, not whole markets.
    """
    peers, _ = _build_peer_series(bars, listings, block_tickers)
    return _apply_per_tile(peers, _Tile.all_pairs, _PAIR_SCHEMA).drop("strength")


def correlation_forest(
    bars: DataFrame, listings: DataFrame, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Compute the maximum spanning forest of each industry's correlation graph."""
    peers, has_multi_block = _build_peer_series(bars, listings, block_tickers)
    forest = _apply_per_tile(
        peers.filter(col("blocks") == 1), lambda tile: tile.forest(-1.0), _PAIR_SCHEMA
    )
    if has_multi_block:
        forest = forest.unionByName(_merge_tile_forests(peers, -1.0)[0])
    return forest.drop("common_days", "strength")


def correlation_clusters(
    bars: DataFrame,
    listings: DataFrame,
    min_correlation: float = 0.5,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find connected components of strongly correlated industry peers, each labelled with its lowest ticker."""
    peers, has_multi_block = _build_peer_series(bars, listings, block_tickers)
    clusters = _apply_per_tile(
        peers.filter(col("blocks") == 1),
        lambda tile: tile.clusters(min_correlation),
        _CLUSTER_SCHEMA,
    )
    if has_multi_block:
        _, components = _merge_tile_forests(peers, min_correlation)
        cluster_labels = components.groupBy("component").agg(
            F.min("ticker").alias("cluster_ticker"), count("*").alias("cluster_size")
        )
        clusters = clusters.unionByName(
            lookup_join(components, cluster_labels, "component").drop("component")
        )
    industry_listings = listings.filter(col("industry_id").isNotNull())
    return industry_listings.join(clusters, "ticker", "left").select(
        "ticker",
        "industry_id",
        coalesce("cluster_ticker", "ticker").alias("cluster_ticker"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_peer_series(
    bars: DataFrame, listings: DataFrame, block_tickers: int
) -> tuple[DataFrame, bool]:
    """Return non-constant return series with industry and block count, and whether any industry is multi-block."""
    series = build_return_series(bars).filter(
        array_min("returns") < array_max("returns")
    )
    industry_listings = listings.filter(col("industry_id").isNotNull()).select(
        "industry_id", "ticker"
    )
    block_counts = industry_listings.groupBy("industry_id").agg(
        ceil(count("*") / block_tickers).cast("int").alias("blocks")
    )
    multi_block_industries = block_counts.filter(col("blocks") > 1)
    if multi_block_industries.isEmpty():
        return (
            series.join(industry_listings, "ticker").withColumn("blocks", lit(1)),
            False,
        )
    with_block_counts = lookup_join(
        industry_listings, multi_block_industries, "industry_id", "left"
    ).fillna(1, ["blocks"])
    return materialize(series.join(with_block_counts, "ticker")), True


def _apply_per_tile(
    peers: DataFrame, func: Callable[["_Tile"], pa.Table], schema: str
) -> DataFrame:
    num_blocks = col("blocks")
    replicated = peers.withColumns(
        {
            "block": pmod(F.hash("ticker"), num_blocks),
            "partner": explode_range(num_blocks),
        }
    )
    replicated = replicated.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )
    tile_key = ("industry_id", "left", "right")
    tiles = replicated.repartition(
        default_task_count(peers.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return tiles.applyInArrow(lambda rows: func(_Tile(rows)), schema)


def _merge_tile_forests(
    peers: DataFrame, min_correlation: float
) -> tuple[DataFrame, DataFrame]:
    """Return the spanning forest and connected components of the multi-block industries.

    An edge excluded from its tile's forest is the weakest in a cycle, so only the per-tile forests need merging.
    """
    candidates = _apply_per_tile(
        peers.filter(col("blocks") > 1),
        lambda tile: tile.forest(min_correlation),
        _PAIR_SCHEMA,
    )
    edges = candidates.withColumnsRenamed({"ticker_a": "a", "ticker_b": "b"})
    forest, components = compute_spanning_forest(edges, [desc("strength"), "a", "b"])
    return forest.toDF(*candidates.columns), components.withColumnRenamed(
        "node", "ticker"
    )


class _Tile:
    """Correlations between a tile's two blocks, stored as a symmetric matrix indexed by sorted ticker."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("ticker")
        self.tickers = rows["ticker"]
        self.industries = rows["industry_id"]
        returns = to_day_matrix(rows, absent=np.nan)
        block_ids = rows["block"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == rows[side].to_numpy())
            for side in ("left", "right")
        )

        def to_symmetric(submatrix: np.ndarray) -> np.ndarray:
            matrix = np.full((rows.num_rows, rows.num_rows), np.nan)
            matrix[np.ix_(left, right)], matrix[np.ix_(right, left)] = (
                submatrix,
                submatrix.T,
            )
            return matrix

        self.common_days, self.correlation = map(
            to_symmetric, _correlate(returns[left], returns[right])
        )
        self.strength = np.trunc(
            self.correlation * _STRENGTH_SCALE + np.copysign(0.5, self.correlation)
        )

    def all_pairs(self) -> pa.Table:
        """Return all pairs with a defined correlation."""
        return self._pair_rows(*self._edges(-1.0))

    def forest(self, min_correlation: float) -> pa.Table:
        """Return the edges of the maximum spanning forest."""
        a, b, _ = self._span(min_correlation)
        return self._pair_rows(a, b)

    def clusters(self, min_correlation: float) -> pa.Table:
        """Return each ticker with its connected component's lowest ticker and size."""
        _, _, roots = self._span(min_correlation)
        sizes = np.bincount(roots)[roots]
        return pa.table(
            {
                "ticker": self.tickers,
                "cluster_ticker": self.tickers.take(roots),
                "cluster_size": sizes,
            }
        )

    def _edges(self, min_correlation: float) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(
            np.triu(self.strength >= round(min_correlation * _STRENGTH_SCALE), 1)
        )

    def _span(
        self, min_correlation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Prim's algorithm and return the selected edges' endpoints and the lowest node in each node's tree."""
        a, b = self._edges(min_correlation)
        edge_order = np.argsort(-self.strength[a, b], kind="stable")
        a, b = a[edge_order], b[edge_order]
        num_nodes, no_edge = len(self.tickers), len(a)
        edge_rank = np.full((num_nodes, num_nodes), no_edge)
        edge_rank[a, b] = edge_rank[b, a] = np.arange(no_edge)

        roots = np.full(num_nodes, -1)
        best_edge = np.full(num_nodes, no_edge)
        selected_edges = []
        for _ in range(num_nodes):
            node = np.where(roots < 0, best_edge, no_edge + 1).argmin()
            if (edge := best_edge[node]) == no_edge:
                roots[node] = node
            else:
                roots[node] = max(roots[a[edge]], roots[b[edge]])
                selected_edges.append(edge)
            best_edge = np.minimum(best_edge, edge_rank[node])
        return a[selected_edges], b[selected_edges], roots

    def _pair_rows(self, a: np.ndarray, b: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "industry_id": self.industries.take(a),
                "ticker_a": self.tickers.take(a),
                "ticker_b": self.tickers.take(b),
                "common_days": self.common_days[a, b].astype(np.int64),
                "correlation": self.correlation[a, b],
                "strength": self.strength[a, b].astype(np.int32),
            }
        )


def _correlate(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise overlap counts and correlations for rows of ``left`` and ``right``; NaN marks missing values."""
    (x, mask_x), (y, mask_y) = _demean_returns(left), _demean_returns(right)
    common_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ y.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    has_min_overlap = common_days >= MIN_RETURNS
    is_unstable = (sq_dev_x <= _TRUSTED_SHARE * sum_sq_x) | (
        sq_dev_y <= _TRUSTED_SHARE * sum_sq_y
    )
    for row, column in zip(*np.nonzero(has_min_overlap & is_unstable), strict=True):
        pair = np.stack([left[row], right[column]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return common_days, np.where(has_min_overlap, correlation.clip(-1, 1), np.nan)


def _demean_returns(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Demean returns per ticker and zero-fill missing values. Also return a mask that is 1 for observed values."""
    return np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True)), (
        ~np.isnan(returns)
    ).astype(float)
