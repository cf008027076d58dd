"""Approximate nearest neighbour search over ticker return vectors, using an inverted file (IVF) index.

Spherical k-means partitions ``n`` tickers into ``2 * sqrt(n)`` cells, and each ticker is compared only with the
members of its nearest cells. The number of cells to probe depends on how clustered the market is, so it is
calibrated: an exact search on a sample gives the ground truth, and the probe count is set to meet the target recall.
Neighbour selection is approximate, but the reported cosine similarities are exact.

All tickers share a market factor that can put a third of them in one cell, so clustering uses the residuals
after removing it. The few tickers with the highest market loadings are similar to all others, and form a
hub cell that every query also probes.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from barmart.functions.arrays import explode_range
from barmart.operators.joins import lookup_join
from barmart.operators.ranking import top_per_key
from barmart.operators.series import (
    ArrowBlock,
    to_day_matrix,
    collect_calendar,
    map_blocks,
    filter_nonzero_series,
    build_return_series,
    sum_blocks,
)
from barmart.scratch import materialize, release
from barmart.session import default_task_count

logger = logging.getLogger(__name__)

# Shard size: caps how many queries, and how many members, of a cell are compared in one task.
SHARD_TICKERS = 2048

# This sample size estimates recall to about one percentage point, regardless of market size.
_SAMPLE_TICKERS = 400
_HUB_CELL = -1
# Keep a small part of the market component so that no residual vector is zero.
_MARKET_REMOVAL_FACTOR = 0.95
_SHARD_KEY = ("cell", "searcher_shard", "member_shard")


def find_similar_tickers(
    bars: DataFrame,
    num_neighbours: int = 5,
    min_recall: float = 0.9,
    shard_tickers: int = SHARD_TICKERS,
) -> tuple[DataFrame, dict]:
    """Return each ticker's top ``num_neighbours`` by cosine similarity of capped daily returns, and a report.

    The report contains the number of ``cells``, the ``probes`` per ticker, and the ``recall`` measured on the sample,
    which is at least ``min_recall``. In a market without peer groups, a large fraction of the cells must be probed.
    """
    series = materialize(filter_nonzero_series(build_return_series(bars)))
    calendar = collect_calendar(series)
    num_tickers = series.count()
    market_vector = sum_blocks(
        series,
        lambda block: _l2_normalize(to_day_matrix(block, calendar)).sum(axis=0),
        calendar.shape,
    )
    space = _VectorSpace(calendar, _l2_normalize(market_vector))
    centroids = _train_centroids(series, space, num_tickers)

    # Fetch one extra result for the self-match. The hub cell alone always provides enough candidates.
    top_k = num_neighbours + 1
    primary_assignments = materialize(_assign_cells(series, space, centroids, 1))
    is_hub = _is_hub(primary_assignments, max(2 * math.isqrt(num_tickers), top_k))
    required_probes = _count_required_probes(
        _add_hub_cell(primary_assignments, is_hub), space, centroids, num_neighbours
    )
    num_probes = max(int(np.quantile(required_probes, min_recall, method="higher")), 1)
    report = {
        "cells": len(centroids),
        "probes": num_probes,
        "recall": float((required_probes <= num_probes).mean()),
    }
    logger.info("Searching for similar tickers: %s", report)

    assignments = materialize(
        _add_hub_cell(_assign_cells(series, space, centroids, num_probes), is_hub)
    )
    release(series, primary_assignments)
    shards = _build_shard_pairs(assignments, top_k, shard_tickers).repartition(
        default_task_count(bars.sparkSession), *_SHARD_KEY
    )
    candidates = shards.groupBy(*_SHARD_KEY).applyInArrow(
        lambda shard: _search_shard(shard, len(calendar), top_k),
        "ticker string, neighbour string, similarity double",
    )
    return (
        _select_top_neighbours(candidates, num_neighbours).select(
            "ticker", "neighbour", "place", "similarity"
        ),
        report,
    )


@dataclass(frozen=True)
class _VectorSpace:
    """The calendar that defines the vector dimensions, and the unit vector of the market factor."""

    calendar: np.ndarray
    market: np.ndarray

    def vectors(self, block: ArrowBlock) -> np.ndarray:
        """Return each ticker's L2-normalized return vector."""
        return _l2_normalize(to_day_matrix(block, self.calendar))

    def without_market(self, vectors: np.ndarray) -> np.ndarray:
        """Remove most of the market component from ``vectors`` and normalize the residuals."""
        return _l2_normalize(
            vectors
            - _MARKET_REMOVAL_FACTOR * np.outer(vectors @ self.market, self.market)
        )


def _train_centroids(
    series: DataFrame, space: _VectorSpace, num_tickers: int
) -> np.ndarray:
    if num_tickers == 0:
        return np.empty((0, 0))
    num_cells = 2 * math.isqrt(num_tickers)
    hash_bucket = pmod(xxhash64("ticker"), lit(num_tickers))
    seeds = (
        series.filter(hash_bucket < 4 * num_cells)
        .orderBy(hash_bucket, "ticker")
        .limit(num_cells)
    )
    centroids = space.without_market(space.vectors(seeds.toArrow()))
    # Larger cells take longer to converge: one iteration for a hundred tickers, four for a million.
    for _ in range(num_tickers.bit_length() // 5):
        centroids = _update_centroids(series, space, centroids)
    return centroids


def _update_centroids(
    series: DataFrame, space: _VectorSpace, centroids: np.ndarray
) -> np.ndarray:
    centroids_bc = series.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(block: ArrowBlock) -> np.ndarray:
        residuals = space.without_market(space.vectors(block))
        sums = np.zeros(centroids_bc.value.shape)
        np.add.at(sums, (residuals @ centroids_bc.value.T).argmax(axis=1), residuals)
        return sums

    totals = sum_blocks(series, sum_by_cell, centroids.shape, SHARD_TICKERS)
    return _l2_normalize(totals[totals.any(axis=1)])


def _assign_cells(
    series: DataFrame, space: _VectorSpace, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Return each ticker's serialized ``vector``, market ``loading`` and nearest ``cells``, primary cell first."""
    centroids_bc = series.sparkSession.sparkContext.broadcast(centroids)

    def assign_block(block: ArrowBlock) -> dict:
        vectors = space.vectors(block)
        return {
            "ticker": block["ticker"],
            "vector": [vector.tobytes() for vector in vectors],
            "loading": _cosine_similarity(vectors, space.market),
            "cells": list(
                _nearest_indices(
                    space.without_market(vectors), centroids_bc.value, num_probes
                )
            ),
        }

    return map_blocks(
        series,
        assign_block,
        "ticker string, vector binary, loading double, cells array<bigint>",
    )


def _count_required_probes(
    assignments: DataFrame,
    space: _VectorSpace,
    centroids: np.ndarray,
    num_neighbours: int,
) -> np.ndarray:
    """Count the probes needed to find each true neighbour of each sampled ticker; zero if the neighbour is a hub."""
    sample = (
        assignments.orderBy(xxhash64("ticker", lit("sample")))
        .limit(_SAMPLE_TICKERS)
        .toArrow()
    )
    if sample.num_rows < 2:
        return np.zeros(1)
    query_tickers = sample["ticker"].combine_chunks()
    queries = _decode_vectors(sample, len(space.calendar))

    def search_block(block: ArrowBlock) -> dict:
        similarities = _cosine_similarity(
            queries, _decode_vectors(block, len(space.calendar))
        )
        top_indices = np.argsort(-similarities, axis=1)[:, : num_neighbours + 1]
        query_idx = np.indices(top_indices.shape)[0].ravel()
        member_idx = top_indices.ravel()
        pairs = {
            "searcher": query_idx,
            "ticker": query_tickers.take(query_idx),
            "neighbour": block["ticker"].take(member_idx),
        }
        return pairs | {
            "similarity": similarities[query_idx, member_idx],
            "cell": block["cell"].take(member_idx),
        }

    members = assignments.select("ticker", "vector", get("cells", 0).alias("cell"))
    schema = "searcher bigint, ticker string, neighbour string, similarity double, cell bigint"
    ground_truth = _select_top_neighbours(
        map_blocks(members, search_block, schema, SHARD_TICKERS), num_neighbours
    ).toArrow()
    query_idx = ground_truth["searcher"].to_numpy()
    cell = ground_truth["cell"].to_numpy()
    cell_ranks = (
        np.argsort(
            _nearest_indices(space.without_market(queries), centroids, len(centroids)),
            axis=1,
        )
        + 1
    )
    return np.where(cell == _HUB_CELL, 0, cell_ranks[query_idx, cell])


def _select_top_neighbours(candidates: DataFrame, num_neighbours: int) -> DataFrame:
    without_self_matches = candidates.filter(col("ticker") != col("neighbour"))
    return top_per_key(
        without_self_matches,
        ["ticker"],
        [desc("similarity"), "neighbour"],
        num_neighbours,
    )


def _is_hub(assignments: DataFrame, num_hubs: int) -> Column:
    """Return a predicate that matches the tickers with the highest market loadings."""
    top_loadings = (
        assignments.select("loading")
        .distinct()
        .orderBy(desc("loading"))
        .limit(num_hubs)
    )
    return col("loading") >= lit(top_loadings.agg(F.min("loading")).first()[0])


def _add_hub_cell(assignments: DataFrame, is_hub: Column) -> DataFrame:
    """Add the hub cell to every ticker's cells, making it the primary cell for hub tickers."""
    cells = when(is_hub, array_prepend("cells", _HUB_CELL)).otherwise(
        array_append("cells", _HUB_CELL)
    )
    return assignments.withColumn("cells", cells)


def _build_shard_pairs(
    assignments: DataFrame, top_k: int, shard_tickers: int
) -> DataFrame:
    """Replicate each cell's queries and members so that every query shard is paired with every member shard once.

    Among tickers with identical vectors, only the first ``top_k`` by ticker can be returned as neighbours, so
    the remaining duplicates are kept as queries but not indexed as members.
    """
    members = top_per_key(assignments, ["vector"], ["ticker"], top_k).select(
        "ticker", "vector", get("cells", 0).alias("cell"), lit(True).alias("is_member")
    )
    queries = assignments.select(
        "ticker",
        "vector",
        explode("cells").alias("cell"),
        lit(False).alias("is_member"),
    )
    shard_counts = (
        assignments.select(posexplode("cells").alias("choice", "cell"))
        .groupBy("cell")
        .agg(
            (floor(count("*") / shard_tickers) + 1).alias("searcher_shards"),
            (floor(count_if(col("choice") == 0) / shard_tickers) + 1).alias(
                "member_shards"
            ),
        )
    )

    def select_by_role(member_col: str, query_col: str) -> Column:
        return when(col("is_member"), col(member_col)).otherwise(col(query_col))

    entries = lookup_join(members.unionByName(queries), shard_counts, "cell")
    replicated = entries.withColumns(
        {
            "own": pmod(
                xxhash64("cell", "ticker"),
                select_by_role("member_shards", "searcher_shards"),
            ),
            "other": explode_range(select_by_role("searcher_shards", "member_shards")),
        }
    )
    shard_cols = {
        "searcher_shard": select_by_role("other", "own"),
        "member_shard": select_by_role("own", "other"),
    }
    return replicated.withColumns(shard_cols).select(
        *_SHARD_KEY, "is_member", "ticker", "vector"
    )


def _search_shard(shard: pa.Table, num_days: int, top_k: int) -> pa.Table:
    """Return the ``top_k`` nearest members for each query in a shard."""
    is_member = shard["is_member"].to_numpy()
    query_rows = shard.filter(~is_member)
    member_rows = shard.filter(is_member).sort_by("ticker")
    queries = _decode_vectors(query_rows, num_days)
    targets = _decode_vectors(member_rows, num_days)
    top_indices = _nearest_indices(queries, targets, top_k)
    return pa.table(
        {
            "ticker": query_rows["ticker"].take(
                np.repeat(np.arange(len(queries)), top_indices.shape[1])
            ),
            "neighbour": member_rows["ticker"].take(top_indices.ravel()),
            "similarity": (queries[:, None] * targets[top_indices])
            .sum(axis=2)
            .clip(-1, 1)
            .ravel(),
        }
    )


def _decode_vectors(block: ArrowBlock, num_days: int) -> np.ndarray:
    return np.frombuffer(b"".join(block["vector"].to_pylist())).reshape(-1, num_days)


def _nearest_indices(
    queries: np.ndarray, targets: np.ndarray, top_k: int
) -> np.ndarray:
    return np.argsort(-_cosine_similarity(queries, targets), axis=1, kind="stable")[
        :, :top_k
    ]


def _cosine_similarity(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute cosine similarities of unit vectors, rounded so identical targets tie and rank in input order."""
    return (queries @ targets.T).round(12)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
