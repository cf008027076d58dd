"""Verify the similarity of sets that share a signature, in bounded-size tiles rather than pair by pair.

The input ``nodes`` must be materialized and hold a ``node`` id, the set ``size``, packed ``elements`` and ``probes``.
Sets that share a probe are assigned to the same block where they fit, and a tile holds the sets of two blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from barmart.llm.arrays import (
    from_binary_array,
    duplicate_run_mask,
    offsets_to_row_indices,
    run_starts,
)
from barmart.llm.components import connected_components
from barmart.llm.documents import skew_join, stage

SETS_PER_BLOCK = 512
# Sets with more elements than this count proportionally more toward a block's capacity.
_ELEMENTS_PER_SET = 1_024
_COLUMNS_PER_PRODUCT = 4_096
# Keep pruning only while each pass reduces the exhaustive pass's cost to below this fraction of its previous value.
_PRUNING_THRESHOLD = 0.75


def find_similarity_components(
    nodes: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Return the ``connected_components`` of the similarity graph, without comparing already connected sets.

    First, sets are compared within each block. A family too large for one block is split by two independent
    hashes, which connects near-duplicates in linear time. Finally, for each signature that still spans multiple
    components, the sets outside its largest component are compared with all its other sets.

    The final pass alone guarantees an exact result, but can be quadratic. While its cost is high, cheap passes run
    before it: sets that only share a passage are pruned, and component representatives are compared in blocks.
    """
    members, blocks = _build_members_and_blocks(nodes, block_sets)
    components = connected_components(_find_intra_block_edges(blocks, nodes, percent))
    members, cost = _find_unresolved_members(
        members.join(blocks, "node"), components, block_sets
    )
    previous_cost = math.inf
    while 0 < cost < _PRUNING_THRESHOLD * previous_cost:
        members = members.join(
            _find_prunable_members(members, nodes, percent), "node", "left_anti"
        )
        representative_blocks = _assign_blocks(
            _select_representatives(members, nodes), block_sets
        )
        components = connected_components(
            components.union(
                _find_intra_block_edges(representative_blocks, nodes, percent)
            )
        )
        previous_cost, (members, cost) = cost, _find_unresolved_members(
            members, components, block_sets
        )
    return connected_components(
        components.union(_find_spanning_edges(_assign_tiles(members), nodes, percent))
    )


def find_similar_pairs(nodes: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Return each similar pair once, as a ``node``, a ``partner`` with a lower id and their Jaccard ``similarity``."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, intersection, union = _compute_pairwise_overlaps(tile)
        rows, columns = np.nonzero(np.tril(100 * intersection >= percent * union, -1))
        similarity = intersection[rows, columns] / union[rows, columns]
        return pa.table(
            {"node": ids[rows], "partner": ids[columns], "similarity": similarity}
        )

    members, blocks = _build_members_and_blocks(nodes, block_sets)
    tiles = _filled(
        _assign_tiles(
            stage(members.join(blocks, "node").withColumn("outside", lit(True)))
        ),
        nodes,
    )
    return (
        tiles.groupBy("tile")
        .applyInArrow(find_tile_pairs, "node bigint, partner bigint, similarity double")
        .distinct()
    )


def _build_members_and_blocks(
    nodes: DataFrame, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the member nodes of each shared probe ``key``, and two block assignments for each of those nodes.

    A node's family id is the minimum id among the nodes that share a probe with it.
    """
    probes = nodes.select("node", "size", explode("probes").alias("key"))
    shared_keys = (
        probes.groupBy("key")
        .agg(F.min("node").alias("family"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    members = stage(skew_join(probes, shared_keys.drop("n"), "key"))
    families = members.groupBy("node", "size").agg(F.min("family").alias("family"))
    return members.select("key", "node"), _assign_blocks(families, block_sets)


def _assign_blocks(families: DataFrame, block_sets: int) -> DataFrame:
    """Assign each node a ``block`` and a ``second_block``, which are equal unless its ``family`` must be split."""
    families = stage(families)
    weighted_size = F.sum(greatest(col("size") / _ELEMENTS_PER_SET, lit(1.0)))
    block_counts = families.groupBy("family").agg(
        ceil(weighted_size / block_sets).alias("n_blocks")
    )

    def block_id(salt: int) -> Column:
        bucket = pmod(xxhash64("node", lit(salt)), "n_blocks")
        return xxhash64("family", bucket, when(col("n_blocks") > 1, salt))

    blocks = skew_join(families, block_counts, "family")
    return stage(
        blocks.select(
            "node", block_id(1).alias("block"), block_id(2).alias("second_block")
        )
    )


def _find_intra_block_edges(
    blocks: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    tiles = blocks.select(
        "node", explode(array_distinct(array("block", "second_block"))).alias("tile")
    )
    return _find_spanning_edges(tiles, nodes, percent)


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, block_sets: int
) -> tuple[DataFrame, float]:
    """Return the members of keys that span components, flagging those ``outside`` the key's ``largest`` component.

    Also returns a cost estimate: the number of copies ``_assign_tiles`` would create, beyond two per member.
    """
    labelled = members.select("key", "node", "block").join(components, "node", "left")
    labelled = labelled.withColumn("component", coalesce("parent", "node")).drop(
        "parent"
    )
    largest = F.max(struct("count", "component")).alias("largest")
    key_stats = (
        labelled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(largest, F.sum("count").alias("n"))
    )
    n_members = col("n").cast("double")
    largest_size = col("largest.count")
    key_stats = stage(key_stats.filter(largest_size < n_members))
    cost = (
        key_stats.select(
            F.sum(
                (n_members - largest_size) * floor(n_members / block_sets)
                - 2 * n_members
            )
        ).first()[0]
        or 0.0
    )
    is_outside = col("component") != col("largest.component")
    return (
        stage(
            labelled.join(key_stats.drop("n"), "key").withColumn("outside", is_outside)
        ),
        cost,
    )


def _find_prunable_members(
    members: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return the members with too many unshared elements to reach the similarity threshold with any other member."""

    def explode_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, elements = from_binary_array(batch["elements"], np.int64)
            yield batch.select(["node", "size"]).take(
                offsets_to_row_indices(offsets)
            ).append_column("element", pa.array(elements))

    sets = nodes.join(members.select("node").distinct(), "node").select(
        "node", "size", "elements"
    )
    nodes_by_element = sets.mapInArrow(
        explode_elements, "node bigint, size bigint, element bigint"
    ).groupBy("element")
    unshared = (
        nodes_by_element.agg(F.min("node"), F.min("size"), count("*"))
        .toDF("element", "node", "size", "n")
        .filter("n = 1")
    )
    unshared_counts = unshared.groupBy("node", "size").count()
    return stage(
        unshared_counts.filter(
            100 * (col("size") - col("count")) < percent * col("size")
        ).select("node")
    )


def _select_representatives(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Select one node per key and component, using the largest component across its keys as its ``family``."""
    representatives = members.groupBy("key", "largest", "component").agg(
        F.min("node").alias("node")
    )
    families = representatives.groupBy("node").agg(
        F.max("largest").component.alias("family")
    )
    return families.join(nodes.select("node", "size"), "node")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign two members of a key to a shared ``tile`` if either is ``outside``. Expects materialized input."""
    key_blocks = stage(
        members.groupBy("key", col("block").alias("other")).agg(
            F.max("outside").alias("has_outsider")
        )
    )
    outside_pairs = members.filter("outside").join(key_blocks, "key")
    inside_pairs = members.filter(~col("outside")).join(
        key_blocks.filter("has_outsider"), "key"
    )
    tile_id = xxhash64(least("block", "other"), greatest("block", "other"))
    return (
        outside_pairs.union(inside_pairs)
        .select("node", tile_id.alias("tile"))
        .distinct()
    )


def _filled(tiles: DataFrame, nodes: DataFrame) -> DataFrame:
    return tiles.join(nodes.select("node", "elements"), "node")


def _find_spanning_edges(tiles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Link each node to the minimum node id in its connected component within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids, intersection, union = _compute_pairwise_overlaps(tile)
        is_similar = 100 * intersection >= percent * union
        roots = np.arange(len(ids))
        while (
            (min_roots := np.where(is_similar, roots, len(ids)).min(axis=1)) < roots
        ).any():
            roots = min_roots[min_roots]
        has_parent = ids[roots] != ids
        return pa.table({"node": ids[has_parent], "parent": ids[roots[has_parent]]})

    return (
        _filled(tiles, nodes)
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "node bigint, parent bigint")
    )


def _compute_pairwise_overlaps(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's node ids in ascending order, and their exact pairwise intersection and union sizes."""
    offsets, elements = from_binary_array(tile["elements"], np.uint64)
    sizes = np.diff(offsets)
    element_order = np.argsort(elements)
    element_order = element_order[
        duplicate_run_mask(run_starts(elements[element_order]))
    ]
    rows = offsets_to_row_indices(offsets)[element_order]
    columns = np.cumsum(run_starts(elements[element_order])) - 1
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)

    ids = tile["node"].to_numpy()
    node_order = np.argsort(ids)
    intersection = intersection[node_order][:, node_order]
    sizes = sizes[node_order]
    return ids[node_order], intersection, sizes[:, None] + sizes - intersection
