"""Root resolution and spanning forests, using a number of joins logarithmic in the size of the graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    row_number,
    struct,
)

from barmart.operators.bars import union_batches
from barmart.operators.joins import JoinStrategy, choose_join_strategy
from barmart.operators.ranking import top_per_key
from barmart.scratch import materialize_and_release, materialize, release


def find_roots(links: DataFrame) -> DataFrame:
    """Follow the single ``target`` link from each ``node`` to its root, a target with no outgoing link.

    Returns ``node``, the final ``target``, ``hops`` and ``arrived``, which is false for paths that lead into a
    cycle. Pointer jumping doubles the distance covered in each iteration. Paths resolve in order of length, so
    once an iteration resolves none, the remaining paths never terminate.
    """
    initial_state = {"hops": lit(1).cast("bigint"), "arrived": lit(False)}
    paths = materialize(links.select("node", "target").withColumns(initial_state))
    join = choose_join_strategy(paths)
    prev_unresolved_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, prev_unresolved_count):
        paths = materialize_and_release(paths, _extend_paths(paths, join))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.filter(~col("arrived")).count()
    return paths


def compute_spanning_forest(
    edges: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Compute the minimum spanning forest and connected components of an undirected graph.

    ``edges`` has endpoints ``a`` and ``b``; ``order_by`` must rank the edges best first, without ties. Returns the
    selected edges with all their columns, and a mapping from ``node`` to ``component``, a representative node.

    Uses Boruvka's algorithm: each component selects its best outgoing edge, halving their number per iteration.
    """
    edges = materialize(edges)
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    components = nodes.withColumn("component", col("node"))
    cross_edges = edges.withColumns({"side_a": col("a"), "side_b": col("b")})
    forest_edges = [edges.limit(0)]
    while not cross_edges.isEmpty():
        best_edges = materialize(_select_best_edges(cross_edges, order_by))
        forest_edges.append(best_edges.select(*edges.columns))
        roots = find_roots(best_edges)
        merges = roots.select("node", "target")
        join = choose_join_strategy(merges)
        components = materialize_and_release(
            components, _relabel_components(components, "component", merges, join)
        )
        relabeled = _relabel_components(
            _relabel_components(cross_edges, "side_a", merges, join),
            "side_b",
            merges,
            join,
        )
        cross_edges = materialize_and_release(
            cross_edges, relabeled.filter(col("side_a") != col("side_b"))
        )
        release(roots)
    return union_batches(forest_edges), components.select("node", "component")


def _extend_paths(paths: DataFrame, join: JoinStrategy) -> DataFrame:
    next_paths = paths.select(
        col("node").alias("target"), struct("target", "hops", "arrived").alias("next")
    )
    extended = join(paths.filter(~col("arrived")), next_paths, "target", "left").select(
        "node",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        coalesce("next.arrived", lit(True)).alias("arrived"),
    )
    return paths.filter("arrived").unionByName(extended)


def _select_best_edges(
    cross_edges: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Select each component's best outgoing edge, as a link from ``node`` to the ``target`` component."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("target"))
        for src, dst in (("side_a", "side_b"), ("side_b", "side_a"))
    ]
    best_edges = top_per_key(
        cross_edges.select("*", inline(array(*directions))),
        ["node"],
        order_by,
        1,
        "_rank",
    )
    # Two components that select the same edge would form a cycle, so keep only one direction.
    direction_rank = row_number().over(Window.partitionBy("a", "b").orderBy("node"))
    return (
        best_edges.withColumn("_rank", direction_rank)
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def _relabel_components(
    df: DataFrame, column: str, merges: DataFrame, join: JoinStrategy
) -> DataFrame:
    joined = join(df, merges.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
