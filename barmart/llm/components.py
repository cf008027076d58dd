"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from barmart.llm.documents import stage
from barmart.scratch import release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``parent``.

    A component's smallest node has no output row. The edge set shrinks with each iteration; a star needs none.
    """
    edges = stage(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        min_parents = stage(_min_parents(edges))
        edges, previous_edges = (
            stage(_small_star(_large_star(edges, min_parents))),
            edges,
        )
        release(previous_edges, min_parents)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter((col("has_parent") == 1) & (col("degree") > 1)).count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent.

    Materializing ``min_parents`` lets Spark split join partitions skewed by a high-degree parent.
    """
    joined = edges.join(
        min_parents.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and connect its other parents to that parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()
