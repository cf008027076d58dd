"""Resolve former tickers to their current symbols."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from barmart.operators.graphs import find_roots
from barmart.operators.joins import lookup_join
from barmart.operators.ranking import latest_per_key


def ticker_lineage(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Map each former ticker to its current ticker through any number of renames and mergers.

    A ticker's latest valid change is its outgoing edge. ``cyclic`` flags chains that lead into a cycle, and
    ``history_days`` counts the distinct dates in ``facts`` for the former ticker.
    """
    valid_changes = changes.filter(col("new_ticker") != col("old_ticker"))
    edges = latest_per_key(
        valid_changes, ["old_ticker"], ("effective_date", "change_id")
    )
    roots = find_roots(
        edges.select(col("old_ticker").alias("node"), col("new_ticker").alias("target"))
    )
    old_ticker_facts = lookup_join(
        facts.select(col("ticker").alias("node"), "date"),
        roots.select("node"),
        "node",
        "left_semi",
    )
    day_counts = old_ticker_facts.groupBy("node").agg(
        count_distinct("date").alias("days")
    )
    return roots.join(day_counts, "node", "left").select(
        col("node").alias("old_ticker"),
        when(col("arrived"), col("target")).alias("current_ticker"),
        when(col("arrived"), col("hops")).cast("int").alias("hops"),
        (~col("arrived")).alias("cyclic"),
        coalesce("days", lit(0)).alias("history_days"),
    )
