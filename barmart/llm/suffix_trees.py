"""Corpus-wide suffix tree, built as independent subtrees that each fit in one task's memory.

The tree is truncated at a fixed depth, so each suffix is a row of path columns (its symbols) and origin columns (its
location). Suffixes are partitioned by variable-length prefixes, each just long enough to keep its subtree small. A
subtree is stored as its sorted leaves and their longest common prefix (LCP) array (Mansour et al., 2011).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from barmart.llm.documents import skew_join, stage
from barmart.operators.joins import lookup_join
from barmart.session import default_task_count


def find_repeated_suffixes(
    suffixes_df: DataFrame,
    path_cols: Sequence[str],
    origin_cols: Sequence[str],
    n_suffixes: int,
    group_size: int,
) -> DataFrame:
    """Return the suffixes whose path duplicates an earlier one: all but the first leaf of each full-depth node.

    ``origin_cols`` are the integer columns that identify and order the ``n_suffixes`` suffixes. The result contains
    these columns plus those of the first occurrence, prefixed with ``first_``. Each task processes about
    ``group_size`` leaves at a time.
    """
    first_cols = [f"first_{name}" for name in origin_cols]

    def find_repeats_in_group(group: pa.Table) -> pa.Table:
        leaves = group.sort_by(
            [(name, "ascending") for name in (*path_cols, *origin_cols)]
        )
        is_first_leaf = _common_prefix_lengths(
            [leaves[name].to_numpy() for name in path_cols]
        ) < len(path_cols)
        duplicate_indices = np.flatnonzero(~is_first_leaf)
        first_indices = np.flatnonzero(is_first_leaf)[
            np.cumsum(is_first_leaf)[duplicate_indices] - 1
        ]
        origins = leaves.select(origin_cols)
        return pa.table(
            [
                *origins.take(duplicate_indices).columns,
                *origins.take(first_indices).columns,
            ],
            [*origin_cols, *first_cols],
        )

    split_df, unsplittable_df = _split_by_prefix(suffixes_df, path_cols, group_size)
    n_tasks = default_task_count(suffixes_df.sparkSession)
    group_id = pmod(
        "prefix", lit(n_tasks * (n_suffixes // group_size // n_tasks + 1))
    ).cast("int")
    grouped = (
        split_df.select(group_id.alias("group"), *path_cols, *origin_cols)
        .repartitionById(n_tasks, "group")
        .groupBy("group")
    )
    repeats_df = grouped.applyInArrow(
        find_repeats_in_group,
        ", ".join(f"{name} bigint" for name in (*origin_cols, *first_cols)),
    )
    if unsplittable_df is None:
        return repeats_df

    # These prefixes are full paths and cannot be split further; each is a hot key with too many leaves for one task.
    leaves_df = unsplittable_df.select(
        struct(*path_cols).alias("node"), struct(*origin_cols).alias("leaf")
    )
    leaves_df = skew_join(
        leaves_df, leaves_df.groupBy("node").agg(F.min("leaf").alias("first")), "node"
    )
    return repeats_df.union(
        leaves_df.filter(col("leaf") != col("first")).select("leaf.*", "first.*")
    )


def _split_by_prefix(
    suffixes_df: DataFrame, path_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``prefix``, a hash of each suffix's shortest prefix that is shared by at most ``limit`` suffixes.

    Suffixes with no such prefix are returned as a second DataFrame, or None if there are none.
    """
    suffixes_df = suffixes_df.withColumns(
        {"prefix": lit(0).cast("bigint"), "crowded": lit(True)}
    )
    for symbol_col in path_cols:
        extended_prefix = when(
            col("crowded"), xxhash64("prefix", symbol_col)
        ).otherwise(col("prefix"))
        suffixes_df = suffixes_df.withColumn("prefix", extended_prefix)
        counts_df = suffixes_df.filter("crowded").groupBy("prefix").count()
        hot_prefixes_df = stage(
            counts_df.filter(col("count") > limit).select(
                "prefix", lit(True).alias("crowded")
            )
        )
        if hot_prefixes_df.isEmpty():
            return suffixes_df, None
        suffixes_df = lookup_join(
            suffixes_df.drop("crowded"), hot_prefixes_df, "prefix", "left"
        )
    return suffixes_df.filter(col("crowded").isNull()), suffixes_df.filter("crowded")


def _common_prefix_lengths(symbols: Sequence[np.ndarray]) -> np.ndarray:
    """Return the LCP array: each sorted leaf's common prefix length with the previous leaf, or zero for the first."""
    lcp = np.zeros(len(symbols[0]), np.int64)
    lcp[1:] = np.logical_and.accumulate(
        [column[1:] == column[:-1] for column in symbols]
    ).sum(axis=0)
    return lcp
