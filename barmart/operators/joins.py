"""Skew-aware joins for DataFrames in which one join key accounts for a large share of the rows."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from barmart.functions.arrays import explode_range
from barmart.operators.skew import hot_key_condition
from barmart.session import default_task_count

JoinStrategy = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a ``lookup`` table with few rows per key.

    The lookup size is measured first. If it fits the session's broadcast threshold, it is broadcast to avoid
    shuffling ``rows``; otherwise hot keys are salted. ``how`` must be ``inner`` or a left join type.
    """
    return choose_join_strategy(lookup)(rows, lookup, key, how)


def choose_join_strategy(lookup: DataFrame) -> JoinStrategy:
    """Choose a join strategy for ``lookup`` or any DataFrame up to its size, so loops only measure it once."""
    return _broadcast_join if fits_broadcast(lookup) else salted_join


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting the hot keys of ``rows`` to distribute them across all tasks.

    Lookup rows are replicated for hot keys only. The salt hashes the row and its input partition ID, so
    exact duplicates are also distributed and the salt is deterministic across task retries.
    """
    is_hot = hot_key_condition(rows, [key])
    num_salts = default_task_count(rows.sparkSession)
    if is_hot is None:
        return rows.join(lookup.hint("merge"), key, how)
    salt = when(
        is_hot, pmod(F.hash(spark_partition_id(), *rows.columns), lit(num_salts))
    ).otherwise(0)
    salted_lookup = lookup.withColumn(
        "_salt", explode_range(when(is_hot, num_salts).otherwise(1))
    ).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``df`` is within the session's broadcast threshold."""
    threshold_bytes = _broadcast_threshold(df.sparkSession)
    if threshold_bytes <= 0:
        return False
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= threshold_bytes


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    return rows.join(broadcast(lookup), key, how)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
