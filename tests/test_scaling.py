"""Test that strategies for large and skewed inputs preserve results and that query plans stay efficient."""

import random
import re
import subprocess
import sys
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    median,
    row_number,
    sin,
    spark_partition_id,
    when,
)

from barmart.operators.graphs import find_roots
from barmart.operators.joins import lookup_join, salted_join
from barmart.operators.ranking import exact_median, with_group_position
from barmart.operators.series import as_cells
from barmart.operators.skew import hot_key_condition
from barmart.plans import inputs
from barmart.plans.catalog import all_queries
from barmart.plans.statements import get_sql_statement
from barmart.scratch import checkpoint_root, materialize
from barmart.session import scoped_settings, create_small_dataframe
from barmart.sources.bar_store import read_store, write_store
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import LOAD_TS, make_bar, make_table_df, write_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(0, 30_000, 1, 16).select(key.alias("key"))


def test_hot_key_condition_matches_only_skewed_keys(spark, skewed):
    assert collect_sorted_rows(
        skewed.filter(hot_key_condition(skewed, ["key"])).distinct()
    ) == [(None,), (0,)]
    assert hot_key_condition(spark.range(30_000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(300).select((col("id") % 250).cast("int").alias("key"), "id")
    assert_same_rows(
        salted_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, skewed):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = salted_join(skewed, spark.range(500).toDF("key"), "key").withColumn(
            "task", spark_partition_id()
        )
        assert joined.filter("key = 0").select("task").distinct().count() > 2


def test_lookup_join_broadcasts_only_within_threshold(spark, skewed, plan):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "BroadcastHashJoin" in plan(
            lookup_join(skewed, spark.range(10).toDF("key"), "key")
        )
        assert "BroadcastHashJoin" not in plan(
            lookup_join(skewed, spark.range(1000).toDF("key"), "key")
        )


@pytest.mark.parametrize(
    "name",
    [
        "universe_range_extract",
        "unaccepted_tickers",
        "fetch_reliability",
        "snapshot_retention",
        "ticker_lineage",
        "peer_correlations",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, odd_dir, name):
    with scoped_settings(spark, NO_BROADCAST):
        assert_same_rows(
            all_queries()[name](spark, odd_dir),
            run_sql(odd_dir, get_sql_statement(name)),
        )


def test_distributed_row_numbering_matches_window_function(spark):
    df = spark.range(5001).select(
        least(col("id") % 7, lit(2)).alias("group"), sin("id").alias("value")
    )
    group_window = Window.partitionBy("group")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result = with_group_position(df, ["group"], ["value"])
    position = row_number().over(group_window.orderBy("value")).cast("bigint")
    assert_same_rows(
        result,
        df.withColumns(
            {"group_size": count("*").over(group_window), "position": position}
        ),
    )
    medians = result.groupBy("group").agg(exact_median("value").alias("median"))
    assert_same_rows(medians, df.groupBy("group").agg(median("value").alias("median")))


def test_bar_version_history_handles_hot_key(spark, tmp_path):
    rng = random.Random(1)
    deliveries = [
        make_bar(
            ticker,
            close=rng.choice([1.0, 1.0, 2.0, None]),
            at=LOAD_TS + timedelta(seconds=rng.randrange(2000)),
        )
        for ticker in ["HOT"] * 4000 + ["COLD"] * 50
    ]
    data_dir = write_tables(tmp_path, daily_bars=deliveries)
    assert (
        hot_key_condition(inputs.deliveries(spark, data_dir), ["ticker", "date"])
        is not None
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result = all_queries()["bar_version_history"](spark, data_dir)
    assert_same_rows(
        result, run_sql(data_dir, get_sql_statement("bar_version_history"))
    )


def test_find_roots_resolves_long_chains_but_not_cycles(spark):
    edges = {node: node + 1 for node in range(130)} | {
        200: 201,
        201: 202,
        202: 200,
        203: 200,
    }
    records = [{"node": node, "target": target} for node, target in edges.items()]
    result = find_roots(create_small_dataframe(spark, records, "node int, target int"))
    assert collect_sorted_rows(result.filter("arrived"), "node", "target", "hops") == [
        (node, 130, 130 - node) for node in range(130)
    ]
    assert result.filter("NOT arrived").count() == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(mock_spark)


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, numpy; print(pickle.load(sys.stdin.buffer)(numpy.eye(3)).num_rows)"
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(as_cells), cwd=tmp_path
    )
    assert output.strip() == b"3"


def test_partial_deduplication_runs_before_first_of_two_shuffles(
    spark, sample_dir, plan
):
    plan_text = plan(all_queries()["close_to_close_returns"](spark, sample_dir))
    assert "row_number(), 1, Partial" in plan_text
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 2


def test_ticker_filter_prunes_store_partitions(spark, tmp_path, plan):
    write_store(
        make_table_df(spark, "daily_bars", [make_bar("AAA"), make_bar("BBB")]),
        str(tmp_path),
    )
    assert re.search(
        r"PartitionFilters: .*= AAA",
        plan(read_store(spark, str(tmp_path)).filter("ticker = 'AAA'")),
    )


@pytest.mark.parametrize(
    "name",
    [
        "fetch_history",
        "enriched_lines",
        "snapshot_diff",
        "snapshot_schema_inference",
        "closes_as_known",
        "missing_session_requests",
        "source_freshness",
        "adjusted_prices",
        "calendar_forward_fill",
        "benchmark_beta",
        "sector_rollup",
    ],
)
def test_plans_avoid_nested_loop_joins_and_python_udfs(spark, sample_dir, plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow",
        plan(all_queries()[name](spark, sample_dir)),
    )
