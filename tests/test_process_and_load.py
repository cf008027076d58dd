"""Test the pipeline from CSV files through the processed store to the warehouse and marts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from barmart.plans import inputs
from barmart.scratch import unique_name
from barmart.sources.bar_store import read_store, write_store
from barmart.sources.warehouse import FACT_TABLE, Warehouse
from tests.compare import collect_sorted_rows
from tests.odd_tables import EDGE_CASE_TICKERS
from tests.tables import make_bar, make_table_df

HEADER = "Date,Open,High,Low,Close,Volume,Ticker"


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def test_store_without_ticker_partitions_reads_as_empty(spark, tmp_path):
    assert read_store(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("tickers", [["0700"], [None, *EDGE_CASE_TICKERS]])
def test_tickers_round_trip_as_partition_values(spark, tmp_path, tickers):
    write_store(
        make_table_df(spark, "daily_bars", [make_bar(ticker) for ticker in tickers]),
        str(tmp_path),
    )
    stored_tickers = [
        ticker or ""
        for (ticker,) in collect_sorted_rows(read_store(spark, str(tmp_path)), "ticker")
    ]
    assert stored_tickers == sorted(ticker or "" for ticker in tickers)


def test_failed_publish_preserves_previous_table_for_all_readers(spark, tmp_path):
    warehouse = Warehouse(spark, unique_name("first"), str(tmp_path))
    warehouse.publish_table(FACT_TABLE, spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.publish_table(
            FACT_TABLE,
            spark.range(9).filter("assert_true(id < 8, 'made-up failure') IS NULL"),
        )
    assert warehouse.table(FACT_TABLE).count() == 3
    assert (
        Warehouse(spark, unique_name("second"), str(tmp_path)).table(FACT_TABLE).count()
        == 3
    )


def test_publish_does_not_replace_managed_table(spark):
    warehouse = inputs.create_scratch_warehouse(spark)
    spark.range(3).write.saveAsTable(warehouse.full_name(FACT_TABLE))
    with pytest.raises(ValueError, match="left as it is"):
        warehouse.publish_table(FACT_TABLE, spark.range(5))
    assert (
        spark.read.parquet(
            f"{warehouse.location}/{FACT_TABLE}", recursiveFileLookup=True
        ).count()
        == 3
    )
