"""Helpers for building small input tables. All tickers and prices in the tests are synthetic."""

import itertools
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmart.schemas import TABLE_SCHEMAS
from barmart.session import create_small_dataframe
from barmart.sources.tables import COLUMN_ALIASES

START_DATE = date(2024, 1, 2)
LOAD_TS = datetime(2024, 1, 3, 9)
RUN_TS = datetime(2024, 2, 1, 9)
OHLCV_FIELDS = ("Open", "High", "Low", "Close", "Volume")

_id_counter = itertools.count(1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START_DATE``."""
    return START_DATE + timedelta(days=offset)


def make_bar(
    ticker="AAA",
    on=START_DATE,
    open=10.0,
    high=11.0,
    low=9.0,
    close=10.0,
    volume=100.0,
    at=LOAD_TS,
    bar_id=None,
) -> dict:
    """Build a ``daily_bars`` record whose default values pass all validation checks."""
    return {
        "bar_id": next(_id_counter) if bar_id is None else bar_id,
        "ticker": ticker,
        "trade_date": on,
        "open_price": open,
        "high_price": high,
        "low_price": low,
        "close_price": close,
        "volume": volume,
        "ingestion_timestamp": at,
    }


def make_bars_from_closes(ticker: str, closes) -> list[dict]:
    """Build one bar per closing price, on consecutive days from ``START_DATE``."""
    return [
        make_bar(ticker, day(offset), close=float(close))
        for offset, close in enumerate(closes)
    ]


def make_raw_bar(
    csv_line: str,
    snapshot_date: date = RUN_TS.date(),
    watchlist_id: int = 1,
    file: str | None = None,
) -> dict:
    """A ``raw_bars`` record from ``Date,Open,High,Low,Close,Volume,Ticker``; an empty cell is null."""
    columns = (
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "ticker",
    )
    cells = {
        name: cell or None
        for name, cell in zip(columns, csv_line.split(","), strict=True)
    }
    path = file or f"raw/w{watchlist_id}/{cells['ticker']}_{snapshot_date}.csv"
    return cells | {
        "file_path": path,
        "line_no": next(_id_counter),
        "watchlist_id": watchlist_id,
        "snapshot_date": snapshot_date,
    }


def make_request(
    request_id: int,
    ticker: str,
    run_ts: datetime = RUN_TS,
    watchlist_id: int = 1,
    **overrides,
) -> dict:
    """Build a ``fetch_requests`` record covering ten days from ``START_DATE``."""
    record = {
        "request_id": request_id,
        "watchlist_id": watchlist_id,
        "run_ts": run_ts,
        "list_position": request_id,
    }
    return (
        record
        | {
            "ticker": ticker,
            "start_date": START_DATE,
            "end_date": day(10),
            "requested_at": run_ts,
        }
        | overrides
    )


def make_reply(
    request_id: int,
    bars=(),
    fields=OHLCV_FIELDS,
    error: str | None = None,
    at: datetime = RUN_TS,
) -> dict:
    """Build a ``provider_replies`` record. Each item in ``bars`` is a date followed by the values for ``fields``."""
    return {
        "request_id": request_id,
        "received_at": at,
        "error_text": error,
        "column_labels": [{"field_name": field, "symbol": "ANY"} for field in fields],
        "bars": [
            {"trade_date": trade_date, "cells": cells} for trade_date, *cells in bars
        ],
    }


def make_table_df(spark: SparkSession, table: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema and column aliases the library uses when reading the table."""
    return create_small_dataframe(
        spark, records, TABLE_SCHEMAS[table]
    ).withColumnsRenamed(COLUMN_ALIASES)


def write_table(path: Path, table: str, records: list[dict]) -> str:
    """Write the records to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        ),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, **records_by_table: list[dict]) -> str:
    """Write all input tables; omitted tables are written with no rows."""
    for table in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table}.parquet", table, records_by_table.get(table, [])
        )
    return str(data_dir)
