"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barmart.plans.statements import with_shared_views
from barmart.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query that may reference the shared views and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_views(query)).to_pandas()


def return_matrix(data_dir: str, moving: bool = False) -> pd.DataFrame:
    """Pivot capped returns into a ticker-by-date matrix for tickers with at least 60 returns.

    If ``moving`` is true, exclude tickers whose returns are all zero.
    """
    returns = select(
        data_dir,
        "SELECT * FROM moves QUALIFY count(*) OVER (PARTITION BY ticker) >= 60",
    )
    matrix = returns.pivot(index="ticker", columns="date", values="capped").fillna(0)
    return matrix[matrix.any(axis=1)] if moving else matrix


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (_to_sorted_table(result) for result in (actual, expected))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=tolerance
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
