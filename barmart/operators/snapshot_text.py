"""Parse whole CSV snapshot files with schema drift.

Spark's CSV reader maps columns by position across all files. This module maps them by name, parsing each
file's header once before splitting the file into lines. Every comma is a delimiter unless ``quoted`` enables
double-quoted cells, as used in the snapshots this library writes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    substring_index,
    to_date,
    trim,
    when,
)

from barmart.functions.parsing import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    TIME_PATTERN,
    empty_to_null,
    full_match,
    parse_date,
    parse_number,
    normalize_text,
)
from barmart.functions.rules import has_negative_price, is_inverted
from barmart.schemas import BAR_COLUMNS, STORED_NAMES

TYPED_COLUMNS = ("file_path", "line_no", *BAR_COLUMNS, "adj_close")

_EXPECTED_NAMES = list(STORED_NAMES)
_HEADER_NAMES = {name: name for name in BAR_COLUMNS} | {"adj_close": "adj close"}
_QUOTED_CELL_PATTERN = '"(?:[^"]++|"")*+"'
_CELL_PARSERS = {"date": parse_date, "ticker": empty_to_null}


def is_snapshot() -> Column:
    """Return a predicate matching ``.csv`` paths, which excludes temporary files such as ``.csv.tmp``."""
    return col("file_path").endswith(".csv")


def parse_and_validate_lines(files: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse data lines into typed columns by header name, adding a rejection ``reason`` to invalid rows.

    A line with the wrong number of cells is a ``ragged_line``. A file missing the date or close column
    produces one ``bad_header`` row with a null line number. Rejected rows include their raw ``text``.
    """
    snapshots = files.filter(is_snapshot())
    has_valid_header = _is_readable()
    lines = _parse_typed_lines(snapshots.filter(has_valid_header), quoted).filter(
        "is_data"
    )
    is_ragged = col("is_ragged")
    lines = lines.select(
        *TYPED_COLUMNS,
        when(is_ragged, "ragged_line").alias("reason"),
        when(is_ragged, col("text")).alias("text"),
    )
    rejected_files = snapshots.filter(~has_valid_header).select(
        "file_path", lit("bad_header").alias("reason"), col("csv_text").alias("text")
    )
    return lines.unionByName(rejected_files, allowMissingColumns=True)


def union_by_name(files: DataFrame, quoted: bool = False) -> DataFrame:
    """Union the valid lines of all files into one typed DataFrame, filling missing columns with null."""
    return (
        parse_and_validate_lines(files, quoted)
        .filter(col("reason").isNull())
        .select(*TYPED_COLUMNS)
    )


def parse_raw_lines(
    files: DataFrame, extra_cols: Sequence[str] = (), quoted: bool = True
) -> DataFrame:
    """Map snapshot data lines to the ``raw_bars`` schema by header name, leaving cell values as strings.

    Invalid lines are parsed on a best-effort basis and include a ``reason`` (``bad_header`` or ``ragged_line``)
    and their raw ``text``. Any ``extra_cols`` are returned in the ``others`` struct.

    The watchlist ID and snapshot date are extracted from paths ending in ``wN/TICKER_yyyy-MM-dd.csv``. They
    default to watchlist 1 and the file's modification date.
    """

    def extract_from_path(pattern: str, data_type: str) -> Column:
        return regexp_extract("file_path", pattern, 1).try_cast(data_type)

    metadata_cols = {
        "watchlist_id": coalesce(
            extract_from_path(r"\bw(-?\d+)/[^/]*\z", "bigint"), lit(1)
        ),
        "snapshot_date": coalesce(
            extract_from_path(rf"_({DATE_PATTERN})[^/_]*\z", "date"),
            to_date("modified_at"),
        ),
    }
    snapshots = files.filter(is_snapshot()).withColumns(
        metadata_cols | {"readable": _is_readable(), "names": _header_columns()}
    )
    reason = when(~col("readable"), "bad_header").when(col("is_ragged"), "ragged_line")
    rejected_text = when(reason.isNotNull(), col("text")).alias("text")
    columns = [*metadata_cols, *_EXPECTED_NAMES, reason.alias("reason"), rejected_text]
    if extra_cols:
        indices = {
            name: array_position("names", normalize_text(lit(name))) - 1
            for name in extra_cols
        }
        columns.append(
            struct(
                *[
                    _extract_cell(index, quoted).alias(name)
                    for name, index in indices.items()
                ]
            ).alias("others")
        )
    return (
        _map_cells_to_columns(snapshots, quoted)
        .filter("is_data")
        .select("file_path", "line_no", *columns)
    )


def get_extra_column_names(files: DataFrame) -> list[str]:
    """Return the column names in valid headers beyond the seven expected, deduplicated by normalized name."""
    names = files.filter(is_snapshot() & _is_readable()).select(
        explode(split(_header_line(), ",")).alias("name")
    )
    distinct_names = names.groupBy(normalize_text(col("name")).alias("tidy")).agg(
        F.min(trim("name")).alias("name")
    )
    return sorted(
        row.name
        for row in distinct_names.filter(
            ~col("tidy").isin("", *_EXPECTED_NAMES)
        ).collect()
    )


def validate_files(files: DataFrame, quoted: bool = False) -> DataFrame:
    """Validate each file, returning a ``verdict`` and counts of data lines, ragged lines and price violations."""
    is_well_formed = col("is_data") & ~col("is_ragged")
    snapshots = files.filter(is_snapshot()).withColumn(
        "is_complete", _has_columns(_EXPECTED_NAMES)
    )
    counts = (
        _parse_typed_lines(snapshots, quoted)
        .groupBy("file_path", "is_complete")
        .agg(
            count_if("is_data").alias("data_lines"),
            count_if("is_ragged").alias("ragged_lines"),
            count_if(is_well_formed & has_negative_price()).alias("negative_prices"),
            count_if(is_well_formed & is_inverted()).alias("high_below_low"),
        )
    )
    verdict = (
        when(col("data_lines") == 0, "empty")
        .when(~col("is_complete"), "bad_header")
        .when(col("ragged_lines") > 0, "malformed")
        .when(col("negative_prices") + col("high_below_low") > 0, "bad_prices")
        .otherwise("published")
    )
    return counts.withColumn("verdict", verdict).drop("is_complete")


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each column of each file."""
    lines = _explode_lines(
        files.filter(is_snapshot() & (_header_line() != "")).withColumn(
            "header", _header_line()
        )
    )
    is_header = col("line_no") == 1
    lines = lines.filter(is_header | (col("is_data") & ~col("is_ragged")))
    cells = lines.select(
        "file_path",
        "header",
        is_header.alias("is_header"),
        posexplode("cells").alias("position", "cell"),
    )
    type_counts = cells.groupBy(
        "file_path",
        "header",
        "position",
        when(~col("is_header"), _infer_cell_type(trim("cell"))).alias("kind"),
    ).count()

    def all_types_in(*allowed_types: str) -> Column:
        return bool_and(col("kind").isin(*allowed_types))

    inferred_type = (
        when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("date"), "date")
        .when(all_types_in("date", "timestamp"), "timestamp")
        .otherwise("string")
    )
    return type_counts.groupBy(
        "file_path",
        (col("position") + 1).alias("column_no"),
        trim(get(split("header", ","), "position")).alias("column_name"),
    ).agg(
        inferred_type.alias("inferred_type"),
        F.sum(when(col("kind").isNotNull(), col("count")).otherwise(0)).alias(
            "filled_cells"
        ),
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List each landed file with its size, header layout, and the ticker and date parsed from its name."""
    name_pattern = rf"(?s)\A(.+)_({DATE_PATTERN})\.csv\z"
    file_name = substring_index("file_path", "/", -1)
    snapshot_date = regexp_extract(file_name, name_pattern, 2).try_cast("date")
    has_header = ~col("csv_text").rlike(r"\A(?:\r?\n|\z)")
    inventory = files.select(
        "file_path",
        when(
            snapshot_date.isNotNull(), regexp_extract(file_name, name_pattern, 1)
        ).alias("ticker"),
        snapshot_date.alias("snapshot_date"),
        octet_length("csv_text").cast("bigint").alias("size_bytes"),
        (
            array_size(array_remove(_split_lines(), "")) - has_header.cast("bigint")
        ).alias("data_lines"),
        _header_columns().alias("names"),
    )
    expected_names = lit(_EXPECTED_NAMES)
    layout = (
        when(~is_snapshot(), "ignored")
        .when(col("data_lines") == 0, "empty")
        .when(array_size(array_except(expected_names, "names")) > 0, "missing_columns")
        .when(array_size("names") > len(_EXPECTED_NAMES), "extra_columns")
        .when(col("names") != expected_names, "reordered")
        .otherwise("standard")
    )
    return inventory.withColumn("layout", layout).drop("names")


def _split_lines() -> Column:
    return split(replace("csv_text", lit("\r\n"), lit("\n")), "\n")


def _header_line() -> Column:
    return regexp_extract("csv_text", r"\A\uFEFF?+([^\n]*?)(?:\r?\n|\z)", 1)


def _header_columns() -> Column:
    return split(normalize_text(_header_line()), " *, *")


def _has_columns(names: Sequence[str]) -> Column:
    return array_size(array_except(lit(list(names)), _header_columns())) == 0


def _is_readable() -> Column:
    return _has_columns(["date", "close"])


def _explode_lines(files: DataFrame, quoted: bool = False) -> DataFrame:
    """Explode files into one row per line, keeping headers and empty lines so every file has at least one row."""
    lines = files.withColumn("width", array_size(_header_columns()))
    lines = lines.select("*", posexplode(_split_lines()).alias("line_no", "text")).drop(
        "csv_text"
    )
    cells = split("text", ",")
    if quoted:
        quote_aware_cells = regexp_extract_all(
            concat("text", lit(",")), lit(f"({_QUOTED_CELL_PATTERN}|[^,]*+),")
        )
        cells = when(col("text").contains('"'), quote_aware_cells).otherwise(cells)
    lines = lines.withColumns(
        {"line_no": col("line_no").cast("bigint") + 1, "cells": cells}
    )
    is_data = (col("line_no") > 1) & (col("text") != "")
    return lines.withColumns(
        {
            "is_data": is_data,
            "is_ragged": is_data & (array_size("cells") != col("width")),
        }
    )


def _map_cells_to_columns(files: DataFrame, quoted: bool) -> DataFrame:
    """Apply ``_explode_lines`` and add a string column per known header name, null if missing from the file."""
    indices = {
        f"_{name}_at": array_position(_header_columns(), header) - 1
        for name, header in _HEADER_NAMES.items()
    }
    cells = {name: _extract_cell(col(f"_{name}_at"), quoted) for name in _HEADER_NAMES}
    return _explode_lines(files.withColumns(indices), quoted).withColumns(cells)


def _extract_cell(index: Column, quoted: bool) -> Column:
    """Extract the cell at ``index``. An unquoted empty cell becomes null; a quoted one becomes an empty string."""
    cell = empty_to_null(get("cells", index.cast("int")))
    unquoted_cell = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(full_match(cell, _QUOTED_CELL_PATTERN), unquoted_cell).otherwise(cell)
        if quoted
        else cell
    )


def _parse_typed_lines(files: DataFrame, quoted: bool) -> DataFrame:
    typed_cols = {
        name: _CELL_PARSERS.get(name, parse_number)(col(name)) for name in _HEADER_NAMES
    }
    return _map_cells_to_columns(files, quoted).withColumns(typed_cols)


def _infer_cell_type(cell: Column) -> Column:
    """Infer the narrowest type of a trimmed cell, or null if it is empty."""
    starts_with_date = substring(cell, 1, 10).try_cast("date").isNotNull()
    return (
        when(full_match(cell, r"[+-]?\d{1,18}+"), "bigint")
        .when(full_match(cell, f"{DECIMAL_PATTERN}|NaN"), "double")
        .when(full_match(cell, DATE_PATTERN) & starts_with_date, "date")
        .when(
            full_match(cell, f"{DATE_PATTERN}[ T]{TIME_PATTERN}.*") & starts_with_date,
            "timestamp",
        )
        .when(cell != "", "string")
    )
