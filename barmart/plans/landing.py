"""Queries for parsing, comparing and cleaning up landed snapshots."""

from pyspark.sql import DataFrame, SparkSession

from barmart.jobs.quarantine import quarantine_files, quarantine_lines
from barmart.jobs.upkeep import retire_snapshots
from barmart.operators import snapshot_text, snapshots
from barmart.operators.bars import union_batches, enrich
from barmart.plans import inputs
from barmart.schemas import BAR_COLUMNS
from barmart.scratch import new_scratch_folder
from barmart.sources.tables import read_table


def snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of landed files into string columns, with a rejection reason for invalid lines."""
    return snapshot_text.parse_raw_lines(read_table(spark, data_dir, "snapshot_files"))


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed lines as typed columns, enriched with intraday return and price range."""
    return enrich(
        inputs.load_typed_lines(spark, data_dir).select(
            "file_path", "line_no", *BAR_COLUMNS
        )
    )


def combined_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded bars and landed lines, filling missing columns with null."""
    return union_batches(
        [inputs.deliveries(spark, data_dir), inputs.load_typed_lines(spark, data_dir)]
    )


def snapshot_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union files with schema drift into one typed table, quarantining rejected files and lines."""
    valid_df, _ = quarantine_lines(
        read_table(spark, data_dir, "snapshot_files"),
        new_scratch_folder(spark, "lines"),
    )
    return valid_df


def snapshot_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where malformed values widen numeric columns to strings."""
    return snapshot_text.infer_column_types(
        read_table(spark, data_dir, "snapshot_files")
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file's ticker, snapshot date, size and header layout."""
    return snapshot_text.build_file_inventory(
        read_table(spark, data_dir, "snapshot_files")
    )


def quarantine_bad_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid files, quarantine the rest and return each file's validation result."""
    return quarantine_files(
        read_table(spark, data_dir, "snapshot_files"),
        new_scratch_folder(spark, "files"),
    )


def latest_snapshot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bar per ticker and date, from the latest snapshot that contains it."""
    return snapshots.get_latest_bars(inputs.load_typed_lines(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that each snapshot added, removed or restated."""
    return snapshots.build_change_feed(inputs.load_typed_lines(spark, data_dir))


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the files not fully superseded by newer ones and return each file's retention decision."""
    return retire_snapshots(
        read_table(spark, data_dir, "raw_bars"), new_scratch_folder(spark, "retention")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ticker's landed line count with its dropped rows (by reason), fact rows and duplicate facts."""
    return snapshots.reconcile_line_counts(inputs.load_typed_lines(spark, data_dir))
