"""Quarantine invalid input and pass valid input through, instead of failing the whole delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from barmart.operators.audits import with_reasons
from barmart.operators.joins import lookup_join
from barmart.operators.snapshot_text import (
    TYPED_COLUMNS,
    validate_files,
    parse_and_validate_lines,
    union_by_name,
)
from barmart.sources.versioned import publish


def quarantine_bars(
    bars: DataFrame, sessions: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid bars to the clean table and invalid bars, with their ``reasons``, to quarantine; return both."""
    area = when(col("reasons").isNull(), "clean").otherwise("quarantine")
    stored = publish(
        with_reasons(bars, sessions).withColumn("area", area),
        output_dir,
        split_by="area",
    )
    return _filter_by_area(stored, "clean").drop("reasons"), _filter_by_area(
        stored, "quarantine"
    )


def quarantine_lines(files: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse whole snapshot ``files``, write the typed and rejected lines separately, and return both."""
    area = when(col("reason").isNull(), "typed").otherwise("rejected")
    stored = publish(
        parse_and_validate_lines(files).withColumn("area", area),
        output_dir,
        split_by="area",
    )
    rejected = _filter_by_area(stored, "rejected").select(
        "file_path", "line_no", "reason", "text"
    )
    return _filter_by_area(stored, "typed").select(*TYPED_COLUMNS), rejected


def quarantine_rejected_lines(
    lines: DataFrame, output_dir: str, whole_files: bool = False
) -> tuple[DataFrame, dict]:
    """Write ``parse_raw_lines`` rows with a ``reason`` to ``output_dir``; return the valid lines and both counts.

    With ``whole_files``, one invalid line also rejects the rest of its file as ``damaged_file``. Use this for jobs
    that treat a missing line as meaningful.
    """
    if whole_files:
        damaged = lines.filter(col("reason").isNotNull()).select(
            "file_path", lit("damaged_file").alias("_damage")
        )
        flagged = lookup_join(lines, damaged.distinct(), "file_path", "left")
        lines = flagged.withColumn("reason", coalesce("reason", "_damage")).drop(
            "_damage"
        )
    rejected = publish(lines.filter(col("reason").isNotNull()), output_dir)
    valid = lines.filter(col("reason").isNull()).drop("reason", "text")
    return valid, {"kept_lines": valid.count(), "rejected_lines": rejected.count()}


def quarantine_files(
    files: DataFrame, output_dir: str, quoted: bool = False
) -> DataFrame:
    """Validate each snapshot file independently and return the verdicts.

    Writes three tables under ``output_dir``: ``verdicts``, ``published`` with the typed rows of the valid files,
    and ``quarantine`` with the full contents of all other files.
    """
    verdicts = publish(validate_files(files, quoted), f"{output_dir}/verdicts")
    files_with_verdict = files.join(
        verdicts.select("file_path", "verdict"), "file_path"
    )
    is_published = col("verdict") == "published"
    publish(
        union_by_name(files_with_verdict.filter(is_published), quoted),
        f"{output_dir}/published",
    )
    publish(files_with_verdict.filter(~is_published), f"{output_dir}/quarantine")
    return verdicts


def _filter_by_area(df: DataFrame, area: str) -> DataFrame:
    return df.filter(col("area") == area).drop("area")
