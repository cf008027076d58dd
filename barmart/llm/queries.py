"""Predefined reports over the ``documents`` table in a data directory, each with one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from barmart.llm.decontamination import find_contamination
from barmart.llm.deobfuscation import standard_transducers
from barmart.llm.documents import stage
from barmart.llm.jaccard_join import group_near_duplicates
from barmart.llm.line_dedup import drop_common_lines
from barmart.llm.lm_scoring import score_texts
from barmart.llm.mixing import fit_mixture, with_tokens_and_topic
from barmart.llm.personal_data import PII_TYPES, find_personal_data
from barmart.llm.quality import assess_quality
from barmart.llm.substring_dedup import remove_repeats
from barmart.llm.token_counts import count_tokens
from barmart.llm.token_store import write_token_store
from barmart.scratch import new_scratch_folder

CONTEXT_TOKENS = 512
LANGUAGES = ("en", "de", "es", "fr")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must not leak into the training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts_df = count_tokens(_read_texts(spark, data_dir)).drop("text")
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap ``benchmark``, with a count and digest of the matched items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under unigram and context-mixing models trained on 90% of the corpus."""
    return score_texts(
        _read_texts(spark, data_dir),
        held_out=crc32(col("doc_id").cast("string")) % 10 == 0,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression metrics, and whether it passes the quality filter."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum ``doc_id``."""
    return group_near_duplicates(_read_texts(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's location and checksum."""
    return write_token_store(
        _read_texts(spark, data_dir), new_scratch_folder(spark, "tokens")
    ).checksums()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII spans, plus all spans including obfuscated ones."""
    plain_spans = F.filter("spans", lambda span: ~span.disguised)

    def count_plain_spans(kind: str) -> Column:
        return array_size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        _read_texts(spark, data_dir), standard_transducers(LANGUAGES)
    ).select(
        "doc_id",
        *[count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines against earlier documents, returning line counts and a digest of the remaining text."""
    deduped_df = drop_common_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability and draw for a source-balanced sample of half the tokens."""
    features_df = with_tokens_and_topic(read_documents(spark, data_dir))
    features_df = stage(
        features_df.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return fit_mixture(features_df).sample(features_df)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages, returning word counts and a digest of each document's remaining words."""
    kept_words = trim(regexp_replace(coalesce("kept_text", lit("")), r"\s+", " "))
    deduped_df = remove_repeats(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
