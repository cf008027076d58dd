"""Line-level deduplication to remove boilerplate shared across documents. Uses only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from barmart.llm.documents import (
    doc_order,
    pack_and_join,
    stage,
    unpack_doc,
    sanitize_text,
)
from barmart.llm.words import WHITESPACE
from barmart.operators.joins import lookup_join
from barmart.scratch import release


def drop_common_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, keep_first: bool = True
) -> DataFrame:
    """Add ``kept_text``, the text with common lines removed, and the line counts ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line is dropped if it has at least
    ``min_chars`` code points and appears in at least ``min_docs`` documents. With ``keep_first``, it is retained in
    the document with the smallest ``doc_id`` that contains it. Lines are shuffled as 128-bit hashes, with map-side
    aggregation and salting of hot keys.

    A null or empty text counts as one empty line, and long texts are not truncated. Rows with the same id, including
    null, count as one document and are not deduplicated against each other. Null ids sort last. Output columns
    replace input columns with the same names.
    """
    row_key = struct(
        doc_order().alias("place"), xxhash64(sanitize_text()).alias("variant")
    )
    lines = stage(_hash_lines(docs, row_key, min_chars))
    line_stats = lines.groupBy("line").agg(
        count_distinct("key.place").alias("n"), F.min("key.place").alias("first")
    )
    common_lines = stage(
        line_stats.filter(col("n") >= min_docs).select("line", "first")
    )
    lines_to_drop = lookup_join(lines, common_lines, "line")
    if keep_first:
        lines_to_drop = lines_to_drop.filter(col("key.place") != col("first"))
    drop_positions = stage(
        lines_to_drop.groupBy("key").agg(collect_set("position").alias("dropped"))
    )
    release(lines, common_lines)
    return _reassemble_documents(pack_and_join(docs, row_key, drop_positions))


def _hash_lines(docs: DataFrame, row_key: Column, min_chars: int) -> DataFrame:
    keyed_docs = docs.select(row_key.alias("key"), sanitize_text().alias("text"))
    lines = keyed_docs.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITESPACE.decode()))
    line_hash = unhex(md5(translate(stripped, ascii_uppercase, ascii_lowercase)))
    return lines.filter(length(stripped) >= min_chars).withColumn("line", line_hash)


def _reassemble_documents(annotated_docs: DataFrame) -> DataFrame:
    split_docs = annotated_docs.select(
        "doc",
        split(sanitize_text("doc.text"), "\n").alias("lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped"),
    )
    keep_positions = array_except(sequence(lit(0), array_size("lines") - 1), "dropped")
    result = struct(
        array_size("lines").cast("bigint").alias("n_lines"),
        array_size("dropped").cast("bigint").alias("n_dropped"),
        array_join(
            transform(keep_positions, lambda position: get("lines", position)), "\n"
        ).alias("kept_text"),
    )
    return unpack_doc(split_docs, result)
