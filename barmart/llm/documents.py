"""Shared Spark helpers for the operators: document column expressions and Arrow UDFs that run text kernels."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barmart.llm.arrays import split_by_size
from barmart.llm.words import Texts
from barmart.operators.joins import lookup_join
from barmart.scratch import materialize
from barmart.session import scoped_settings

# Takes a block of texts and any extra columns for the same rows; returns result columns by name.
Kernel = Callable[..., Mapping[str, object]]

# Kernels need tens of bytes of working memory per byte of text.
BLOCK_BYTES = 2 << 20
MAX_DOC_ID = 2**63 - 1

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # A retried task may batch its rows differently, so readers must not mix output from different attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": True,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * BLOCK_BYTES,
}


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_key(column: Column | str = "text") -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key."""
    return unhex(md5(sanitize_text(column)))


def doc_order(column: str = "doc_id") -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return coalesce(col(column).cast("bigint"), lit(MAX_DOC_ID))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``text_key``. Each task deduplicates its rows before the shuffle."""
    return docs.select(
        text_key().alias("text_key"), sanitize_text().alias("text")
    ).dropDuplicates(["text_key"])


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and let Spark clean up its shuffle files immediately, as they can be corpus-sized."""
    with scoped_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df)


def skew_join(
    df: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to per-key ``aggregates``.

    The aggregates are materialized first because Spark only splits skewed partitions if both sides are plain shuffles.
    """
    return df.join(stage(aggregates), key, how)


def iter_text_blocks(
    texts: pa.Array, *columns: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple]:
    """Yield ``Texts`` blocks of about ``block_bytes``, each with the matching slices of the other columns."""
    for rows in split_by_size(pc.binary_length(texts).to_numpy(), block_bytes):
        yield Texts.of(texts[rows]), *(column[rows] for column in columns)


def make_text_udf(
    kernel_factory: Callable[[], Kernel], schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable:
    """Build a UDF that maps a text column and any extra columns to a struct with the given ``schema``.

    Each task creates one kernel and runs all of its rows through it in blocks.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for block in iter_text_blocks(*batch.flatten(), block_bytes=block_bytes):
                result = kernel(*block)
                columns = [
                    _to_arrow(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for filters on its result.
    kernel_udf = arrow_udf(apply_kernel, return_type).asNondeterministic()
    return lambda text, *columns: kernel_udf(struct(sanitize_text(text), *columns))


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct as columns, replacing existing columns with the same names."""
    return unpack_doc(
        docs.select(struct("*").alias("doc"), result.alias("result")), col("result")
    )


def pack_and_join(docs: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Pack the columns of ``docs`` into a ``doc`` struct and left join to ``lookup`` on its ``key`` column."""
    return lookup_join(
        docs.select(struct("*").alias("doc"), key.alias("key")), lookup, "key", "left"
    )


def unpack_doc(packed: DataFrame, result: Column) -> DataFrame:
    """Flatten the ``doc`` and ``result`` structs into columns. ``result`` takes precedence on name conflicts."""
    structs = packed.select("doc", result.alias("result"))
    result_fields = {name.lower() for name in structs.schema["result"].dataType.names}
    doc_fields = [
        name
        for name in structs.schema["doc"].dataType.names
        if name.lower() not in result_fields
    ]
    return structs.select(
        *[col("doc")[name].alias(name) for name in doc_fields], "result.*"
    )


def _to_arrow(values: pa.Array | np.ndarray | list, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
