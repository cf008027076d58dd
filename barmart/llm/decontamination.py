"""Detect and remove passages of training documents that overlap with a benchmark."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from barmart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
)
from barmart.llm.documents import (
    BLOCK_BYTES,
    Kernel,
    make_text_udf,
    sanitize_text,
    with_struct_fields,
)
from barmart.llm.fm_index import FmIndex
from barmart.llm.words import NOT_ALPHANUMERIC, Texts, Words, merge_spans
from barmart.scratch import materialize_and_release

_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}, kept_text string"
# In a shard's index, 0 terminates the shard and 1 terminates each document, so that no match spans two documents.
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 2 * BLOCK_BYTES,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag every word covered by a match of ``ngram_size`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; shorter items must match in full. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lowercased. Adds ``n_words``, ``n_hit``, the matched ``item_ids`` (as
    sorted strings), the merged ``hit_spans`` as word offsets, and ``kept_text`` with those spans removed.

    Each task builds an FM-index for every ``shard_bytes`` of its own documents, so the corpus is not shuffled. The
    benchmark's size is computed eagerly, and it is broadcast in blocks of about ``broadcast_bytes``, one per pass.

    Null or empty texts have no words, in both documents and items, and long texts are indexed without splitting. Rows
    are searched independently, so duplicates and null ids do not matter. Item ids are deduplicated, and a null item id
    becomes the empty string. Input columns that share a name with an output column are overwritten.
    """
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), sanitize_text().alias("text"))
    benchmark_bytes = (
        items_df.select(F.sum(octet_length("item_id") + octet_length("text"))).first()[
            0
        ]
        or 0
    )
    n_blocks = benchmark_bytes // broadcast_bytes + 1

    result_df = docs.withColumns(
        {
            "item_ids": array().cast("array<string>"),
            "hit_spans": array().cast(_SPANS_TYPE),
        }
    )
    materialized_df = result_df
    for block in range(n_blocks):
        if block:
            result_df = materialized_df = materialize_and_release(
                materialized_df, result_df
            )
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct()
        result_df = _search_pass(result_df, block_df.toArrow(), ngram_size, shard_bytes)
    return result_df.withColumn("kept_text", coalesce("kept_text", "text"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows with no benchmark match, keeping only the input columns.

    Entire documents are dropped because the text around a leaked question often contains its answer.
    """
    flagged_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, ngram_size
    )
    return flagged_df.filter(col("n_hit") == 0).select("row.*")


@dataclass(frozen=True)
class _Windows:
    """The n-gram windows of benchmark items, stored as ``ends`` and ``lengths`` into the word ids in ``numbers``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Windows":
        words = Words(Texts.of(items["text"]).lower(), NOT_ALPHANUMERIC)
        word_ids, vocabulary = words.encoded()
        lengths = np.minimum(words.counts, ngram_size)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        ends = concat_ranges(words.offsets[:-1] + lengths, counts)
        return cls(
            vocabulary,
            word_ids,
            ends,
            lengths.repeat(counts),
            items["item_id"].to_numpy().repeat(counts),
        )


def _search_pass(
    docs: DataFrame, items: pa.Table, ngram_size: int, shard_bytes: int
) -> DataFrame:
    """Search for one block of benchmark items and merge the hits with those already in ``docs``."""
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    def make_kernel() -> Kernel:
        windows = _Windows.of(broadcast_items.value, ngram_size)
        return lambda texts, item_ids, spans: _search_shard(
            texts, windows, item_ids.to_pylist(), spans.to_pylist()
        )

    return with_struct_fields(
        docs,
        make_text_udf(make_kernel, _SCHEMA, shard_bytes)(
            "text", "item_ids", "hit_spans"
        ),
    )


def _search_shard(
    texts: Texts, windows: _Windows, item_ids: list[list], previous_spans: list[list]
) -> dict:
    words = Words(texts.lower(), NOT_ALPHANUMERIC)
    spans = [
        [(span["start"], span["end"]) for span in row_spans]
        for row_spans in previous_spans
    ]
    rows, starts, ends, ngram_ids, items_by_ngram = _find_occurrences(words, windows)
    row_order = np.argsort(rows)
    for hits in np.split(row_order, np.flatnonzero(run_starts(rows[row_order])))[1:]:
        row = rows[hits[0]]
        spans[row] = merge_spans(
            *np.vstack([np.column_stack([starts[hits], ends[hits]]), *spans[row]]).T
        )
        item_ids[row] = sorted(
            set(item_ids[row]).union(
                *(items_by_ngram[ngram_id] for ngram_id in set(ngram_ids[hits]))
            )
        )
    return {
        "n_words": words.counts,
        "n_hit": [sum(end - start for start, end in row_spans) for row_spans in spans],
        "item_ids": item_ids,
        "hit_spans": spans,
        "kept_text": [
            words.cut(texts, row, row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ],
    }


def _find_occurrences(
    words: Words, windows: _Windows
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[set]]:
    """Return the row, start, end and n-gram id of every match, and the ids of the items that contain each n-gram."""
    word_ids, vocabulary = words.encoded()
    text_starts = words.offsets + np.arange(len(words.offsets))
    index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END))
    symbols = (
        pc.index_in(windows.vocabulary, vocabulary).fill_null(-_FIRST_WORD).to_numpy()
        + _FIRST_WORD
    )
    range_starts, counts = index.search(
        symbols[windows.numbers], windows.ends, windows.lengths
    )

    # Identical n-grams map to the same range of index rows, so deduplicate them and locate each only once.
    matched_windows = np.flatnonzero(counts)
    matches = np.column_stack([range_starts, counts, windows.lengths])[matched_windows]
    unique_matches, window_ngram_ids = np.unique(matches, axis=0, return_inverse=True)
    items_by_ngram = [set() for _ in unique_matches]
    for ngram_id, item_id in zip(
        window_ngram_ids.ravel(), windows.item_ids[matched_windows]
    ):
        items_by_ngram[ngram_id].add(item_id)

    range_starts, counts, lengths = unique_matches.T
    positions = index.locate(concat_ranges(range_starts, counts))
    ngram_ids = offsets_to_row_indices(lengths_to_offsets(counts))
    rows = np.searchsorted(text_starts, positions, side="right") - 1
    starts = positions - text_starts[rows]
    return rows, starts, starts + lengths[ngram_ids], ngram_ids, items_by_ngram
