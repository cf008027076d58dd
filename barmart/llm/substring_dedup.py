"""Substring deduplication: remove passages that occur earlier in the corpus, at any position in a document.

Each sliding window of words is a suffix in a partitioned suffix tree whose symbols are 64-bit n-gram hashes. Most
windows are pruned beforehand: identical windows have the same anchor (minimizer), the half-window with the smallest
hash, so a window with a unique anchor has no duplicate. Exact duplicates of a whole text are separated out first,
since they repeat in full.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    nullif,
    regexp_count,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from barmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from barmart.llm.documents import (
    MAX_DOC_ID,
    distinct_texts,
    doc_order,
    pack_and_join,
    stage,
    make_text_udf,
    text_key,
    unpack_doc,
    sanitize_text,
)
from barmart.llm.shared_keys import find_shared_keys
from barmart.llm.suffix_trees import find_repeated_suffixes
from barmart.llm.words import Texts, Words, hash_ngrams, merge_spans
from barmart.scratch import release

GROUP_SIZE = 250_000

_TREE_DEPTH = 4
_SEGMENTS_SCHEMA = "stretches array<struct<start bigint, symbols array<bigint>>>"


def find_repeats(
    docs: DataFrame, window: int = 20, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Find maximal repeats: spans of at least ``window`` words that match one contiguous first occurrence.

    Each row has ``doc_id``, the word offsets ``start`` and ``end``, and the first occurrence's ``source_id`` and
    ``source_start``. Repeats from different sources may overlap. Edge cases are handled as in ``remove_repeats``.
    """
    return _find_maximal_repeats(docs, window, group_size).select(
        nullif("place", lit(MAX_DOC_ID)).alias("doc_id"),
        "start",
        "end",
        nullif("first_place", lit(MAX_DOC_ID)).alias("source_id"),
        col("first_start").alias("source_start"),
    )


def remove_repeats(
    docs: DataFrame, window: int = 20, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Add the word count ``n_words``, the removed word count ``n_removed`` and the deduplicated ``kept_text``.

    A word is removed if it is in a sequence of ``window`` words that also starts earlier in the input, either under a
    smaller ``doc_id`` or in the same text. Words are compared without normalization. ``group_size`` is the number of
    suffixes a task holds in memory at once and does not affect the result.

    Null and empty texts have zero words and are left unchanged. Long texts are not truncated. Rows with the same id
    and text count as one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last. Existing columns with the output names are overwritten.
    """
    repeats_df = _find_maximal_repeats(docs, window, group_size)
    spans = collect_set(struct("start", "end")).alias("spans")
    spans = stage(
        repeats_df.groupBy(struct("place", "variant").alias("key")).agg(spans)
    )
    joined_df = pack_and_join(
        docs,
        struct(doc_order().alias("place"), xxhash64(text_key()).alias("variant")),
        spans,
    )
    remove_spans_udf = make_text_udf(
        lambda: _remove_spans, "n_words bigint, n_removed bigint, kept_text string"
    )
    return unpack_doc(joined_df, remove_spans_udf("doc.text", "spans")).withColumn(
        "kept_text", coalesce("kept_text", "text")
    )


def _find_maximal_repeats(docs: DataFrame, window: int, group_size: int) -> DataFrame:
    """Find maximal repeats, keying each document by its sort position (``place``) and text hash (``variant``)."""
    if window < 2:
        raise ValueError("A window needs at least two words")
    n_words = regexp_count(sanitize_text(), lit(r"\S+")).cast("bigint")
    keyed_df = docs.select(
        text_key().alias("text_key"), doc_order().alias("place"), n_words.alias("end")
    )
    keyed_df = stage(keyed_df).filter(col("end") >= window)
    first_seen_df = stage(
        keyed_df.groupBy("text_key").agg(F.min("place").alias("first_place"))
    )
    duplicates_df = keyed_df.join(first_seen_df, "text_key").filter(
        col("place") > col("first_place")
    )
    duplicates_df = duplicates_df.withColumns(
        {"variant": xxhash64("text_key"), "start": lit(0), "first_start": lit(0)}
    )

    # Expect about two anchors per half-window of words.
    expected_anchors = 4 * (keyed_df.select(F.sum("end")).first()[0] or 0) // window
    segments_df = _find_candidate_segments(
        docs, first_seen_df, window, expected_anchors
    )
    repeats_df = stage(
        _merge_consecutive_windows(
            _find_repeated_windows(segments_df, window, group_size), window
        )
    )
    release(segments_df)
    # Drop the join key before deduplicating: relying on its partitioning would prevent splitting skewed partitions.
    return repeats_df.unionByName(duplicates_df.drop("text_key").distinct())


def _find_candidate_segments(
    docs: DataFrame, first_seen_df: DataFrame, window: int, expected_anchors: int
) -> DataFrame:
    """Find runs of windows with shared anchors, returning each run's ``start`` and the symbol at every position."""

    def extract_anchor_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        anchors = _Anchors(words, words.hashes(), window)
        positions = anchors.places()
        text_keys = b"".join(
            hashlib.md5(text, usedforsecurity=False).digest() for text in texts
        )
        return (
            anchors.grams[positions],
            np.frombuffer(text_keys, np.uint64).reshape(-1, 2)[
                offsets_to_row_indices(words.offsets)[positions]
            ],
        )

    def extract_segments(texts: Texts, shared_anchors: pa.Array) -> dict:
        words = Words(texts)
        hashes = words.hashes()
        boundaries = np.diff(
            _Anchors(words, hashes, window).among(shared_anchors.flatten()),
            prepend=False,
            append=False,
        )
        starts, ends = np.flatnonzero(boundaries).reshape(-1, 2).T
        width, offsets = _symbol_layout(window)
        lengths = ends - starts + offsets[-1]
        symbols = to_list_array(
            lengths_to_offsets(lengths),
            hash_ngrams(hashes, width)[concat_ranges(starts, lengths)].view(np.int64),
        )
        segment_offsets = np.searchsorted(starts, words.offsets)
        relative_starts = (
            starts - words.offsets[offsets_to_row_indices(segment_offsets)]
        )
        segments = pa.StructArray.from_arrays(
            [relative_starts, symbols], ["start", "symbols"]
        )
        return {"stretches": to_list_array(segment_offsets, segments)}

    anchors_df = find_shared_keys(docs, extract_anchor_keys, expected_anchors)
    anchors_df = stage(
        anchors_df.groupBy(col("owner").alias("text_key")).agg(
            collect_list("key").alias("anchors")
        )
    )
    candidates_df = (
        distinct_texts(docs)
        .join(anchors_df, "text_key")
        .join(first_seen_df, "text_key")
    )
    extracted_df = candidates_df.select(
        col("first_place").alias("place"),
        xxhash64("text_key").alias("variant"),
        make_text_udf(lambda: extract_segments, _SEGMENTS_SCHEMA)(
            "text", "anchors"
        ).alias("found"),
    )
    segments_df = stage(
        extracted_df.select("place", "variant", inline("found.stretches"))
    )
    release(anchors_df)
    return segments_df


def _find_repeated_windows(
    segments_df: DataFrame, window: int, group_size: int
) -> DataFrame:
    _, offsets = _symbol_layout(window)
    n_windows = array_size("symbols") - offsets[-1]
    path_cols = {
        f"symbol_{depth}": get("symbols", col("step") + offset)
        for depth, offset in enumerate(offsets)
    }
    suffixes_df = segments_df.withColumn(
        "step", explode(sequence(lit(0), n_windows - 1))
    )
    suffixes_df = suffixes_df.withColumns(
        path_cols | {"start": col("start") + col("step")}
    ).drop("symbols", "step")
    n_suffixes = segments_df.select(F.sum(n_windows)).first()[0] or 0
    return find_repeated_suffixes(
        suffixes_df,
        list(path_cols),
        ["place", "variant", "start"],
        n_suffixes,
        group_size,
    )


def _merge_consecutive_windows(windows_df: DataFrame, window: int) -> DataFrame:
    """Merge consecutive windows whose first occurrences are also consecutive (gaps and islands)."""
    run_id = col("start") - row_number().over(
        Window.partitionBy("place", "variant").orderBy(
            "first_place", "first_variant", "shift", "start"
        )
    )
    runs_df = windows_df.withColumn(
        "shift", col("start") - col("first_start")
    ).withColumn("run", run_id)
    merged_df = runs_df.groupBy(
        "place", "variant", "first_place", "first_variant", "shift", "run"
    ).agg(
        F.min("start").alias("start"),
        (F.max("start") + window).alias("end"),
        F.min("first_start").alias("first_start"),
    )
    return merged_df.drop("first_variant", "shift", "run")


def _symbol_layout(window: int) -> tuple[int, list[int]]:
    """Return the symbol width in words and the symbol offsets within a window. The last two symbols may overlap."""
    width = -(-window // _TREE_DEPTH)
    return width, [min(offset, window - width) for offset in range(0, window, width)]


class _Anchors:
    """Computes the anchor (minimizer) of every window in a block of texts."""

    def __init__(self, words: Words, hashes: np.ndarray, window: int):
        self.grams = hash_ngrams(hashes, window // 2)
        self._shifts = range(1, window - window // 2 + 1)
        self._is_window = words.remaining() >= window
        self._smallest = self.grams.copy()
        for shift in self._shifts:
            np.minimum(
                self._smallest[:-shift], self.grams[shift:], out=self._smallest[:-shift]
            )

    def places(self) -> np.ndarray:
        """Return the positions of all anchors, including every position tied for a window's minimum hash."""
        is_anchor = self._is_window & (self._smallest == self.grams)
        for shift in self._shifts:
            is_anchor[shift:] |= self._is_window[:-shift] & (
                self._smallest[:-shift] == self.grams[shift:]
            )
        return np.flatnonzero(is_anchor)

    def among(self, shared_anchors: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a window whose anchor is in ``shared_anchors``."""
        return self._is_window & pc.is_in(
            self._smallest.view(np.int64), shared_anchors
        ).to_numpy(zero_copy_only=False)


def _remove_spans(texts: Texts, spans: pa.Array) -> dict:
    words = Words(texts)
    counts = spans.value_lengths().fill_null(0).to_numpy()
    offsets, (starts, ends) = lengths_to_offsets(counts), (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    n_removed = np.zeros(len(texts), np.int64)
    kept_texts = [None] * len(texts)
    for row in np.flatnonzero(counts):
        row_slice = slice(offsets[row], offsets[row + 1])
        merged_spans = merge_spans(starts[row_slice], ends[row_slice])
        n_removed[row], kept_texts[row] = sum(
            end - start for start, end in merged_spans
        ), words.cut(texts, row, merged_spans)
    return {"n_words": words.counts, "n_removed": n_removed, "kept_text": kept_texts}
