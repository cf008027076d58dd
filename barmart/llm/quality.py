"""Text quality filters. Prose has a predictable compression ratio, so outliers on either side are low quality."""

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from barmart.llm.arrays import (
    duplicate_run_mask,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_starts,
)
from barmart.llm.documents import make_text_udf, with_struct_fields
from barmart.llm.words import WHITESPACE, Texts, Words, dictionary_of

SYMBOLS = b"#*$%&|<>"

# Accepted compression ratios for prose: (length in bytes, minimum ratio, maximum ratio).
PROSE_BANDS = (
    (64, 0.58, 1.25),
    (256, 0.53, 0.92),
    (512, 0.51, 0.80),
    (1_024, 0.48, 0.74),
    (2_048, 0.45, 0.70),
    (4_096, 0.425, 0.67),
    (16_384, 0.38, 0.63),
    (65_536, 0.36, 0.60),
    (1_048_576, 0.28, 0.58),
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Upper bound on the average bytes per character of Latin-script prose, including accents.
_LATIN_BYTES_PER_CHAR = 1.15
_REPEAT_WINDOW = 3
_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, compression_ratio double, n_chunks bigint, n_odd_chunks bigint"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Ratio bounds are interpolated on a log scale between the lengths in ``bands`` and clamped outside that range.
    Per-chunk checks catch low-quality content that surrounding prose or opposite outliers hide in the overall ratio.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_percent: int = 30
    zstd_level: int = 3


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and, for rejected texts, the first failure ``reason``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once in the text).
    ``base_failed`` flags texts with too few words or too many repeated words. Other texts are evaluated on their
    zstandard ``compression_ratio`` and on ``n_odd_chunks``, the number of their ``n_chunks`` outside the ratio bounds.

    Null and empty texts have zero words and a null ratio, and are rejected. A value exactly at a threshold passes.
    Long texts are not truncated. Rows are processed independently, so duplicates and null ids have no effect.
    Existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs,
        make_text_udf(lambda: lambda texts: _assess_texts(texts, rules), _SCHEMA)(
            "text"
        ),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with only the input columns."""
    assessed_df = assess_quality(docs.select("text", struct("*").alias("row")), rules)
    return assessed_df.filter("kept").select("row.*")


def _assess_texts(texts: Texts, rules: QualityRules) -> dict:
    stats = _compute_text_stats(texts)
    ratio, is_repetitive, is_incompressible = _check_compression_ratio(texts, rules)
    chunk_offsets, chunks = _split_into_chunks(texts, rules.chunk_bytes)
    n_chunks = np.diff(chunk_offsets)
    n_outlier_chunks = row_sums(
        np.logical_or(*_check_compression_ratio(chunks, rules)[1:]), chunk_offsets
    )
    failures = {
        "too_short": stats["n_words"] < rules.min_words,
        "repeated_words": 100 * stats["n_repeat_words"]
        > rules.max_repeat_percent * stats["n_words"],
        "repetitive": is_repetitive,
        "incompressible": is_incompressible,
        "odd_chunks": 100 * n_outlier_chunks > rules.max_odd_chunk_percent * n_chunks,
    }
    return stats | {
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": ~np.any(list(failures.values()), axis=0),
        "reason": np.select(list(failures.values()), list(failures), None),
        "compression_ratio": np.ma.masked_where(np.diff(texts.offsets) == 0, ratio),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outlier_chunks,
    }


def _check_compression_ratio(
    texts: Texts, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the compression ratios and masks of the texts below the lower bound and above the upper bound.

    The lower bound uses the Latin-script equivalent size, since multi-byte scripts would otherwise look repetitive.
    """
    compressor = zstandard.ZstdCompressor(
        level=rules.zstd_level, write_content_size=False
    )
    compressed_sizes = np.fromiter(
        (len(compressor.compress(text)) for text in texts), np.int64, len(texts)
    )
    sizes = np.maximum(np.diff(texts.offsets), 1)
    lengths, *bounds = np.transpose(rules.bands)
    min_ratio, max_ratio = (
        np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds
    )
    latin_sizes = np.minimum(
        sizes,
        _LATIN_BYTES_PER_CHAR * _count_bytes_excluding(texts, _CONTINUATION_BYTES),
    )
    return (
        compressed_sizes / sizes,
        compressed_sizes < min_ratio * latin_sizes,
        compressed_sizes > max_ratio * sizes,
    )


def _split_into_chunks(texts: Texts, size: int) -> tuple[np.ndarray, Texts]:
    """Split texts into chunks of exactly ``size`` bytes, returning the per-text offsets and the chunks.

    A text's last chunk may overlap the previous one to reach full size. Texts shorter than ``size`` have no chunks.
    """
    lengths = np.diff(texts.offsets)
    counts = np.where(lengths >= size, -(-lengths // size), 0)
    relative_starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * size,
        np.repeat(lengths - size, counts),
    )
    starts = (np.repeat(texts.offsets[:-1], counts) + relative_starts).tolist()
    data = b"".join([texts.data[start : start + size] for start in starts])
    return lengths_to_offsets(counts), Texts(data, np.arange(len(starts) + 1) * size)


def _compute_text_stats(texts: Texts) -> dict:
    words = Words(texts)
    return {
        "n_words": words.counts,
        "word_chars": _count_bytes_excluding(texts, WHITESPACE + _CONTINUATION_BYTES),
        "n_symbols": np.diff(texts.offsets) - _count_bytes_excluding(texts, SYMBOLS),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_bytes_excluding(texts: Texts, excluded: bytes) -> np.ndarray:
    return np.fromiter(
        (len(text.translate(None, excluded)) for text in texts), np.int64, len(texts)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    Prefixes are extended one word at a time, keeping only those that still have a duplicate in the same text.
    """
    word_ids, vocabulary = words.encoded()
    starts = np.flatnonzero(words.remaining() >= _REPEAT_WINDOW)
    prefix_ids = (
        offsets_to_row_indices(words.offsets)[starts] * len(vocabulary)
        + word_ids[starts]
    )
    for shift in range(1, _REPEAT_WINDOW):
        keys = prefix_ids * len(vocabulary) + word_ids[starts + shift]
        order = np.argsort(keys)
        duplicate_indices = order[duplicate_run_mask(run_starts(keys[order]))]
        starts = starts[duplicate_indices]
        prefix_ids = dictionary_of(keys[duplicate_indices])[0]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(is_covered, words.offsets)
