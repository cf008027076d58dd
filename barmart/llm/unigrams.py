"""Exact corpus-wide token counts, used as a smoothed unigram baseline and as a backoff for a size-limited model.

As a backoff, each occurrence of a token after the first adds ``per_count`` to the model's probability for that token.
This leave-one-out count prevents a training text from inflating the probability of its own noise tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    inline,
    log10,
    log2,
    octet_length,
    when,
)

from barmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    row_sums,
)
from barmart.llm.documents import BLOCK_BYTES, stage, iter_text_blocks
from barmart.llm.words import WHITESPACE, Texts, dictionary_of

SMOOTHING = 0.1
PARTIAL_SCORE_SCHEMA = """n_tokens bigint, n_known bigint, log_counts double, bits double,
    rare_tokens array<struct<token binary, bits float>>"""

_MAX_FREQUENT_TOKEN_LENGTH = 64
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE)).lower()


@dataclass(frozen=True)
class Tokens:
    """The ASCII-lowercased words of each text, followed by an end token (the empty string).

    ``spelled`` holds each token with a trailing space. Dictionary encoding is lazy, as it is far more expensive.
    """

    offsets: np.ndarray
    spelled: pa.Array

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Tokenize a block of texts."""
        # Append two spaces to each text: the first terminates its last word and the second is its end token.
        data = np.frombuffer(
            b"  ".join([*texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        keep_mask = data != _SPACE
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        keep_mask[texts.offsets[1:] + 2 * np.arange(len(texts)) + 1] = True
        data = data[keep_mask]
        byte_offsets = np.flatnonzero(np.append(True, data == _SPACE))
        return cls(
            np.flatnonzero(np.append(True, np.diff(byte_offsets) == 1)),
            to_binary_array(byte_offsets, data),
        )

    @classmethod
    def apart(cls, tokens: pa.ChunkedArray) -> "Tokens":
        """Treat each token as a separate text, with no end token."""
        return cls(
            np.arange(len(tokens) + 1),
            pc.binary_join_element_wise(tokens.combine_chunks(), b"", b" "),
        )

    @property
    def numbers(self) -> np.ndarray:
        """The index of each token in ``vocabulary``."""
        return self._dictionary[0]

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct tokens."""
        return self._dictionary[1]

    @cached_property
    def _dictionary(self) -> tuple[np.ndarray, pa.Array]:
        indices, dictionary = dictionary_of(self.spelled)
        return indices, pc.binary_slice(dictionary, 0, -1)


@dataclass(frozen=True)
class UnigramCounts:
    """The training ``count`` of every ``token``, as a table that grows with the corpus.

    ``frequent`` is a bounded subset of the rows that tasks can look up without a shuffle. Only rare tokens then
    need a join, so there are no hot keys.
    """

    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int
    n_bytes: int

    def rare_totals(self, partial_scores: DataFrame, per_count: float) -> DataFrame:
        """Return the contribution of ``rare_tokens`` to ``n_known``, ``log_counts`` and ``bits`` for each ``row``."""
        count = col("count")
        bits = col("bits").cast("double")
        known_tokens = self.counts.filter(count > 0).select("token", "count")
        occurrences = partial_scores.select("row", inline("rare_tokens")).join(
            known_tokens, "token"
        )
        bits_with_backoff = -log2(F.pow(2.0, -bits) + (count - 1) * per_count)
        return occurrences.groupBy("row").agg(
            F.count("*").alias("n_known"),
            F.sum(log10(count + SMOOTHING) - math.log10(SMOOTHING)).alias("log_counts"),
            F.sum(when(count > 1, bits_with_backoff - bits)).alias("bits"),
        )

    def log_denominator(self) -> float:
        """Return the log10 of the normalizing constant for the smoothed counts."""
        return math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))


def aggregate_token_counts(texts: DataFrame) -> DataFrame:
    """Count each ``token`` in the ``text`` column, over ``training`` rows (``count``) and all rows (``lookups``)."""
    partial_counts = texts.mapInArrow(
        _count_tokens_per_block, "token binary, count bigint, lookups bigint"
    )
    return partial_counts.groupBy("token").agg(
        *[F.sum(name).alias(name) for name in ("count", "lookups")]
    )


def count_unigrams(texts: DataFrame, max_frequent: int) -> UnigramCounts:
    """Count the tokens in the ``text`` column of the rows where ``training`` is true.

    The other rows only help select the most frequently looked-up tokens, up to ``max_frequent``.
    """
    counts = stage(aggregate_token_counts(texts))
    tier = floor(4 * log2("lookups")).alias("tier")
    tier_stats = counts.groupBy(tier).agg(
        F.count("*").alias("size"),
        F.sum("count").alias("n_tokens"),
        count_if(col("count") > 0).alias("n_distinct"),
        F.sum(col("count") * (octet_length("token") + 1)).alias("n_bytes"),
    )
    tiers = sorted(tier_stats.collect(), reverse=True)
    top_tiers = [
        row.tier
        for row, size in zip(tiers, np.cumsum([row.size for row in tiers]))
        if size <= max_frequent
    ]
    frequent_counts = counts.filter(
        tier.isin(top_tiers) & (octet_length("token") <= _MAX_FREQUENT_TOKEN_LENGTH)
    )
    totals = (
        sum(row[name] for row in tiers)
        for name in ("n_tokens", "n_distinct", "n_bytes")
    )
    return UnigramCounts(
        counts,
        frequent_counts.select("token", "count").toArrow().combine_chunks(),
        *totals
    )


def compute_partial_score(
    tokens: Tokens, bits: np.ndarray, frequent_counts: pa.Table, per_count: float
) -> dict:
    """Compute the ``PARTIAL_SCORE_SCHEMA`` columns, treating tokens not in ``frequent_counts`` as unseen for now.

    ``bits`` is each token's negative log2 probability under the model, before backoff.
    """
    # Hash the block's vocabulary, which is faster than rehashing the larger table for every block.
    vocab_indices = pc.index_in(frequent_counts["token"], tokens.vocabulary)
    counts = np.full(len(tokens.vocabulary), -1)
    counts[vocab_indices.drop_null().to_numpy()] = (
        frequent_counts["count"].filter(vocab_indices.is_valid()).to_numpy()
    )
    is_rare = (counts < 0)[tokens.numbers]
    counts = counts.clip(0)
    backoff_probs = (np.maximum(counts - 1, 0) * per_count)[tokens.numbers]
    bits_with_backoff = -np.log2(
        np.exp2(-bits) + backoff_probs, out=-bits, where=backoff_probs > 0
    )
    rare_tokens = [
        tokens.vocabulary.take(tokens.numbers[is_rare]),
        bits[is_rare].astype(np.float32),
    ]
    rare_tokens = pa.StructArray.from_arrays(rare_tokens, ["token", "bits"])
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": row_sums((counts > 0)[tokens.numbers], tokens.offsets),
        "log_counts": row_sums(
            np.log10(counts + SMOOTHING)[tokens.numbers], tokens.offsets, np.float64
        ),
        "bits": row_sums(bits_with_backoff, tokens.offsets, np.float64),
        "rare_tokens": to_list_array(
            lengths_to_offsets(is_rare)[tokens.offsets], rare_tokens
        ),
    }


def _count_tokens_per_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, training in iter_text_blocks(
            batch["text"], batch["training"], block_bytes=5 * BLOCK_BYTES
        ):
            tokens = Tokens.of(texts)
            is_training_token = training.to_numpy(zero_copy_only=False).repeat(
                np.diff(tokens.offsets)
            )
            training_counts = np.bincount(
                tokens.numbers[is_training_token], minlength=len(tokens.vocabulary)
            )
            yield pa.record_batch(
                {
                    "token": tokens.vocabulary,
                    "count": training_counts,
                    "lookups": np.bincount(tokens.numbers),
                }
            )
