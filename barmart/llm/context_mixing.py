"""Bitwise context-mixing model that combines several hashed contexts with an online logistic mixer.

Each token is serialized as its bytes followed by a space. Bytes are encoded as one to three nibbles, with shorter codes
for frequent bytes, which nearly halves the number of bits to predict. Each predictor hashes a context of preceding
nibbles to a slot of 16 counts (cells), which give the log odds of each of the next nibble's four bits. An additional
match model uses only the current text, and predicts the nibble that followed the previous occurrence of the context.
Unless stated otherwise, odds refer to the observed bit.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barmart.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    row_sums,
    run_starts,
    splitmix64,
)
from barmart.llm.unigrams import Tokens

# Context lengths in nibbles. Two more tables use the current word prefix, with and without the previous word.
ORDERS = (2, 4, 6)
TABLES = len(ORDERS) + 2
# The nibble code bounds the number of contexts in the first tables. In the others it grows with the corpus.
SHORT_TABLES = 2
PAIR_TABLE, WORD_TABLE = range(len(ORDERS), TABLES)
SLOT_SIZE = 16

_PREDICTORS = TABLES + 1
_SHORT_CODES, _MEDIUM_CODES, _ESCAPE = 13, 32, 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Masks that keep the most recent 0 to 8 nibbles of a history.
_RECENT_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(9)], np.uint64
)
# This bit is never set in a tagged nibble, so it can serve as an end-of-token marker.
_END_MARK, _END_MARKS = 0x80, 0x8080808080808080
_PRIOR_COUNT = 0.4
# Quantization step for storing log odds as int8.
_ODDS_STEP = np.float32(1 / 12)
_MATCH_ODDS = 3.0

# Nibbles per mixer update, and texts per vectorized batch.
_STEP_NIBBLES, _LANES = 256, 32
# The gate selects a weight set by whether the word table and the match model each exceed this confidence threshold.
_CONFIDENT_ODDS, _GATES = 1.5, 4
# Updates are damped by the accumulated curvature, which decays so that the weights keep adapting on long texts.
_LEAST_CURVATURE = 30 * np.eye(_PREDICTORS)
_CURVATURE_KEPT = 0.6
# Calibration table settings: log-odds limit, bins per unit of log odds, and initial pseudocount per bin.
_MAX_ODDS = 10
_LEVELS_PER_UNIT = 4
_REFINEMENT_PRIOR = 60.0


def build_nibble_code(token_counts: pa.Table) -> pa.Array:
    """Build each byte's code from the ``count`` of frequent ``token``s. Each nibble is tagged with its position."""
    offsets, token_bytes = from_binary_array(
        Tokens.apart(token_counts["token"]).spelled
    )
    byte_counts = np.bincount(
        token_bytes,
        token_counts["count"].to_numpy().repeat(np.diff(offsets)),
        minlength=256,
    )
    codes = []
    for byte, rank in enumerate(
        np.argsort(np.argsort(-byte_counts, kind="stable")).tolist()
    ):
        if rank < _SHORT_CODES:
            nibbles = [rank]
        elif rank < _SHORT_CODES + _MEDIUM_CODES:
            page, position = divmod(rank - _SHORT_CODES, 16)
            nibbles = [_SHORT_CODES + page, position]
        else:
            nibbles = [_ESCAPE, *divmod(byte, 16)]
        codes.append(
            bytes(position << 4 | nibble for position, nibble in enumerate(nibbles, 1))
        )
    return pa.array(codes)


class NibbleStream:
    """A nibble-encoded block of texts. ``offsets`` delimit the texts; ``n_bytes`` holds their serialized sizes."""

    def __init__(self, tokens: Tokens, nibble_code: pa.Array):
        byte_offsets, token_bytes = from_binary_array(tokens.spelled)
        _, code_offsets, nibbles = (
            nibble_code.cast(pa.binary()).take(token_bytes).buffers()
        )
        self._token_offsets = (
            np.frombuffer(code_offsets, np.int32).take(byte_offsets).astype(np.int64)
        )
        self._nibbles = np.frombuffer(nibbles, np.uint8, self._token_offsets[-1])
        self._first_tokens = tokens.offsets[:-1]
        self.offsets = self._token_offsets[tokens.offsets]
        self.n_bytes = np.diff(byte_offsets[tokens.offsets])

    def cells(
        self, slot_bits: int, tables: Collection[int] = range(TABLES)
    ) -> Iterator[np.ndarray]:
        """Yield every nibble's cell index (context slot, then nibble) for each of ``tables``, in ascending order."""
        values = self._nibbles & 15
        for table, order in enumerate(ORDERS):
            if table in tables:
                yield _hash_contexts(self._history >> 64 - 8 * order, values, slot_bits)
        if PAIR_TABLE not in tables and WORD_TABLE not in tables:
            return
        word_prefixes = self._word_so_far()
        if PAIR_TABLE in tables:
            prev_hashes = splitmix64(word_prefixes[self._token_offsets[:-1] - 1])
            prev_hashes[self._first_tokens] = 0
            yield _hash_contexts(
                prev_hashes.repeat(np.diff(self._token_offsets)) + word_prefixes,
                values,
                slot_bits,
            )
        if WORD_TABLE in tables:
            yield _hash_contexts(word_prefixes, values, slot_bits)

    def token_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-nibble ``values`` by token."""
        return row_sums(values, self._token_offsets, np.float64)

    def match_odds(self) -> np.ndarray:
        """Return each nibble's packed odds, predicted from the previous occurrence of its history in the same text."""
        entries = splitmix64(self._history)
        positions, history_hashes = entries.view("<u4").reshape(-1, 2).T
        positions[:] = np.arange(len(entries), dtype=np.uint32)
        for start, end in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            entries[start:end].sort()
        values = self._nibbles.take(positions) & 15
        is_unseen = run_starts(history_hashes)
        is_unseen[self.offsets[:-1]] = True
        mismatches = np.empty_like(values)
        mismatches[positions] = (
            values ^ np.roll(values, 1) | is_unseen.view(np.uint8) << 4
        )

        # The match model predicts up to and including its first wrong bit, and predicts nothing for an unseen history.
        prefix_mismatches = np.arange(32)[:, None] >> np.arange(3, -1, -1)
        signs = np.select([prefix_mismatches == 0, prefix_mismatches == 1], [1, -1])
        return (
            np.rint(signs * _MATCH_ODDS / _ODDS_STEP)
            .astype(np.int8)
            .view(np.uint32)
            .take(mismatches)
        )

    def _word_so_far(self) -> np.ndarray:
        """Pack up to eight preceding nibbles of the same token into one integer per position, most recent lowest."""
        marked = self._nibbles.copy()
        marked[self._token_offsets[1:] - 1] = _END_MARK
        nibbles = _preceding_eight_bytes(marked, ">u8")
        markers = nibbles & _END_MARKS
        nibbles ^= markers
        # Subtracting one sets the bits below the most recent marker, or all bits if there is no marker.
        markers -= 1
        nibbles &= markers
        return nibbles

    @cached_property
    def _history(self) -> np.ndarray:
        """The eight preceding nibbles of the same text, packed into one integer per position, most recent highest."""
        history = _preceding_eight_bytes(self._nibbles, "<u8")
        for position in range(8):
            history[
                self.offsets[:-1][np.diff(self.offsets) > position] + position
            ] &= _RECENT_BYTE_MASKS[position]
        return history


def bit_odds(counts: np.ndarray) -> np.ndarray:
    """Compute each slot's log odds of a 1 bit at the 15 nodes of the nibble's binary tree, in level order."""
    levels = []
    child_counts = counts.reshape(-1, SLOT_SIZE).astype(np.float32)
    while child_counts.shape[1] > 1:
        zeros = child_counts[:, ::2]
        ones = child_counts[:, 1::2]
        levels.insert(0, _log_odds(ones, zeros))
        child_counts = zeros + ones
    return np.hstack(levels)


def odds_by_cell(odds: np.ndarray, n_tables: int = TABLES) -> np.ndarray:
    """Rearrange ``bit_odds`` so that a single cell lookup returns the odds for all four bits of its nibble."""
    nibble = np.arange(SLOT_SIZE)[:, None]
    level = np.arange(4)
    path_odds = odds.take(((1 << level) - 1 + (nibble >> 4 - level)).ravel(), axis=1)
    path_odds *= (2 * (nibble >> 3 - level & 1) - 1).astype(np.int8).ravel()
    return path_odds.view(np.uint32).reshape(n_tables, -1)


def sparse_odds(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the ``odds_by_cell`` values of sorted, distinct ``cells``, assuming all other counts are zero."""
    odds = np.empty((len(cells), 4), np.int8)
    branch_counts = counts
    cumulative_counts = lengths_to_offsets(counts)
    for level in reversed(range(4)):
        node_offsets = np.append(
            np.flatnonzero(run_starts(cells >> 4 - level)), len(cells)
        )
        node_counts = np.diff(cumulative_counts.take(node_offsets)).repeat(
            np.diff(node_offsets)
        )
        odds[:, level] = _log_odds(
            branch_counts.astype(np.float32),
            (node_counts - branch_counts).astype(np.float32),
        )
        branch_counts = node_counts
    return odds.view(np.uint32).ravel()


def code_lengths(
    stream: NibbleStream, cell_odds: np.ndarray, sharded_odds: Iterable[np.ndarray] = ()
) -> np.ndarray:
    """Compute each token's code length in bits. Every text has its own mixer, so texts do not affect each other.

    ``sharded_odds`` supplies the per-nibble odds for each table missing from ``cell_odds``.
    """
    n_nibbles = stream.offsets[-1]
    slot_bits = (cell_odds.shape[1] // SLOT_SIZE).bit_length() - 1
    odds = np.zeros((_PREDICTORS, n_nibbles + _STEP_NIBBLES), np.uint32)
    for predictor, (table, cells) in enumerate(zip(cell_odds, stream.cells(slot_bits))):
        table.take(cells, out=odds[predictor, :n_nibbles], mode="clip")
    for predictor, table_odds in zip(
        range(len(cell_odds), TABLES), sharded_odds, strict=True
    ):
        odds[predictor, :n_nibbles] = table_odds
    odds[TABLES, :n_nibbles] = stream.match_odds()
    windows = sliding_window_view(odds, _STEP_NIBBLES, axis=1).transpose(1, 0, 2)

    lengths = np.diff(stream.offsets)
    longest_first = np.argsort(-lengths)
    bits = np.empty(n_nibbles, np.float32)
    for text_indices in np.split(longest_first, range(_LANES, len(lengths), _LANES)):
        mixers = _Mixers(len(text_indices))
        starts = stream.offsets[text_indices]
        n_steps = -(-lengths[text_indices] // _STEP_NIBBLES)
        step_offsets = lengths_to_offsets(n_steps)
        costs = np.empty((step_offsets[-1], _STEP_NIBBLES), np.float32)
        for step, n_active in enumerate(
            np.searchsorted(-n_steps, -np.arange(n_steps[0])).tolist()
        ):
            # The last step reads past the end of its text. The extra costs are dropped, and its update is never used.
            step_odds = np.ascontiguousarray(
                windows[starts[:n_active] + step * _STEP_NIBBLES]
            )
            costs[step_offsets[:n_active] + step] = mixers.read(step_odds.view(np.int8))
        for start, length, first_step in zip(
            starts.tolist(), lengths[text_indices].tolist(), step_offsets.tolist()
        ):
            bits[start : start + length] = costs[first_step:].ravel()[:length]
    return stream.token_sums(bits)


class _Mixers:
    """A batch of per-text mixers, each with one weight set per gate and a table that calibrates its prediction."""

    def __init__(self, n_texts: int):
        bin_logits = (
            np.arange(-_MAX_ODDS * _LEVELS_PER_UNIT, _MAX_ODDS * _LEVELS_PER_UNIT + 1)
            / _LEVELS_PER_UNIT
        )
        self._weights = np.full(
            (n_texts, _GATES, _PREDICTORS), 1 / _PREDICTORS, np.float32
        )
        self._inputs = np.empty(
            (n_texts, _PREDICTORS + _GATES, 4 * _STEP_NIBBLES), np.float32
        )
        self._curvature = np.zeros((n_texts, _PREDICTORS, _PREDICTORS))
        self._seen = np.tile(
            _REFINEMENT_PRIOR / (1 + np.exp(-bin_logits)), (n_texts, 1)
        )
        self._even_level = (
            np.arange(n_texts) * len(bin_logits) + len(bin_logits) // 2
        ).astype(np.float32)[:, None]

    def read(self, packed: np.ndarray) -> np.ndarray:
        """Return the code lengths of the next nibbles and update the mixers.

        The ``packed`` odds have shape (texts, predictors, bits) and cover the first ``len(packed)`` texts.
        """
        weights, curvature, bin_counts = (
            state[: len(packed)]
            for state in (self._weights, self._curvature, self._seen)
        )
        inputs = self._inputs[: len(packed)]
        odds = np.multiply(packed, _ODDS_STEP, out=inputs[:, :_PREDICTORS])
        gate = inputs[:, _PREDICTORS:]
        is_confident = (
            np.abs(packed[:, -2:]) > round(_CONFIDENT_ODDS / _ODDS_STEP)
        ).view(np.uint8)
        gate_mask = (
            is_confident[:, :1] + 2 * is_confident[:, 1:]
            == np.arange(_GATES, dtype=np.uint8)[:, None]
        )
        gate[:] = gate_mask.view(np.uint8)
        logits = np.einsum("tgb,tgb->tb", weights @ odds, gate).clip(
            -_MAX_ODDS, _MAX_ODDS
        )
        error = 1 / (1 + np.exp(logits))

        # The bin with the opposite sign counts the wrong predictions made with the same confidence.
        bins = (
            np.rint(logits * _LEVELS_PER_UNIT) + self._even_level[: len(odds)]
        ).astype(np.intp)
        calibrated = (
            (bin_counts / (bin_counts + bin_counts[:, ::-1]))
            .astype(np.float32)
            .take(bins, mode="clip")
        )
        probs = (1 - error + calibrated) / 2
        bits = -np.log2(
            probs[:, 0::4] * probs[:, 1::4] * probs[:, 2::4] * probs[:, 3::4]
        )

        # Take an online Newton step, which handles highly correlated predictors far better than a plain gradient step.
        moments = (odds * error[:, None]) @ inputs.transpose(0, 2, 1)
        curvature[:] = _CURVATURE_KEPT * curvature + moments[:, :, :_PREDICTORS]
        weights += np.linalg.solve(
            curvature + _LEAST_CURVATURE, moments[:, :, _PREDICTORS:]
        ).transpose(0, 2, 1)
        bin_counts += np.bincount(bins.ravel(), minlength=bin_counts.size).reshape(
            bin_counts.shape
        )
        return bits


def _log_odds(counts: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    odds = np.log((counts + _PRIOR_COUNT) / (other_counts + _PRIOR_COUNT))
    return np.rint(odds / _ODDS_STEP).clip(-127, 127).astype(np.int8)


def _preceding_eight_bytes(values: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes before each element of ``values`` as one integer of the given ``dtype``."""
    padded = np.concatenate([np.zeros(8, np.uint8), values])
    return np.ndarray(len(values), dtype, padded, strides=(1,)).astype(np.uint64)


def _hash_contexts(
    contexts: np.ndarray, nibbles: np.ndarray, slot_bits: int
) -> np.ndarray:
    """Hash ``contexts`` to cell indices in place."""
    contexts *= _HASH_MULTIPLIER
    contexts >>= 64 - slot_bits
    contexts <<= 4
    contexts |= nibbles
    return contexts.view(np.int64)
