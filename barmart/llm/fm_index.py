"""An FM-index over a sequence of word ids, with vectorized batch search."""

import numpy as np

from barmart.llm.arrays import RankedBits, duplicate_run_mask, run_starts


class FmIndex:
    """A phrase search index over ``symbols``, which must be positive.

    Stores only the Burrows-Wheeler transform, in a wavelet tree, and every ``sample_rate``-th suffix position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffixes - 1].astype(np.uint32))
        self._sampled = RankedBits.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the phrases in ``symbols`` defined by their exclusive ``ends`` and ``lengths``.

        Returns each phrase's first suffix array row and its occurrence count. Symbol zero represents an
        out-of-vocabulary word.
        """
        bounds = np.tile([0, self._rows], (len(ends), 1))
        active = np.arange(len(ends))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[active, 0] < bounds[active, 1])
            ]
            symbol = symbols[ends[active] - n_matched - 1, None]
            bounds[active] = np.where(
                symbol > 0, self._transform.sorted_rank(bounds[active], symbol), 0
            )
        return bounds[:, 0], bounds[:, 1] - bounds[:, 0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


class WaveletTree:
    """A wavelet tree in level-wise layout: one bit vector per symbol bit, least significant first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = np.flatnonzero(~is_set)
            right = np.flatnonzero(is_set)
            self._levels.append((RankedBits.of(is_set), len(left)))
            symbols = np.concatenate([symbols[left], symbols[right]])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the symbol's occurrences before each position.

        If ``symbols`` is omitted, the symbol stored at each position is used.
        """
        for level, (bits, n_zeros) in enumerate(self._levels):
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, n_zeros + n_ones, positions - n_ones)
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique zero sentinel.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in one integer, and each later pass doubles
    the prefix length for the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    keys = text.astype(np.int64)
    for shift in range(1, prefix_len):
        keys <<= symbol_bits
        keys[:-shift] |= text[shift:]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_indices = np.argsort(keys)
        order[rows] = suffixes = suffixes[sort_indices]
        is_run_start = run_starts(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = duplicate_run_mask(is_run_start)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return order
