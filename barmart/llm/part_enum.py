"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sets that meet the similarity threshold always share one.

Similar sets have similar sizes, so each pair is assigned to the size band of its larger set, which bounds its Hamming
distance. For each band, elements are hash-partitioned into groups, and each group into parts. The number of groups
guarantees that at least one has at most ``left_out`` differences. A signature hashes a set's elements in all but
``left_out`` parts of one group. Every combination of parts is enumerated, so one of them excludes all the differences.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

from barmart.llm.arrays import lengths_to_offsets, concat_ranges, offsets_to_row_indices

# Maximum set size per band; the bounds grow by a factor of about 1.5.
_BAND_UPPER_BOUNDS = np.unique([3**step // 2**step for step in range(60)])
_SLOT_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, with one entry per set and size band in which it could have a match.

    ``offsets`` delimit each entry's ``keys``, which are ordered by group. ``sets`` holds each entry's set index, and
    ``distances`` its maximum Hamming distance to a matching set. ``empty`` flags signatures that cover no elements.
    """

    keys: np.ndarray
    empty: np.ndarray
    offsets: np.ndarray
    sets: np.ndarray
    distances: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the set index of each signature."""
        return self.sets.repeat(np.diff(self.offsets))


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent`` / 100.

    Allocating ``spare_percent`` extra groups makes similar sets share several signatures, so a set's most frequent
    signatures can be pruned. ``parts``, ``left_out`` and ``spare_percent`` affect performance only, not the result.
    """

    percent: int = 80
    parts: int = 3
    left_out: int = 1
    spare_percent: int = 25

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 <= self.left_out < self.parts
            and self.spare_percent >= 0
        ):
            raise ValueError(f"{self} cannot guarantee a shared signature")

    def signatures(self, offsets: np.ndarray, elements: np.ndarray) -> Signatures:
        """Compute signatures for ragged sets of uniformly distributed 64-bit ``elements``.

        A set that can only match an identical set gets no entry.
        """
        set_indices, bands, distances = self._entries(np.diff(offsets))
        max_differences = (
            self._max_distance(2 * _BAND_UPPER_BOUNDS[bands])
            * (100 + self.spare_percent)
            // 100
        )
        n_groups = max_differences // (self.left_out + 1) + 1

        sizes = np.diff(offsets)[set_indices]
        n_parts = n_groups * self.parts
        members = elements[concat_ranges(offsets[set_indices], sizes)]
        part_indices = (
            (members >> 32) * n_parts.astype(np.uint64).repeat(sizes) >> 32
        ).view(np.int64)
        part_hashes = np.zeros(n_parts.sum(), np.uint64)
        np.add.at(
            part_hashes,
            part_indices + lengths_to_offsets(n_parts)[:-1].repeat(sizes),
            members,
        )

        part_subsets = combinations(
            part_hashes.reshape(-1, self.parts).T, self.parts - self.left_out
        )
        hashes = np.column_stack([sum(subset) for subset in part_subsets]).ravel()
        counts = n_groups * comb(self.parts, self.left_out)
        slots = concat_ranges(bands << 40, counts).view(np.uint64)
        return Signatures(
            hashes + slots * _SLOT_MULTIPLIER,
            hashes == 0,
            lengths_to_offsets(counts),
            set_indices,
            distances,
        )

    def probes(self, signatures: Signatures, frequencies: np.ndarray) -> np.ndarray:
        """Return a mask of the signatures to probe for candidate pairs, given how many sets have each signature.

        This is prefix filtering: each set's signatures are sorted by ascending frequency, with empty ones last.
        Sharing no signature in a prefix implies a lower bound on the distance, and the list is truncated once that
        bound exceeds the maximum. The first signature two similar sets share is therefore retained in both lists.
        """
        frequencies = np.where(signatures.empty, np.iinfo(np.int64).max, frequencies)
        by_group = frequencies.reshape(-1, comb(self.parts, self.left_out))
        rank_in_group = np.argsort(
            np.argsort(by_group, axis=1, kind="stable"), axis=1
        ).ravel()
        entries = offsets_to_row_indices(signatures.offsets)
        order = np.lexsort((frequencies, entries))
        cum_bounds = lengths_to_offsets(
            np.diff(self._proven_differences())[rank_in_group[order]]
        )
        in_prefix = np.empty(len(order), bool)
        in_prefix[order] = (
            cum_bounds[:-1] - cum_bounds[signatures.offsets[entries]]
            <= signatures.distances[entries]
        )
        return in_prefix & (frequencies > 1)

    def sparse_sets(self, signatures: Signatures) -> np.ndarray:
        """Return the sets that must probe an empty signature because a match may share none of their non-empty ones."""
        n_subsets = comb(self.parts, self.left_out)
        n_non_empty = n_subsets - sum(signatures.empty.reshape(-1, n_subsets).T)
        lower_bounds = np.diff(
            lengths_to_offsets(self._proven_differences()[n_non_empty])[
                signatures.offsets // n_subsets
            ]
        )
        return np.unique(signatures.sets[lower_bounds <= signatures.distances])

    def _entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        max_match_sizes = 100 * sizes // self.percent
        first_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
        last_band = np.searchsorted(_BAND_UPPER_BOUNDS, max_match_sizes)
        n_bands = last_band - first_band + 1
        set_indices = offsets_to_row_indices(lengths_to_offsets(n_bands))
        bands = concat_ranges(first_band, n_bands)
        distances = self._max_distance(
            sizes[set_indices]
            + np.minimum(max_match_sizes[set_indices], _BAND_UPPER_BOUNDS[bands])
        )
        return (
            set_indices[distances > 0],
            bands[distances > 0],
            distances[distances > 0],
        )

    def _max_distance(self, combined_sizes: np.ndarray) -> np.ndarray:
        return combined_sizes * (100 - self.percent) // (100 + self.percent)

    def _proven_differences(self) -> np.ndarray:
        """Return, at index k, the minimum number of differing parts needed for k signature mismatches in a group."""
        n_subsets = comb(self.parts, self.left_out)
        n_matching = [
            comb(self.parts - n_diffs, self.left_out - n_diffs)
            for n_diffs in range(self.left_out + 1)
        ]
        return np.searchsorted(
            n_subsets - np.array([*n_matching, 0]), np.arange(n_subsets + 1)
        )
