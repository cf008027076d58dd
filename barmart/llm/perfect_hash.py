"""Minimal perfect hash function using about three bits per key (BBHash; Limasset et al., 2017).

Keys are hashed into a bit vector with two bits per key. Collision-free keys set their bit, and colliding keys are
rehashed into a smaller level. A key's slot is the rank of its bit. A lookup visits fewer than two levels on average.
"""

import numpy as np

from barmart.llm.arrays import RankedBits, lengths_to_offsets, splitmix64


class PerfectHash:
    """Maps n distinct 128-bit keys, given as rows of two unsigned integers, onto the slots 0 to n - 1."""

    def __init__(self, level_sizes: np.ndarray, bits: RankedBits):
        self._level_sizes, self._bits = level_sizes, bits

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``. Raises ValueError if they contain duplicates."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = []
        while len(keys):
            positions = _hash_to_slots(keys, len(levels), 2 * len(keys))
            levels.append(np.bincount(positions, minlength=2 * len(keys)) == 1)
            keys = keys[~levels[-1][positions]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(sizes, RankedBits.of(np.concatenate([np.zeros(0, bool), *levels])))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, "<i8")
        level_sizes, bits = np.split(words[1:], words[:1])
        return cls(level_sizes, RankedBits(bits.view("<u8")))

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit vector as little-endian 64-bit words."""
        return (
            np.array([len(self._level_sizes), *self._level_sizes], "<i8").tobytes()
            + self._bits.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self._level_sizes), self._level_sizes.tolist())
        ):
            positions = start + _hash_to_slots(keys[pending], level, size)
            found = self._bits.at(positions)
            slots[pending[found]] = self._bits.rank(positions[found])
            if not len(pending := pending[~found]):
                break
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(
        np.int64
    )
