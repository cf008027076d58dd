"""Vectorized word splitting for blocks of texts. Separators are ASCII, so UTF-8 never has to be decoded."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from barmart.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Texts:
    """A block of texts, stored as concatenated UTF-8 bytes with offsets."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a block from an Arrow column, which must not contain nulls."""
        offsets, data = from_binary_array(column)
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[bytes]:
        return (self[row] for row in range(len(self)))

    def column(self) -> pa.Array:
        """Return the texts as an Arrow column."""
        return to_binary_array(self.offsets, np.frombuffer(self.data, np.uint8)).view(
            pa.string()
        )

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def mask(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )


class Words:
    """The words in a block of texts, defined as maximal runs of bytes not in ``separators``.

    ``starts`` and ``ends`` are each word's byte offsets in the block; ``offsets`` and ``counts`` index words by text.
    """

    def __init__(self, texts: Texts, separators: bytes = WHITESPACE):
        self._data = texts.data
        self._separators = separators
        in_word = np.zeros(len(texts.data) + 2, bool)
        np.logical_not(texts.mask(separators), out=in_word[1:-1])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the distinct words."""
        word_bytes = np.frombuffer(
            self._data.translate(None, self._separators), np.uint8
        )
        return dictionary_of(
            to_binary_array(lengths_to_offsets(self.ends - self.starts), word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across blocks."""
        indices, vocabulary = self.encoded()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(vocabulary))[indices]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def cut(self, texts: Texts, row: int, spans: Iterable[tuple[int, int]]) -> bytes:
        """Return the text at ``row`` with the sorted, disjoint word ``spans`` and their trailing separators removed.

        ``texts`` must match the texts that the words came from, ignoring ASCII case.
        """
        first_word = self.offsets[row]
        n_words = self.counts[row]
        position, text_end = texts.offsets[row : row + 2]
        segments = []
        for start, end in spans:
            segments.append(texts.data[position : self.starts[first_word + start]])
            position = self.starts[first_word + end] if end < n_words else text_end
        return b"".join([*segments, texts.data[position:text_end]])


def dictionary_of(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning each value's zero-based index and the distinct values."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` words starting at each position, zero-padding past the end."""
    ngram_hashes = word_hashes.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes[:-shift] += word_hashes[shift:]
    return ngram_hashes


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return list(
        zip(starts[is_new_span].tolist(), max_ends[np.roll(is_new_span, -1)].tolist())
    )
