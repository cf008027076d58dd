"""Byte-level BPE with separate pre-tokenization and merge steps, so each distinct pre-token is merged only once.

A pre-token is a run of letters, digits or other symbols with its leading space, a run of whitespace, or an English
contraction. Merges never cross pre-token boundaries, so a text's tokens are those of its pre-tokens concatenated.
"""

import codecs
import json
import os
import re
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barmart.llm.arrays import to_binary_array, from_binary_array
from barmart.llm.words import WHITESPACE, Texts, dictionary_of

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-task cache limit for merged pre-tokens. When exceeded, the newer half is evicted, as it holds the rarer ones.
_MEMO_BYTES = 16 << 20
_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _classify_ascii_byte(byte: bytes) -> int:
    return (
        _LETTER
        if byte.isalpha()
        else _DIGIT if byte.isdigit() else _BLANK if byte in WHITESPACE else _SIGN
    )


ALPHABET = _build_byte_alphabet()
_ASCII_CHAR_CLASSES = bytes(_classify_ascii_byte(bytes([byte])) for byte in range(256))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Raises ValueError if the tokenizer splits or normalizes text differently from this module.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (config["model"]["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or config["model"]["dropout"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


class ByteBpe:
    """Pre-tokenizes batches of text and calls the tokenizers library to merge only uncached pre-tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._merge = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = tokenizer.get_added_tokens_decoder()
        special_tokens = [token.content.encode() for token in added_tokens.values()]
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._known = pa.array(special_tokens, pa.binary())
        self._n_specials = len(special_tokens)
        self._known_ids = pa.array(
            [[token_id] for token_id in added_tokens], pa.list_(pa.uint32())
        )

    def ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token IDs for each of ``pre_tokens``, which must be distinct."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            retained_count = max(len(self._known) // 2, self._n_specials)
            self._known, self._known_ids = (
                self._known[:retained_count],
                self._known_ids[:retained_count],
            )
        cache_indices = np.array(pc.index_in(pre_tokens, self._known).fill_null(-1))
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_arrays([self._known, pre_tokens.take(cache_misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._merged(pre_tokens.take(cache_misses))]
        )
        return self._known_ids.take(cache_indices)

    def pre_tokens(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's pre-token offset, each pre-token's dictionary index, and the distinct pre-tokens.

        Each special token forms its own pre-token, matching the library's default behavior.
        """
        data = np.frombuffer(texts.data, np.uint8)
        special_spans = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.offsets] = True
        is_hard_boundary[[offset for span in special_spans for offset in span]] = True

        is_boundary = _find_pretoken_boundaries(
            data, self._kinds(texts.data), is_hard_boundary
        )
        for start, end in (match.span() for match in _CONTRACTION.finditer(texts.data)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        byte_offsets = np.flatnonzero(is_boundary)
        return np.searchsorted(byte_offsets, texts.offsets), *dictionary_of(
            to_binary_array(byte_offsets, data)
        )

    def _merged(self, pre_tokens: pa.Array) -> pa.ListArray:
        offsets, data = from_binary_array(pre_tokens)
        mapped_text = codecs.charmap_decode(data, "strict", ALPHABET)[0]
        get_id = attrgetter("id")
        token_ids, token_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            token_ids += map(get_id, self._merge(mapped_text[start:end]))
            token_offsets.append(len(token_ids))
        return pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), pa.array(token_ids, pa.uint32())
        )

    def _special_spans(self, texts: Texts) -> list[tuple[int, int]]:
        bounds = zip(texts.offsets.tolist(), texts.offsets[1:].tolist())
        return [
            match.span()
            for start, end in bounds
            for match in self._special.finditer(texts.data, start, end)
        ]

    def _kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            data.translate(_ASCII_CHAR_CLASSES), np.uint8
        ).copy()
        non_ascii_positions = np.flatnonzero(np.frombuffer(data, np.uint8) >= 0x80)
        non_ascii = np.frombuffer(data, np.uint8)[non_ascii_positions]
        indices, code_points = dictionary_of(
            np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
        )
        class_lookup = np.array(
            [self._kind(chr(code_point)) for code_point in code_points.to_pylist()],
            np.uint8,
        )
        char_classes[non_ascii_positions] = class_lookup[indices][
            np.cumsum(non_ascii >= 0xC0) - 1
        ]
        return char_classes

    def _kind(self, char: str) -> int:
        """Classify ``char`` by probing the library's pre-tokenizer, whose Unicode version may differ from Python's."""
        probes = (("a", _LETTER), ("1", _DIGIT), ("!", _SIGN))
        return next(
            (
                char_class
                for probe, char_class in probes
                if len(self._split(probe + char)) == 1
            ),
            _BLANK,
        )


def _find_pretoken_boundaries(
    data: np.ndarray, char_classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries, splitting where the character class changes.

    The last whitespace character before a word joins the word if it is a space; otherwise it is its own pre-token.
    """
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_whitespace = char_classes == _BLANK
    last_whitespace_positions = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace_positions + 1] = data[last_whitespace_positions] != ord(
        " "
    )
    while (
        is_continuation_byte := data[last_whitespace_positions] & 0xC0 == 0x80
    ).any():
        last_whitespace_positions -= is_continuation_byte
    is_boundary[last_whitespace_positions] = True
    return is_boundary
