"""Transducers that reverse common identifier obfuscations while tracking offsets into the original text."""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

# Cyrillic letters, Greek letters and dashes, followed by the ASCII characters they resemble, in the same order.
_CONFUSABLES = (
    "аеорсухіјѕАВЕКМНОРСТХοαΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–−",
    "aeopcyxijsABEKMHOPCTXoaABEZHIKMNOPTYX-----",
)
# The soft hyphen and zero-width spaces and joiners.
_INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Characters used in identifiers, and their spelled-out forms in each language.
_SPELLED_CHARACTERS = "0123456789+@."
_SPELLINGS = {
    "en": "zero one two three four five six seven eight nine plus at dot",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun plus at punkt",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve más arroba punto",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf plus arobase point",
}
# A bare "at" is a common word, so it is treated as @ only before a spelled-out host ending in one of these TLDs.
_COMMON_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "co",
    "uk",
    "de",
    "fr",
    "es",
)


@dataclass(frozen=True)
class Transducer:
    """A rule that replaces the first capture group of every ``pattern`` match; the rest of the match is only context.

    The pattern must behave the same in Python and RE2, which uses it to prefilter whole blocks of texts.
    """

    pattern: str
    rewrite: Callable[[str], str]


class NormalizedText:
    """The result of applying a sequence of transducers to a text."""

    def __init__(self, text: str, transducers: Sequence[Transducer]):
        self.text = text
        self._passes: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized ``text`` back to its span in the original text."""
        for edits in reversed(self._passes):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        """Rewrite the text, recording the new and old spans of each replacement that changes its length."""
        pieces, edits, last_end, shift = [], [], 0, 0
        for match in re.finditer(transducer.pattern, self.text, re.ASCII):
            (start, end), replacement = match.span(1), transducer.rewrite(match[1])
            pieces += [self.text[last_end:start], replacement]
            last_end = end
            if len(replacement) != end - start:
                edits.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
        self.text = "".join([*pieces, self.text[last_end:]])
        self._passes.append(edits)


def standard_transducers(languages: Sequence[str] = ("en",)) -> tuple[Transducer, ...]:
    """Build transducers for invisible characters, homoglyphs, spelled-out digits, and obfuscated @, dot and plus.

    Spelled-out words are recognized in all of ``languages``, which may include ``en``, ``de``, ``es`` and ``fr``.
    """
    if not languages or not set(languages) <= _SPELLINGS.keys():
        raise ValueError(f"Choose one or more of the languages {sorted(_SPELLINGS)}")
    word_to_char = {
        word: char
        for language in languages
        for word, char in zip(
            _SPELLINGS[language].split(), _SPELLED_CHARACTERS, strict=True
        )
    }

    def build_word_pattern(characters: str) -> str:
        return f"(?:{'|'.join(word for word, char in word_to_char.items() if char in characters)})"

    def words_to_digits(words: str) -> str:
        return "".join(word_to_char[word] for word in re.split("[ -]", words.lower()))

    homoglyphs = _build_homoglyph_map()
    digit = build_word_pattern(string.digits)
    at = build_word_pattern("@")
    dot = (
        "(?:"
        + _bracketed_pattern(rf"{build_word_pattern('.')}|\.")
        + f"| {build_word_pattern('.')} )"
    )
    host = rf"(?:[a-z0-9-]+{dot}){{1,4}}(?:{'|'.join(_COMMON_DOMAINS)})\b"
    return (
        Transducer(f"([{_INVISIBLE_CHARACTERS}]+)", lambda _: ""),
        Transducer(
            f"({_character_class(homoglyphs)}+)", lambda run: run.translate(homoglyphs)
        ),
        Transducer(rf"(?i:\b({digit}(?:[ -]{digit})*)\b)", words_to_digits),
        Transducer(rf"(?i:\b({build_word_pattern('+')} )[0-9])", lambda _: "+"),
        Transducer(f"(?i:({_bracketed_pattern(at + '|@')}| @ ))", lambda _: "@"),
        Transducer(f"(?i:( {at} ){host})", lambda _: "@"),
        Transducer(f"(?i:({dot}))", lambda _: "."),
    )


def _source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map the character at ``position`` in the output of one pass to its span in that pass's input."""
    n_preceding = bisect_right(edits, position, key=lambda edit: edit[0])
    if n_preceding:
        _, new_end, old_start, old_end = edits[n_preceding - 1]
        if position < new_end:
            return old_start, old_end
        position += old_end - new_end
    return position, position + 1


def _build_homoglyph_map() -> dict[int, str]:
    """Map confusables, digits of all scripts, and characters whose NFKC form is one ASCII character to ASCII."""
    table = {
        ord(glyph): normalized for glyph, normalized in zip(*_CONFUSABLES, strict=True)
    }
    for char in map(chr, range(0x80, 0x20000)):
        normalized = (
            str(int(char)) if char.isdecimal() else unicodedata.normalize("NFKC", char)
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(char)] = normalized
    return table


def _character_class(code_points: Iterable[int]) -> str:
    consecutive_groups = groupby(
        enumerate(sorted(code_points)), lambda pair: pair[1] - pair[0]
    )
    runs = ([code_point for _, code_point in group] for _, group in consecutive_groups)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _bracketed_pattern(pattern: str) -> str:
    return rf" ?[\[({{<] ?(?:{pattern}) ?[\])}}>] ?"
