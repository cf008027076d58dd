"""Detect and mask plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from barmart.llm.deobfuscation import NormalizedText, Transducer, standard_transducers
from barmart.llm.documents import make_text_udf, with_struct_fields
from barmart.llm.words import Texts

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring to the start of a character run finds the same matches and keeps the search linear on very long runs.
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SCHEMA = "spans array<struct<kind string, start bigint, end bigint, disguised boolean>>, masked_text string"


class Span(NamedTuple):
    """Location of a PII match in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(
    docs: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Add each text's PII ``spans`` and a ``masked_text`` that replaces them with tags such as <EMAIL>.

    Each text is scanned as is, then again after deobfuscation with ``transducers``. Matches found only in the second
    pass are flagged as ``disguised`` and mapped back to their original offsets. Spans may overlap and are sorted by
    start, with ties broken by ``PII_TYPES`` order. No shuffle is required.

    Null and empty texts have no spans and are left unchanged. Long texts are not truncated. Rows are processed
    independently, so duplicates and null ids have no effect. Existing columns with the output names are overwritten.
    """
    transducers = standard_transducers() if transducers is None else transducers
    # A text cannot contain PII if it has no digit or @ and no transducer changes it.
    prefilter_pattern = "|".join(
        ["[0-9@]", *(transducer.pattern for transducer in transducers)]
    )

    def detect_and_mask(texts: Texts) -> dict:
        spans = [[]] * len(texts)
        masked_texts = [None] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts.column(), prefilter_pattern)
        ):
            text = texts[row].decode()
            spans[row] = find_pii_spans(text, transducers)
            masked_texts[row] = _mask_spans(text, spans[row]) if spans[row] else None
        return {"spans": spans, "masked_text": masked_texts}

    annotated_df = with_struct_fields(
        docs, make_text_udf(lambda: detect_and_mask, _SCHEMA)("text")
    )
    return annotated_df.withColumn("masked_text", coalesce("masked_text", "text"))


def find_pii_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the sorted spans of plain and obfuscated PII in ``text``."""
    plain_matches = set(_find_identifiers(text))
    matches = set(plain_matches)
    normalized = NormalizedText(text, transducers)
    if normalized.text != text:
        matches |= {
            (kind, *normalized.source_span(start, end))
            for kind, start, end in _find_identifiers(normalized.text)
        }
    spans = (Span(*match, disguised=match not in plain_matches) for match in matches)
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost, non-overlapping matches of each PII type that pass validation."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        yield "email", *match.span()
        position = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def _extract_digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char.isdigit()]


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with its PII type tag. Overlapping spans are merged and use the first span's tag."""
    pieces, position = [], 0
    for span in spans:
        if span.start >= position:
            pieces += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join([*pieces, text[position:]])
