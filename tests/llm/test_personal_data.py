"""Test PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import random
import re

import pytest

from barmart.llm.deobfuscation import standard_transducers
from barmart.llm.personal_data import find_personal_data, find_pii_spans
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    generate_prose,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATED_PII_CASES = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane dot doe AT mail DOT example DOT org"),
    ("email", "jane(at)example.com"),
    ("email", "jаne＠exаmple．com"),
    ("email", "jane\u200b@\u200bexample.com"),
    ("ip", "one nine two dot zero dot two dot four-two"),
    ("ip", "192[.]0[.]2[.]7"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111\u20131111 one one one one"),
    ("phone", "plus one five five five five five five zero one zero zero"),
]


@pytest.fixture(scope="module")
def transducers():
    return standard_transducers()


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            int(char)
            for position, digit in enumerate(digits[::-1])
            for char in str(digit * (1 + position % 2))
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, candidate.split("."))) <= 255,
            "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda x: x[1],
    )


def test_unobfuscated_spans_match_reference_patterns(spark):
    rng = random.Random(3)
    fragments = [
        *"a@.. -+(_é😀1",
        "a@b.c",
        "25",
        "256",
        "007",
        "1.2.",
        "4111111111111111",
        "+1 555 555 0100",
        " dot ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(3_000)
    ] + make_edge_case_rows()
    results = collect_in_input_order(
        find_personal_data(create_documents_df(spark, rows)), "spans"
    )
    unobfuscated_spans = [
        [tuple(span)[:3] for span in spans if not span.disguised]
        for (spans,) in results
    ]
    assert unobfuscated_spans == [reference_pii_spans(text or "") for _, text in rows]
    assert {kind for spans in unobfuscated_spans for kind, _, _ in spans} == set(
        REFERENCE_PATTERNS
    )


def test_obfuscated_spans_use_original_text_offsets(spark):
    leading_text = "😀 Writ\u00ade to "
    suffix = ", or not."
    rows = [
        (1, prefix + obfuscated + suffix)
        for prefix in (leading_text, "")
        for _, obfuscated in OBFUSCATED_PII_CASES
    ]
    expected = [
        (
            [(kind, len(prefix), len(prefix + obfuscated), True)],
            f"{prefix}<{kind.upper()}>{suffix}",
        )
        for prefix in (leading_text, "")
        for kind, obfuscated in OBFUSCATED_PII_CASES
    ]
    assert (
        collect_in_input_order(
            find_personal_data(create_documents_df(spark, rows)), "spans", "masked_text"
        )
        == expected
    )


def test_deobfuscates_configured_languages(spark):
    expected_by_text = {
        "an erika punkt muster at example punkt de": "an <EMAIL>",
        "ruf plus vier neun drei null fünf fünf fünf null eins null null an": "ruf <PHONE> an",
        "a juan arroba example punto es": "a <EMAIL>",
        "sur un neuf deux point zéro point deux point sept": "sur <IP>",
        "un point de plus, pas deux": "un point de plus, pas deux",
    }
    result_df = find_personal_data(
        create_documents_df(spark, list(enumerate(expected_by_text))),
        standard_transducers(["de", "es", "fr"]),
    )
    assert collect_in_input_order(result_df, "masked_text") == [
        (text,) for text in expected_by_text.values()
    ]
    with pytest.raises(ValueError, match="languages"):
        standard_transducers(["tlh"])


def test_text_without_pii_is_unchanged(spark):
    texts = [
        None,
        "",
        generate_prose(1, 500),
        "Look at the dot product of one or two vectors at noon. Version 2.0.",
    ]
    result_df = find_personal_data(create_documents_df(spark, list(enumerate(texts))))
    assert collect_in_input_order(result_df, "spans", "masked_text") == [
        ([], text) for text in texts
    ]


def test_overlapping_identifiers_are_masked_once(spark):
    result_df = find_personal_data(
        create_documents_df(spark, [(1, "to 192.0.2.7@example.com now")])
    )
    expected_spans = [("email", 3, 24, False), ("ip", 3, 12, False)]
    assert collect_in_input_order(result_df, "spans", "masked_text") == [
        (expected_spans, "to <EMAIL> now")
    ]


@pytest.mark.parametrize("run", ["a", "1", " ", "1.", "a@", "+1", "one "])
def test_search_does_not_hang_on_long_repetitive_input(transducers, run):
    spans = find_pii_spans(run * 50_000 + " @ ; jane@example.com", transducers)
    assert spans[-1].kind == "email"
