"""Test substring deduplication against a brute-force sliding-window reference implementation."""

import random

import pytest

from barmart.llm.substring_dedup import GROUP_SIZE, find_repeats, remove_repeats
from tests.compare import collect_sorted_rows as sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    place,
    split_words,
    words,
)


def reference_dedup_substrings(rows: list, window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: place(row[0])):
        doc_words, removed_positions = split_words(text), set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        results[doc_id, text] = (len(doc_words), len(removed_positions), kept_words)
    return [results[row] for row in rows]


@pytest.mark.parametrize(("window", "group_size"), [(20, GROUP_SIZE), (7, 12)])
def test_dedup_matches_reference_implementation(spark, window, group_size):
    rng, texts = random.Random(12), []
    for i in range(150):
        fragments = [words(1_000 + i, rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(30)
            fragments.append(
                words(rng.randrange(5), 80)[
                    start : start + window + rng.choice([-1, 0, 1, 25])
                ]
            )
        rng.shuffle(fragments)
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(
                word for fragment in fragments for word in fragment
            )
        )
    texts += [
        *texts[:10],
        texts[20].upper(),
        "a " * window,
        "b " * (window + 1),
        "c d e " * window,
    ]
    rows = [*zip(rng.sample(range(1_000), len(texts)), texts), *make_edge_case_rows()]

    results = collect_in_input_order(
        remove_repeats(create_documents_df(spark, rows), window, group_size),
        "n_words",
        "n_removed",
        "kept_text",
    )
    assert [
        (*counts, split_words(kept_text)) for *counts, kept_text in results
    ] == reference_dedup_substrings(rows, window)


def test_duplicate_spans_are_maximal_and_reference_first_occurrence(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [
        (1, f"a b {passage} c"),
        (2, f"x {passage} y {passage}"),
        (None, f"a b {passage} c"),
    ]
    expected = [(None, 0, 53, 1, 0), (2, 1, 51, 1, 2), (2, 52, 102, 1, 2)]
    assert sorted_rows(find_repeats(create_documents_df(spark, rows))) == expected
