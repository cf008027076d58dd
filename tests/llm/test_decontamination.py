"""Test the FM-index and decontamination against brute-force scans."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmart.llm.arrays import concat_ranges
from barmart.llm.decontamination import drop_contaminated, find_contamination
from barmart.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    words,
)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_find_contamination(text: str | None, items: list) -> tuple:
    tokens = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = reference_tokenize(item_text)
        n = min(10, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        } - {()}
        for start in (
            start
            for start in range(len(tokens))
            if tuple(tokens[start : start + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            item_ids.add("" if item_id is None else str(item_id))
    return (
        len(tokens),
        len(hit_positions),
        sorted(item_ids),
        [token for i, token in enumerate(tokens) if i not in hit_positions],
    )


def make_benchmark_df(spark, items: list):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(text, phrase):
    text = [*text, 3] * 2
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FmIndex(np.array(text), sample_rate=5)
    phrase_length = np.array([len(phrase)])
    positions = index.locate(
        concat_ranges(*index.search(np.array(phrase), phrase_length, phrase_length))
    )
    assert sorted(positions) == [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3_000, "broadcast_bytes": 700}])
def test_contamination_matches_brute_force_scan(spark, sizes):
    rng = random.Random(6)
    items = [(seed, generate_prose(seed, 25)) for seed in (1, 2, 10, 11)]
    items += [
        items[0],
        (3, items[1][1]),
        (4, "Two, WORDS!"),
        (5, "la " * 12),
        (6, None),
        (7, "?!"),
        (None, "one"),
    ]
    rows = make_edge_case_rows()
    for doc_id in range(100, 250):
        start = rng.randrange(20)
        leak = rng.choice(["-", " ", ",\n"]).join(
            words(rng.choice([1, 2, 10]), 25)[start : start + rng.randint(8, 14)]
        )
        fragments = [generate_prose(doc_id, 20), leak.upper(), leak, ""]
        rows.append((doc_id, " ".join(rng.choices(fragments, k=3))))

    contamination_df = find_contamination(
        create_documents_df(spark, rows), make_benchmark_df(spark, items), **sizes
    )
    results = collect_in_input_order(
        contamination_df, "n_words", "n_hit", "item_ids", "kept_text"
    )
    assert [(*row[:3], reference_tokenize(row[3])) for row in results] == [
        reference_find_contamination(text, items) for _, text in rows
    ]


def test_spans_are_merged_and_removed_from_original_text(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "a b c"), (2, "c d"), (3, "e")])
    contamination_df = find_contamination(
        create_documents_df(spark, [(1, "Keep: A b, c d; E! Keep é, and a b")]),
        benchmark_df,
    )
    assert collect_in_input_order(contamination_df, "hit_spans", "kept_text") == [
        ([(1, 6)], "Keep: Keep é, and a b")
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_documents_df(
        spark, [(1, "b x a"), (2, "b y a"), (3, "b a b a")]
    ).coalesce(1)
    assert collect_in_input_order(
        drop_contaminated(docs, make_benchmark_df(spark, [(1, "a b")])), "doc_id"
    ) == [(1,), (2,)]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 3
