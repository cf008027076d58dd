"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barmart.llm import verification
from barmart.llm.arrays import lengths_to_offsets
from barmart.llm.components import connected_components
from barmart.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from barmart.llm.part_enum import PartEnum
from tests.compare import collect_sorted_rows as sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    place,
    generate_prose,
    split_words,
    words,
)

SMALL_BLOCKS = Similarity(block_sets=6)


def shingles(text: str | None) -> frozenset:
    tokens = split_words(lower_ascii(text))
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def make_rows() -> list:
    """Build clusters near the threshold, a long chain, a shared passage, and pairs at and just below the threshold."""
    rng, texts = random.Random(9), []
    for cluster_id in range(25):
        base = words(cluster_id, rng.choice([9, 14, 30, 90, 400]))
        for _ in range(60 if cluster_id == 0 else 6):
            edited = [
                f"edit{rng.random()}" if rng.random() < 0.012 else word for word in base
            ]
            texts.append(
                " ".join(edited[: len(base) - rng.randrange(len(base) // 6 + 1)])
            )
    texts += [
        " ".join(words(50, 600)[start : start + 104]) for start in range(0, 400, 10)
    ]
    texts += [
        generate_prose(51, 100) + " " + generate_prose(seed, 10 + seed % 20)
        for seed in range(100, 140)
    ]
    texts += [
        " ".join(f"w{i}" for i in range(size)) for size in (3, 4, 5, 8, 9, 84, 104, 130)
    ]
    texts += [texts[70].upper(), texts[70].replace(" ", "\n "), "One", ""]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


ROWS = make_rows()
SETS = [shingles(text) for _, text in ROWS]
LINKS = [
    (i, j)
    for (i, a), (j, b) in combinations(enumerate(SETS), 2)
    if a and 100 * len(a & b) >= 80 * len(a | b)
]


def reference_connected_components() -> list[set]:
    components = [{i} for i in range(len(ROWS))]
    for left, right in LINKS:
        merged = components[left] | components[right]
        for i in merged:
            components[i] = merged
    return components


def min_doc_id(row_indices) -> int | None:
    return min((ROWS[i][0] for i in row_indices), key=place)


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def test_groups_match_all_pairs_reference(spark):
    expected = [
        (ROWS[i][0], len(SETS[i]), min_doc_id(group))
        for i, group in enumerate(reference_connected_components())
    ]
    assert sorted_rows(
        group_near_duplicates(create_documents_df(spark, ROWS), SMALL_BLOCKS)
    ) == sort_nulls_first(expected)


def test_finds_all_short_text_pairs_at_threshold(spark):
    # The two versions of this synthetic notification share only an empty signature.
    texts = [
        f"your recent order number 49 has been shipped{suffix}"
        for suffix in ("", " today")
    ]
    for pair_id in range(4_000):
        tokens = [
            f"p{pair_id}w{i}"
            for i in range(9 if pair_id % 2 else 9 + pair_id // 2 % 12)
        ]
        texts += [" ".join(tokens), " ".join(tokens[: -((len(tokens) - 4) // 5)])]
    sets = [shingles(text) for text in texts]
    overlapping = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b)
    )
    expected_pairs = [
        (i, j)
        for i, j in overlapping
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    assert len(expected_pairs) == len(texts) // 2

    docs = create_documents_df(spark, list(enumerate(texts)))
    assert (
        sorted_rows(
            group_near_duplicates(docs).filter("component_id < doc_id"),
            "component_id",
            "doc_id",
        )
        == expected_pairs
    )
    assert (
        sorted_rows(similar_pairs(docs)[0], "class_id", "partner_id") == expected_pairs
    )


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of set replicas sent to tiles in each verification pass."""
    counts, original_fill = [], verification._filled

    def counting_fill(tiles, nodes):
        counts.append(tiles.count())
        return original_fill(tiles, nodes)

    monkeypatch.setattr(verification, "_filled", counting_fill)
    return counts


def test_split_cluster_is_merged_through_representatives(spark, sent):
    # Sets 0-7 match no other set, but each shares a probe with 15 near duplicates, splitting them from their cluster.
    node_ids = range(8 + 8 * 15)
    sets = [
        np.append(
            np.arange(20) + (100 * node_id + 100) * (node_id < 8), 5_000 + node_id
        )
        for node_id in node_ids
    ]
    probes = [[node_id % 8, *[99] * (node_id >= 8)] for node_id in node_ids]
    columns = {
        "node": node_ids,
        "size": [21] * len(sets),
        "elements": [elements.tobytes() for elements in sets],
        "probes": probes,
    }
    components_df = verification.find_similarity_components(
        spark.createDataFrame(pa.table(columns)), 80, block_sets=16
    )
    assert (sorted_rows(components_df), sent) == (
        [(node_id, 8) for node_id in node_ids[9:]],
        [128, 8, 0],
    )


def test_set_replication_is_bounded_for_large_cluster_and_shared_passage(spark, sent):
    rng, base = random.Random(13), words(60, 150)
    edit_positions = enumerate(rng.choices(range(150), k=600))
    near_duplicates = [
        " ".join([*base[:pos], f"edit{i}", *base[pos + 1 :]])
        for i, pos in edit_positions
    ]
    shared_passage_texts = [
        generate_prose(61, 100) + " " + generate_prose(seed, 50)
        for seed in range(1_000, 1_600)
    ]

    groups_df = group_near_duplicates(
        create_documents_df(
            spark, list(enumerate(near_duplicates + shared_passage_texts))
        ),
        SMALL_BLOCKS,
    )
    assert sorted_rows(groups_df, "component_id") == [(0,)] * 600 + [
        (doc_id,) for doc_id in range(600, 1_200)
    ]
    assert sum(sent) < 5 * 1_200


def test_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, ROWS))
    groups = set(map(frozenset, reference_connected_components()))
    assert sorted_rows(deduplicated_df, "doc_id") == sort_nulls_first(
        (min_doc_id(group),) for group in groups
    )


def test_join_finds_all_similar_pairs(spark):
    pairs_df, members_df = similar_pairs(create_documents_df(spark, ROWS), SMALL_BLOCKS)
    class_ids = [
        min_doc_id(
            [j for j in range(len(ROWS)) if SETS[j] == shingle_set]
            if shingle_set
            else [i]
        )
        for i, shingle_set in enumerate(SETS)
    ]
    expected = {
        (
            *sorted([class_ids[i], class_ids[j]], key=place),
            len(SETS[i] & SETS[j]) / len(SETS[i] | SETS[j]),
        )
        for i, j in LINKS
        if SETS[i] != SETS[j]
    }
    degrees = np.bincount(np.ravel(LINKS), minlength=len(ROWS))
    assert sorted_rows(pairs_df) == sort_nulls_first(expected)
    assert sorted_rows(members_df) == sort_nulls_first(
        zip([doc_id for doc_id, _ in ROWS], class_ids, degrees)
    )
    assert min(similarity for _, _, similarity in expected) == 0.8


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(60, 4, 2, 0), PartEnum(90, 1, 0, 0), PartEnum(80, 2, 1, 0)],
)
def test_sets_at_threshold_share_a_probe(scheme):
    rng = np.random.default_rng(10)
    for union_size in rng.integers(10, 400, 300):
        elements = rng.integers(1, 2**64, union_size, np.uint64)
        n_differing = union_size * (100 - scheme.percent) // 100
        offset = rng.integers(n_differing + 1)
        sets = [elements[offset:], elements[: union_size - n_differing + offset]]
        signatures = scheme.signatures(
            lengths_to_offsets(np.array([len(subset) for subset in sets])),
            np.concatenate(sets),
        )
        # The counts can be arbitrary as long as they depend only on the signature.
        probes = scheme.probes(signatures, 2 + (signatures.keys % 3).astype(np.int64))
        left_keys, right_keys = (
            set(signatures.keys[probes & (signatures.owners() == set_id)])
            for set_id in (0, 1)
        )
        assert left_keys & right_keys


def test_connected_components_of_shuffled_path_graph(spark):
    path = random.Random(11).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(101, 100)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 40)),
        (101, 100),
    ]
