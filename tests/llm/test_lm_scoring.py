"""Language-model scores against plain counts, and on held-out texts."""

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from barmart.llm import context_shards
from barmart.llm.arrays import row_sums
from barmart.llm.context_mixing import (
    TABLES,
    NibbleStream,
    bit_odds,
    code_lengths,
    odds_by_cell,
    sparse_odds,
)
from barmart.llm.context_shards import train_shards, nibble_odds, shard_answers
from barmart.llm.lm_scoring import score_texts
from barmart.llm.unigrams import Tokens, UnigramCounts, compute_partial_score
from barmart.llm.words import Texts
from barmart.sources.task_files import TaskFileSystem
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    split_words,
)

CLEAN_TEXT = generate_prose(1_000, 400)
# The same characters in a made-up order.
SHUFFLED_TEXT = "".join(random.Random(7).sample(CLEAN_TEXT, len(CLEAN_TEXT)))
ROWS = [
    (1_000, CLEAN_TEXT),
    (1_010, SHUFFLED_TEXT),
    *((seed, generate_prose(seed, 300)) for seed in range(200)),
    *make_edge_case_rows(),
]


def tokens(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or doc_id % 10 == 0


@pytest.fixture(scope="module")
def scored(spark):
    return score_texts(
        create_documents_df(spark, ROWS), col("doc_id") % 10 == 0, max_frequent=500
    )


def test_the_base_equals_plain_counts(scored):
    counts = Counter(
        token
        for doc_id, text in ROWS
        if not is_held_out(doc_id)
        for token in tokens(text)
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            is_held_out(doc_id),
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / denominator)
                    for token in tokens(text)
                ),
                rel=1e-9,
            ),
        )
        for doc_id, text in ROWS
    ]
    assert (
        collect_in_input_order(
            scored, "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
        )
        == expected
    )


def test_held_out_prose_costs_far_less_than_its_letters_alone(scored):
    (clean, score), (garbled, _), *others = collect_in_input_order(
        scored, "bits_per_byte", "score"
    )
    spelled = "".join(f"{token} " for token in tokens(CLEAN_TEXT)).encode()
    letter_entropy = -sum(
        count * math.log2(count / len(spelled)) for count in Counter(spelled).values()
    ) / len(spelled)
    assert clean < 0.6 * letter_entropy < letter_entropy < garbled
    assert score == pytest.approx(-clean * len(spelled) * math.log10(2))
    assert all(-math.inf < other < 0 for _, other in others)


def test_scores_depend_neither_on_the_partitioning_nor_on_adding_up_in_shares(
    spark, scored, monkeypatch
):
    monkeypatch.setattr("barmart.llm.lm_scoring._SHARE_BYTES", 100_000)
    again = score_texts(
        create_documents_df(spark, ROWS).repartition(2, "text"),
        col("doc_id") % 10 == 0,
        max_frequent=500,
    )
    assert np.array(collect_in_input_order(again, "score")) == pytest.approx(
        np.array(collect_in_input_order(scored, "score")), rel=1e-5
    )


def test_a_large_corpus_asks_for_its_odds_in_waves_and_scores_the_same(
    spark, scored, monkeypatch
):
    asked = []

    def measured(texts, *model):
        asked.append(texts.select(F.sum(octet_length("text"))).first()[0])
        return shard_answers(texts, *model)

    n_bytes = sum(len((text or "").encode()) for _, text in ROWS)
    monkeypatch.setattr("barmart.llm.lm_scoring.shard_answers", measured)
    monkeypatch.setattr("barmart.llm.lm_scoring._BLOCK_BYTES", n_bytes // 30)
    monkeypatch.setattr("barmart.llm.lm_scoring._WAVE_BYTES", 2 * n_bytes // 5)
    monkeypatch.setattr("barmart.llm.context_shards._GATHERED_USES", 10_000)
    again = score_texts(
        create_documents_df(spark, ROWS), col("doc_id") % 10 == 0, max_frequent=500
    )
    assert len(asked) == 3 and sum(asked) == n_bytes and max(asked) < 0.7 * n_bytes
    assert np.array(collect_in_input_order(again, "score")) == pytest.approx(
        np.array(collect_in_input_order(scored, "score")), rel=1e-5
    )


def test_stored_shards_give_every_nibble_the_odds_of_the_whole_counts(spark, tmp_path):
    texts = [generate_prose(seed % 5, 100) for seed in range(7)]
    training = np.array([1, 1, 1, 1, 0, 1, 0], bool)
    code = pa.array([bytes([16 | byte % 16]) for byte in range(256)])
    files = TaskFileSystem(tmp_path.as_uri())
    block = spark.createDataFrame(
        pa.table({"block": [0] * len(texts), "text": texts, "training": training})
    )
    train_shards(block, code, 30, files, passes=2)
    stream = NibbleStream(Tokens.of(Texts.of(pa.array(texts))), code)
    found = nibble_odds(
        stream, training, shard_answers(block, code, 30, files).toArrow(), 30
    )
    for uses, odds in zip(list(stream.cells(30))[2:], found, strict=True):
        cells, places = np.unique(uses, return_inverse=True)
        counts = np.bincount(
            places[training.repeat(np.diff(stream.offsets))], minlength=len(cells)
        )
        assert (odds == sparse_odds(cells, counts)[places]).all()


@pytest.mark.parametrize(
    ("slot_bits", "share_asked"),
    [(28, 0.05), (46, 0.7)],
    ids=["all seated", "half seated"],
)
def test_common_cells_get_the_same_odds_without_a_request(
    spark, tmp_path, slot_bits, share_asked
):
    texts = [generate_prose(1, 8)] * 3
    training = np.array([1, 1, 0], bool)
    code = pa.array([bytes([16 | byte % 16]) for byte in range(256)])
    files = TaskFileSystem(tmp_path.as_uri())
    block = spark.createDataFrame(
        pa.table({"block": [0] * len(texts), "text": texts, "training": training})
    )
    common = train_shards(block, code, slot_bits, files, passes=2)
    every, few = (
        shard_answers(block, code, slot_bits, files, known).toArrow()
        for known in (None, common)
    )
    assert len(b"".join(few["odds"].to_pylist())) < share_asked * len(
        b"".join(every["odds"].to_pylist())
    )
    stream = NibbleStream(Tokens.of(Texts.of(pa.array(texts))), code)
    expected = list(nibble_odds(stream, training, every, slot_bits))
    assert np.array_equal(
        list(nibble_odds(stream, training, few, slot_bits, common)), expected
    )


def test_the_word_table_is_learned_from_token_totals_of_any_size(spark, tmp_path):
    texts = ["tea ten ten", "tea toe"]
    training = np.array([True, False])
    code = pa.array([bytes([16 | byte % 16]) for byte in range(256)])
    files = TaskFileSystem(tmp_path.as_uri())
    block = spark.createDataFrame(
        pa.table({"block": [0, 0], "text": texts, "training": training})
    )
    # The totals are made up, as if the first text stood so many times in the corpus.
    copies = 3_000_000_000
    counts = np.array([1, 2, 0, 1]) * copies
    totals = pa.table(
        {
            "token": [b"tea", b"ten", b"toe", b""],
            "count": counts,
            "lookups": counts + [1, 0, 1, 1],
        }
    )
    train_shards(block, code, 30, files, passes=4, totals=spark.createDataFrame(totals))
    stream = NibbleStream(Tokens.of(Texts.of(pa.array(texts))), code)
    *_, odds = nibble_odds(
        stream, training, shard_answers(block, code, 30, files).toArrow(), 30
    )
    cells, places = np.unique(list(stream.cells(30))[-1], return_inverse=True)
    learned = (
        np.bincount(
            places[training.repeat(np.diff(stream.offsets))], minlength=len(cells)
        )
        * copies
    )
    assert (odds == sparse_odds(cells, learned)[places]).all()


def test_small_tallies_for_many_shards_are_packed_and_unpacked_together(
    tmp_path, monkeypatch
):
    pack = Mock(wraps=context_shards._packed)
    unpack = Mock(wraps=context_shards._unpacked)
    monkeypatch.setattr(context_shards, "_packed", pack)
    monkeypatch.setattr(context_shards, "_unpacked", unpack)
    rng = np.random.default_rng(16)
    within = rng.choice(rng.integers(1 << 28, size=50), 100_000) << 4 | rng.integers(
        16, size=100_000
    )
    uses = np.unique(np.arange(len(within)) % 5_000 << 32 | within)
    counts = rng.integers(2, 1_000, size=len(uses))
    parts = pa.Table.from_batches(context_shards._pack_by_shard(2, uses, 2 * counts))
    assert len(parts) == 5_000 and pack.call_count < 20

    # The same parts stand in for what one shard gets from so many tasks.
    context_shards._write_shard(parts, TaskFileSystem(tmp_path.as_uri()), seat_bits=4)
    assert unpack.call_count < 20
    cells, places = np.unique(uses.astype(np.uint32), return_inverse=True)
    expected = cells, sparse_odds(cells, np.bincount(places, counts).astype(np.int64))
    assert np.array_equal(
        unpack([file.read_bytes() for file in tmp_path.iterdir()]), expected
    )


def test_the_word_table_tells_apart_the_last_eight_nibbles_within_a_word():
    texts = ["a international rational a", "", "irrational intern internationally"]
    code = pa.array([bytes([16 | byte % 16]) for byte in range(256)])
    *_, cells = NibbleStream(Tokens.of(Texts.of(pa.array(texts))), code).cells(50)
    words = [
        bytes(byte % 16 for byte in f"{token} ".encode())
        for text in texts
        for token in tokens(text)
    ]
    contexts = [word[:end][-8:] for word in words for end in range(len(word))]
    slots = (cells >> 4).tolist()
    assert [slots.index(slot) for slot in slots] == [
        contexts.index(context) for context in contexts
    ]


def test_texts_are_spelled_in_nibbles_without_finding_their_equal_words(monkeypatch):
    texts = ["", " ", "\tTo  BE\r\n", "or", "\x0b\x0cÉté \x00\x1c\xa0", ""]
    for module in ("words", "unigrams"):
        monkeypatch.setattr(f"barmart.llm.{module}.dictionary_of", None, raising=False)
    code = pa.array([bytes([16 | byte % 16]) for byte in range(256)])
    stream = NibbleStream(Tokens.of(Texts.of(pa.array(texts))), code)
    found = [
        part.tolist()
        for part in np.split(next(stream.cells(30)) & 15, stream.offsets[1:-1])
    ]
    assert found == [
        [byte % 16 for token in tokens(text) for byte in f"{token} ".encode()]
        for text in texts
    ]


def test_a_block_without_any_request_is_scored(spark):
    docs = create_documents_df(spark, [(number, "to be") for number in range(400)])
    sharded, whole = (
        collect_in_input_order(score_texts(docs, col("doc_id") == 0, bits), "score")
        for bits in (None, 18)
    )
    assert len(sharded) == 400 and np.array(sharded) == pytest.approx(np.array(whole))


def test_exact_counts_help_once_the_vocabulary_outgrows_the_tables(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=9)) for _ in range(5_000)]
    docs = create_documents_df(
        spark,
        [(number, " ".join(rng.choices(vocabulary, k=2_000))) for number in range(20)],
    )
    alone, backed = (
        collect_in_input_order(
            score_texts(
                docs,
                col("doc_id") == 0,
                max_slot_bits=10,
                max_frequent=500,
                backstop=share,
            ),
            "score",
        )
        for share in (0, 0.05)
    )
    assert 0.7 * alone[0][0] < backed[0][0] < -2_000 * math.log10(len(vocabulary))


def test_word_pairs_are_told_apart_among_millions_of_contexts(spark, monkeypatch):
    monkeypatch.setattr("barmart.llm.context_shards._SHARD_BYTES", 1 << 20)
    # The words are made up. Each one occurs in a single place, so it gives away the next.
    rng = random.Random(14)
    texts = [
        " ".join("".join(rng.choices("abcdefghijkl", k=7)) for _ in range(2_000))
        for _ in range(150)
    ]
    scored = score_texts(
        create_documents_df(spark, list(enumerate([texts[0], *texts]))),
        col("doc_id") == 0,
        backstop=0,
    )
    assert collect_in_input_order(scored, "bits_per_byte")[0][0] < 0.5


def test_sparse_tables_give_the_odds_of_dense_ones():
    rng = np.random.default_rng(15)
    cells = np.unique(rng.integers(TABLES << 10, size=2_000))
    counts = np.zeros(TABLES << 10, np.int64)
    counts[cells] = rng.integers(20, size=len(cells)) ** 3
    assert (
        sparse_odds(cells, counts[cells])
        == odds_by_cell(bit_odds(counts)).ravel()[cells]
    ).all()


def test_frequent_and_rare_tokens_are_backed_alike(spark):
    counts = pa.table({"token": [b"a", b"b", b"c", b"d"], "count": [5, 1, 5, 1]})
    bits = np.array([3, 3, 2_000, 3] * 2, float)
    partial = compute_partial_score(
        Tokens.of(Texts.of(pa.array(["a b a", "c d c"]))),
        bits,
        counts[:2],
        per_count=0.01,
    )
    deferred = spark.createDataFrame(
        pa.table({"row": [0, 1], "rare_tokens": partial["rare_tokens"]})
    )
    (rare,) = (
        UnigramCounts(spark.createDataFrame(counts), counts[:2], 12, 4, 24)
        .rare_totals(deferred, 0.01)
        .collect()
    )
    expected = -math.log2(1 / 8 + 0.04) + 3 - math.log2(0.04) + 3
    assert partial["bits"] + [0, rare.bits] == pytest.approx([expected, expected])


def test_without_training_texts_every_bit_has_even_odds(spark):
    scored = score_texts(create_documents_df(spark, [(1, "\x01\x02 \x03")]), lit(True))
    assert collect_in_input_order(
        scored, "train_tokens", "base_score", "bits_per_byte"
    ) == [(0, 0.0, 4 * (3 + 2 * 3) / 6)]


def compute_random_model_code_lengths(texts: list[str]) -> np.ndarray:
    """Code lengths at one nibble a letter, from predictors that know nothing about the texts."""
    counts = np.random.default_rng(8).geometric(0.05, TABLES << 14) ** 2
    code = pa.array(
        [b"" if byte == ord(" ") else bytes([16 | byte % 16]) for byte in range(256)]
    )
    block = Tokens.of(Texts.of(pa.array(texts)))
    return row_sums(
        code_lengths(NibbleStream(block, code), odds_by_cell(bit_odds(counts))),
        block.offsets,
        np.float64,
    )


def test_the_next_nibble_has_a_total_probability_of_one():
    before, *after = compute_random_model_code_lengths(
        [CLEAN_TEXT + ending for ending in ["", *"abcdefghijklmnop"]]
    )
    assert np.exp2(before - np.array(after)).sum() == pytest.approx(1, abs=1e-3)


def test_a_text_costs_the_same_whatever_follows_it():
    texts = [CLEAN_TEXT[:length] for length in (700, 40, 1, 300, 1_500)]
    assert compute_random_model_code_lengths(texts).tolist() == [
        compute_random_model_code_lengths([text])[0] for text in texts
    ]


def test_the_mixer_learns_to_ignore_useless_predictors():
    letters = "".join(random.Random(8).choices("abcdefghijklmnop", k=4_000))
    opening, half, whole = compute_random_model_code_lengths(
        [letters[:200], letters[:2_000], letters]
    )
    assert opening / 200 > 4.3 and 4 < (whole - half) / 2_000 < 4.05


def test_a_passage_costs_little_once_its_text_has_had_it():
    letters = "".join(random.Random(9).choices("abcdefghijklmnop", k=2_000))
    once, twice = compute_random_model_code_lengths([letters, letters * 2])
    assert twice - once < 0.3 * once
