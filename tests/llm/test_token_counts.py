"""Test token counts against the ``tokenizers`` library."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from barmart.llm.byte_bpe import ALPHABET, ByteBpe, load_tokenizer
from barmart.llm.token_counts import count_tokens, get_single_token_strings
from barmart.llm.words import Texts
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    generate_token_boundary_texts,
)


def test_counts_match_tokenizers_library(spark):
    rows = [*enumerate(generate_token_boundary_texts(4_000)), *make_edge_case_rows()]
    tokenizer = load_tokenizer()
    texts = [text or "" for _, text in rows]
    expected = [
        (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for text in texts
    ]
    assert (
        collect_in_input_order(
            count_tokens(create_documents_df(spark, rows)), "n_bytes", "n_tokens"
        )
        == expected
    )


def test_fast_path_skips_vocabulary_entries_that_encode_to_multiple_tokens(
    spark, tmp_path
):
    vocabulary = {
        token: token_id for token_id, token in enumerate([*ALPHABET, "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "small.json"))

    assert {
        token
        for token in get_single_token_strings(tokenizer).to_pylist()
        if len(token) > 1
    } == {b"ab", b"bc"}
    assert collect_in_input_order(
        count_tokens(create_documents_df(spark, [(1, "abc"), (2, "bc")]), path),
        "n_tokens",
    ) == [(2,), (1,)]


def test_token_ids_are_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("barmart.llm.byte_bpe._MEMO_BYTES", 100)
    bpe = ByteBpe(tokenizer := load_tokenizer())
    for text in generate_token_boundary_texts(300):
        _, indices, distinct_pre_tokens = bpe.pre_tokens(Texts.of(pa.array([text])))
        assert (
            bpe.ids(distinct_pre_tokens).take(indices).flatten().to_pylist()
            == tokenizer.encode(text).ids
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
