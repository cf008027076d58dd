"""Test that the token store exactly round-trips the IDs produced by the ``tokenizers`` library."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from barmart.llm.byte_bpe import load_tokenizer
from barmart.llm.perfect_hash import PerfectHash
from barmart.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    place,
    generate_prose,
    generate_token_boundary_texts,
)

ROWS = [*enumerate(generate_token_boundary_texts(500)), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(create_documents_df(spark, ROWS), str(path), keys_per_part=100)
    return path


@pytest.fixture(scope="module")
def encoded() -> list[tuple]:
    tokenizer = load_tokenizer()
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) < 300 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_rows_round_trip_in_order_and_match_raw_shards(spark, store_dir, encoded):
    store = TokenStore(spark, str(store_dir))
    stored_rows = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in store.read().orderBy("start").collect()
    ]
    assert sorted(stored_rows, key=str) == sorted(encoded, key=str)
    assert [doc_id for doc_id, _ in stored_rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=place
    )

    shard_tokens = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(store_dir.glob("shards/*"))]
    )
    assert shard_tokens.tolist() == [token for _, ids in stored_rows for token in ids]
    assert (store.manifest["n_docs"], store.manifest["n_tokens"]) == (
        len(ROWS),
        len(shard_tokens),
    )
    for row in store.checksums().collect():
        assert row.ids_crc32 == zlib.crc32(
            shard_tokens[row.start : row.start + row.n_tokens].astype("<u4")
        )


def test_lookup_finds_only_existing_keys(spark, store_dir, encoded):
    store = TokenStore(spark, str(store_dir))
    assert all(store.get(doc_id).tolist() == ids for doc_id, ids in encoded[:500])
    assert [store.get(None, occurrence) is None for occurrence in range(4)] == [
        False,
        False,
        False,
        True,
    ]
    assert all(store.get(doc_id) is None for doc_id in range(500, 1_500))
    assert sorted(
        row.doc_id for row in store.read(spark.range(498, 900).toDF("doc_id")).collect()
    ) == [498, 499]


def test_shard_count_scales_with_corpus_size(spark, tmp_path):
    texts = [generate_prose(seed, 100) for seed in range(200)]
    store = write_token_store(
        create_documents_df(spark, list(enumerate(texts))),
        str(tmp_path),
        shard_bytes=2_000,
    )
    assert len(list(tmp_path.glob("shards/*.bin"))) >= sum(map(len, texts)) // 2_000
    assert (
        load_tokenizer().decode_batch([store.get(doc_id)[:-1] for doc_id in range(200)])
        == texts
    )


def test_existing_store_is_not_overwritten(spark, store_dir):
    with pytest.raises(FileExistsError):
        write_token_store(create_documents_df(spark, ROWS), str(store_dir))


def test_supports_ids_above_uint16_and_detects_truncated_shard(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, [(1, None)]), str(tmp_path), end_id=70_000
    )
    assert store.get(1).tolist() == [70_000]
    next(tmp_path.glob("shards/*.bin")).write_bytes(b"")
    with pytest.raises(OSError, match="shorter"):
        store.get(1)
