"""Test each stage of the corpus pipeline on documents with known expected outcomes."""

import pytest

import corpus_pipeline
from barmart.llm.byte_bpe import load_tokenizer
from barmart.llm.queries import read_documents
from barmart.llm.token_store import TokenStore
from barmart.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, write_corpus

QUESTION = generate_prose(500, 15)
CLEAN_ROWS = [
    *((seed, generate_prose(seed, 120)) for seed in range(120)),
    (None, generate_prose(120, 120)),
    (121, generate_prose(121, 12_000)),
]
DROPPED_ROWS_BY_STAGE = {
    "quality": [*enumerate(EDGE_CASE_TEXTS, 200), (None, None)],
    "near_duplicates": [
        CLEAN_ROWS[0],
        (300, CLEAN_ROWS[1][1].replace("a", "A")),
        (301, CLEAN_ROWS[2][1] + " And more."),
    ],
    "decontamination": [(400, f"{generate_prose(400, 100)} {QUESTION}")],
}


@pytest.mark.filterwarnings("ignore:The corpus cannot meet")
def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    remaining_rows = [
        *CLEAN_ROWS,
        *(
            row
            for dropped_rows in DROPPED_ROWS_BY_STAGE.values()
            for row in dropped_rows
        ),
    ]
    data_dir = write_corpus(tmp_path, remaining_rows, [(1, QUESTION), (None, None)])
    docs = original_df = read_documents(spark, data_dir)
    stages = dict(corpus_pipeline.STAGES)
    for stage_name, dropped_rows in DROPPED_ROWS_BY_STAGE.items():
        docs = materialize(stages[stage_name](spark, docs, data_dir))
        for row in dropped_rows:
            remaining_rows.remove(row)
        assert sorted(collect_sorted_rows(docs, "doc_id", "text"), key=str) == sorted(
            remaining_rows, key=str
        )

    sample_df = materialize(stages["mixing"](spark, docs, data_dir))
    assert sample_df.dtypes == original_df.dtypes and set(
        collect_sorted_rows(sample_df)
    ) < set(collect_sorted_rows(original_df))
    assert 0.25 * len(CLEAN_ROWS) < sample_df.count() < 0.9 * len(CLEAN_ROWS)

    report_df = stages["token_ids"](spark, sample_df, data_dir, f"{tmp_path}/store")
    assert collect_sorted_rows(report_df, "doc_id") == collect_sorted_rows(
        sample_df, "doc_id"
    )
    store = TokenStore(spark, f"{tmp_path}/store")
    tokenizer = load_tokenizer()
    assert all(
        tokenizer.decode(store.get(doc_id)[:-1]) == text
        for doc_id, text in collect_sorted_rows(sample_df, "doc_id", "text")
    )


def test_empty_corpus_produces_empty_store(spark, empty_corpus, tmp_path):
    assert corpus_pipeline.run(spark, empty_corpus, str(tmp_path)).collect() == []
    assert TokenStore(spark, str(tmp_path)).get(1) is None
