"""Test the built-in reports on sample and empty corpora, and the contract shared by all operators."""

import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from barmart.llm import queries, statements
from barmart.llm.decontamination import find_contamination
from barmart.llm.line_dedup import drop_common_lines
from barmart.llm.lm_scoring import score_texts
from barmart.llm.mixing import SmoothedTarget, fit_mixture, with_tokens_and_topic
from barmart.llm.personal_data import find_personal_data
from barmart.llm.quality import assess_quality
from barmart.llm.substring_dedup import remove_repeats
from barmart.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    collect_in_input_order,
    write_corpus,
)

SQL_BY_QUERY = {
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.line_dedup: statements.LINE_DEDUP_SQL,
    queries.substring_dedup: statements.SUBSTRING_DEDUP_SQL,
}
# Expected columns after ``doc_id``; the type defaults to bigint when omitted.
EXPECTED_COLUMNS = {
    queries.token_counts: "n_bytes n_tokens over_limit:boolean",
    queries.benchmark_overlap: "n_words n_hit n_items items_sha256:string contaminated:boolean",
    queries.language_model_scores: "held_out:boolean n_tokens n_known train_tokens base_score:double score:double",
    queries.quality_verdicts: (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean kept:boolean"
    ),
    queries.near_duplicate_groups: "n_shingles component_id",
    queries.stored_token_ids: "start n_tokens ids_crc32",
    queries.personal_data: "n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.line_dedup: "n_lines n_dropped kept_sha256:string",
    queries.source_mixture: "source:string lang:string topic n_tokens keep_probability:double sampled:boolean",
    queries.substring_dedup: "n_words n_removed kept_sha256:string",
}


def mixed(docs):
    enriched_df = with_tokens_and_topic(docs)
    return fit_mixture(enriched_df, {"value": SmoothedTarget(1)}).sample(enriched_df)


OPERATORS = {
    "n_tokens": count_tokens,
    "n_hit": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "score": lambda docs: score_texts(docs, lit(False)),
    "kept": assess_quality,
    "spans": find_personal_data,
    "n_lines": drop_common_lines,
    "sampled": mixed,
    "n_removed": remove_repeats,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_dir), pa.table(connection.sql(SQL_BY_QUERY[query]))
        )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_corpus_produces_empty_report_with_expected_schema(
    spark, empty_corpus, query
):
    report_df = query(spark, empty_corpus)
    columns = " ".join(
        f"{name}:{dtype}".removesuffix(":bigint") for name, dtype in report_df.dtypes
    )
    assert (
        columns.startswith(f"doc_id {EXPECTED_COLUMNS[query]}")
        and report_df.collect() == []
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_extra_columns_pass_through_unless_output_name_conflicts(spark, result):
    extra_columns = {
        name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, result.upper()]
    }
    output_df = OPERATORS[result](
        create_documents_df(spark, [(1, "a few words"), (None, None)]).withColumns(
            extra_columns
        )
    )
    assert (
        collect_in_input_order(
            output_df, *[f"`{name}`" for name in CONFLICTING_COLUMN_NAMES]
        )
        == [("mine",) * len(CONFLICTING_COLUMN_NAMES)] * 2
    )
    assert [name for name in output_df.columns if name.lower() == result] == [result]


@pytest.mark.parametrize("query", [queries.line_dedup, queries.source_mixture])
def test_native_reports_run_no_python_on_executors(spark, empty_corpus, query, capsys):
    query(spark, empty_corpus).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)


def test_quality_filter_keeps_documents_labelled_high_quality(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    grouped_by_label = quality_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).groupBy("quality")
    retention_rates = dict(grouped_by_label.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[0] < retention_rates[1] == 1


def test_context_mixing_outperforms_unigram_model_on_held_out_documents(
    spark, sample_dir
):
    held_out_df = queries.language_model_scores(spark, sample_dir).where("held_out")
    score, base_score = held_out_df.select(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_pii_spans_are_ordered_by_offset(spark, tmp_path):
    # Both addresses are synthetic.
    (row,) = queries.personal_data(
        spark, write_corpus(tmp_path, [(1, "é 192.0.2.7 a[at]b.example")], [])
    ).collect()
    digest = spark.sql("SELECT sha2('ip:2:11', 256)").first()[0]
    assert tuple(row) == (1, 0, 1, 0, 0, digest, "ip:2:11,email:12:26")


def test_detects_pii_in_all_corpus_languages(spark, tmp_path):
    # All addresses and numbers are synthetic.
    kind_by_text = {
        "jane at example dot com": "email",
        "plus vier neun drei null fünf fünf fünf null eins null null": "phone",
        "juan arroba example punto es": "email",
        "un neuf deux point zéro point deux point sept": "ip",
    }
    texts = [*kind_by_text, "un point de plus, pas deux"]
    report_df = queries.personal_data(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [])
    )
    expected = [*(f"{kind}:0:{len(text)}" for text, kind in kind_by_text.items()), ""]
    assert [row.spans for row in report_df.orderBy("doc_id").collect()] == expected
