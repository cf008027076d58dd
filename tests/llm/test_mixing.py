"""Test raking (iterative proportional fitting) against a NumPy reference and validate the resulting samples."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barmart.llm.mixing import SmoothedTarget, fit_mixture, with_tokens_and_topic
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    split_words,
)

TARGETS = {
    "source": {"web": 2, "books": 1, "unknown": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": SmoothedTarget(0),
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, n_docs = np.random.default_rng(5), 20_000
    source = rng.choice(np.array(["web", "books", None]), n_docs, p=[0.7, 0.15, 0.15])
    lang = np.where(
        rng.random(n_docs) < np.where(source == "web", 0.8, 0.5), "en", "de"
    )
    topic = rng.choice(2, n_docs, p=[0.6, 0.4])
    n_tokens = rng.integers(1, 200, n_docs)
    columns = {
        "doc_id": np.arange(n_docs),
        "source": source,
        "lang": lang,
        "topic": topic,
        "n_tokens": n_tokens,
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def mixture(corpus):
    return fit_mixture(corpus, TARGETS, token_share=0.25)


def test_sampling_rates_match_reference_raking(mixture):
    cells = mixture.cells.orderBy("key").collect()
    token_counts = np.array([cell.tokens for cell in cells], float).reshape(3, 2, 2)
    fitted_counts = token_counts.copy()
    for _ in range(100):
        for axis, target_shares in enumerate(
            ([0.25, 0.25, 0.5], [0.4, 0.6], [0.5, 0.5])
        ):
            marginal = fitted_counts.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted_counts *= (
                0.25
                * token_counts.sum()
                * np.reshape(target_shares, marginal.shape)
                / marginal
            )
    assert [cell.rate for cell in cells] == pytest.approx(
        (fitted_counts / token_counts).ravel(), rel=1e-3
    )
    assert mixture.sweeps > 1 and mixture.gap <= 1e-3


def test_sample_meets_targets_regardless_of_partitioning(corpus, mixture):
    sample = (
        mixture.sample(corpus).where("sampled").toPandas().fillna({"source": "unknown"})
    )
    for marginal in mixture.marginals().collect():
        sampled_tokens = sample.n_tokens[
            sample[marginal.dimension].astype(str) == marginal.value
        ].sum()
        assert marginal.expected_tokens == pytest.approx(
            marginal.target_tokens, rel=1e-3
        )
        assert sampled_tokens == pytest.approx(marginal.target_tokens, rel=0.08)
    resampled_df = mixture.sample(corpus.repartition(5)).where("sampled")
    assert {row.doc_id for row in resampled_df.collect()} == set(sample.doc_id)


def test_warns_on_infeasible_targets(corpus):
    with pytest.warns(UserWarning, match="cannot meet"):
        mixture = fit_mixture(corpus, {"source": {"books": 1, "absent": 5}})
    assert {cell.key[0]: cell.rate for cell in mixture.cells.collect()} == {
        "books": 1.0,
        "web": 0.0,
        "unknown": 0.0,
    }
    assert mixture.gap == pytest.approx(0.7, abs=0.02)


def test_null_token_counts_produce_empty_sample(corpus):
    null_counts_df = corpus.withColumn("n_tokens", lit(None).cast("bigint"))
    assert (
        fit_mixture(null_counts_df, {"lang": SmoothedTarget(0.5)})
        .sample(null_counts_df)
        .where("sampled")
        .isEmpty()
    )


def test_derives_token_counts_and_topics_from_words(spark):
    rows = [
        (1, "planets orbiting a star"),
        (2, "the orbiting planets"),
        *make_edge_case_rows(),
    ]
    results = collect_in_input_order(
        with_tokens_and_topic(create_documents_df(spark, rows)), "n_tokens", "topic"
    )
    assert [n_tokens for n_tokens, _ in results] == [
        len(split_words(text)) for _, text in rows
    ]
    assert results[0][1] == results[1][1] is not None
    assert results[2][1] is None
