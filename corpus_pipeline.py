"""From raw documents to a token store: filter, deduplicate, decontaminate, mix and encode.

    python corpus_pipeline.py DATA_DIR STORE_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the previous stage's full
output. All but the last return unmodified rows of ``documents``, including extra columns regardless of their names.
Texts are never truncated, every column is nullable, and empty input produces empty output.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from barmart.llm.decontamination import drop_contaminated
from barmart.llm.documents import stage
from barmart.llm.jaccard_join import drop_near_duplicates
from barmart.llm.mixing import fit_mixture, with_tokens_and_topic
from barmart.llm.quality import drop_low_quality
from barmart.llm.queries import read_benchmark, read_documents
from barmart.llm.token_store import TokenStore, write_token_store
from barmart.scratch import release, new_scratch_folder
from barmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and incompressible texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact and near duplicates.

    Ties are broken by a hash of the text. Each row with no words forms its own group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Rows without text are kept, and duplicates get the same result."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing the source and language distributions.

    Null counts as a separate source or language. Rows without text have zero weight, and duplicate rows share
    one sampling decision.
    """
    packed_df = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("row")
    )
    annotated_df = stage(with_tokens_and_topic(packed_df).drop("text"))
    return (
        fit_mixture(annotated_df).sample(annotated_df).filter("sampled").select("row.*")
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids (to scratch space by default) and return per-row checksums of the stored data.

    A row without text is encoded as just the end-of-text id. Rows with duplicate ids are all stored, and null ids
    sort last.
    """
    return write_token_store(
        docs, store_dir or new_scratch_folder(spark, "tokens")
    ).checksums()


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, (_, encode) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, transform in filter_stages:
        docs, previous_docs = stage(transform(spark, docs, sf_dir)), docs
        release(previous_docs)
    checksums_df = encode(spark, docs, sf_dir, store_dir)
    release(docs)
    return checksums_df


def main() -> None:
    """Run the pipeline from the command line and print the token store's manifest."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store_dir", help="a new folder for the token store")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data_dir, args.store_dir)
    print(json.dumps(TokenStore(spark, args.store_dir).manifest))


if __name__ == "__main__":
    main()
