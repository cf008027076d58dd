"""Text likelihood scoring with a language model trained on the corpus itself."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    spark_partition_id,
    struct,
)

from barmart.llm.arrays import from_binary_array
from barmart.llm.context_mixing import (
    SHORT_TABLES,
    SLOT_SIZE,
    TABLES,
    NibbleStream,
    bit_odds,
    code_lengths,
    build_nibble_code,
    odds_by_cell,
)
from barmart.llm.context_shards import (
    train_shards,
    nibble_odds,
    shard_answers,
    slot_bits_for,
)
from barmart.llm.documents import (
    BLOCK_BYTES,
    MAX_DOC_ID,
    Kernel,
    stage,
    iter_text_blocks,
    make_text_udf,
    unpack_doc,
    sanitize_text,
)
from barmart.llm.unigrams import (
    PARTIAL_SCORE_SCHEMA,
    Tokens,
    count_unigrams,
    compute_partial_score,
)
from barmart.llm.words import Texts
from barmart.scratch import release, temporary_folder
from barmart.session import scoped_settings
from barmart.sources.files import Folder
from barmart.sources.task_files import TaskFileSystem

# Context mixing needs about 75 bytes of working memory per byte of text, excluding its tables.
_BLOCK_BYTES = BLOCK_BYTES // 2
# Tasks emit their counts in stripes of 2 ** _STRIPE_BITS slots.
_STRIPE_BITS = 10
_STRIPE_CELLS = SLOT_SIZE << _STRIPE_BITS
_STRIPE_COUNTS_SCHEMA = "stripe bigint, cells binary, counts binary"
_DOC_SCORE_SCHEMA = f"{PARTIAL_SCORE_SCHEMA}, n_bytes bigint"
# One task aggregates a stripe's counts for up to this much text. Larger corpora use two-stage aggregation.
_SHARE_BYTES = 32 << 30
# A table of this size has more slots than the nibble code has possible short contexts.
_SHORT_SLOT_BITS = 18
# Text bytes per scoring batch (wave), and limits on the number of batches and training passes.
# The limits are low because each batch reads all shards and each training pass reads all texts.
_WAVE_BYTES, _MOST_WAVES, _LEARNING_PASSES = 48 << 20, 8, 2
_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
# If every partition of the counts fits this threshold, Spark uses a shuffled hash join and avoids sorting rare tokens.
_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


@dataclass(frozen=True)
class _Model:
    """Model state broadcast to the scoring tasks. ``odds`` covers the first ``tables`` context tables."""

    frequent: pa.Table
    code: pa.Array
    odds: np.ndarray
    tables: int
    mixer_share: float
    per_count: float

    @cached_property
    def cell_odds(self) -> np.ndarray:
        """The odds in lookup layout, computed once per worker and reused by tasks that share its copy of the model."""
        return odds_by_cell(self.odds, self.tables)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    max_slot_bits: int | None = None,
    max_frequent: int = 1 << 17,
    backstop: float = 0.05,
) -> DataFrame:
    """Train on the texts that are not ``held_out``, and replace every row's ``text`` with its scores.

    ``score`` is the log10 probability of the text's tokens under context mixing, and ``bits_per_byte`` is the
    equivalent code length per byte. ``base_score`` is the log10 probability under a smoothed unigram model trained on
    ``train_tokens`` tokens, whose vocabulary covers ``n_known`` of the text's ``n_tokens``.

    Both models use every training text. The unigram table is unbounded, and only its ``max_frequent`` most frequent
    rows are broadcast. The long-context tables are also unbounded and are sharded. This requires a shuffle many times
    the size of the text, though only part of it is on disk at once. Setting ``max_slot_bits`` avoids that shuffle by
    broadcasting all tables with at most ``2 ** max_slot_bits`` slots each, at the cost of hash collisions between
    contexts. ``backstop`` is the interpolation weight of the probability derived from each token's exact count. With
    0, only the mixer contributes to the score.

    A null or empty text consists of just the end token, and long texts are not truncated. A null ``held_out`` is
    treated as true. Duplicate rows are each trained on and scored, and ids are ignored. Without training texts, every
    bit has probability 0.5. Output columns replace input columns with the same names.
    """
    if not 0 <= backstop < 1:
        raise ValueError("The backstop's share must be at least 0 and below 1")
    held_out = coalesce(held_out, lit(True))
    texts = docs.select(sanitize_text().alias("text"), (~held_out).alias("training"))
    unigrams = count_unigrams(texts, max_frequent)
    code = build_nibble_code(unigrams.frequent)
    n_tables, slot_bits_limit = (
        (SHORT_TABLES, _SHORT_SLOT_BITS)
        if max_slot_bits is None
        else (TABLES, max_slot_bits)
    )
    slot_bits = max(_STRIPE_BITS, min(slot_bits_limit, unigrams.n_bytes.bit_length()))
    n_salts = unigrams.n_bytes // _SHARE_BYTES + 1
    odds = _train_odds(
        texts.filter("training").select("text"), code, n_tables, slot_bits, n_salts
    )

    prob_per_count = backstop / max(unigrams.n_tokens - unigrams.n_distinct, 1)
    mixer_weight = 1 - prob_per_count * (unigrams.n_tokens - unigrams.n_distinct)
    model = docs.sparkSession.sparkContext.broadcast(
        _Model(unigrams.frequent, code, odds, n_tables, mixer_weight, prob_per_count)
    )
    doc = struct("*").withField("held_out", held_out).dropFields("text")
    packed = docs.select(doc.alias("doc"), "text")
    if n_tables < TABLES:
        scored_docs, partial_scores = _score_by_shards(packed, model, unigrams.counts)
    else:
        scored_docs, partial_scores = _score_by_broadcast(packed, model)

    with scoped_settings(docs.sparkSession, _HASH_JOIN_SETTINGS):
        rare_totals = stage(
            unigrams.rare_totals(
                partial_scores.select("row", "own.rare_tokens"), prob_per_count
            )
        )
    partial_score = col("own")
    log_counts, bits = (
        partial_score[name] + coalesce(name, lit(0.0))
        for name in ("log_counts", "bits")
    )
    result = struct(
        partial_score.n_tokens.alias("n_tokens"),
        (partial_score.n_known + coalesce("n_known", lit(0))).alias("n_known"),
        lit(unigrams.n_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - partial_score.n_tokens * unigrams.log_denominator()).alias(
            "base_score"
        ),
        (-bits * math.log10(2)).alias("score"),
        (bits / partial_score.n_bytes).alias("bits_per_byte"),
    )
    return unpack_doc(scored_docs.join(rare_totals, "row", "left"), result)


def _score_by_broadcast(
    docs: DataFrame, model: Broadcast
) -> tuple[DataFrame, DataFrame]:
    """Compute partial scores with a fully broadcast model.

    Returns two DataFrames keyed by ``row``: each ``doc`` with the sums from its partial score ``own``, and the
    complete partial scores including rare tokens.
    """
    score_udf = make_text_udf(
        lambda: _make_scoring_kernel(model.value), _DOC_SCORE_SCHEMA, _BLOCK_BYTES
    )
    partial_scores = stage(
        docs.select("doc", score_udf("text").alias("own")).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    return _drop_rare_tokens(partial_scores), partial_scores


def _score_by_shards(
    docs: DataFrame, model: Broadcast, unigram_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute partial scores like ``_score_by_broadcast``, but with sharded long-context tables.

    Blocks are materialized so that shard lookup results can be joined back to the block that requested them.
    Lookup requests and responses are many times larger than the text, so blocks are scored one batch at a time.
    """
    spark, code = docs.sparkSession, model.value.code

    def assign_block_id(texts: Texts, row_ids: pa.Array) -> dict:
        return {"block": pa.repeat(row_ids[0], len(texts))}

    block_id = make_text_udf(lambda: assign_block_id, "block bigint", _BLOCK_BYTES)(
        "text", "row"
    ).block
    indexed_docs = docs.withColumns(
        {"row": monotonically_increasing_id(), "training": ~col("doc.held_out")}
    )
    with scoped_settings(spark, _COMPRESSION_SETTINGS), temporary_folder(
        spark, "contexts"
    ) as folder:
        rows = stage(
            indexed_docs.select(
                "doc",
                "row",
                "training",
                block_id.alias("block"),
                sanitize_text().alias("text"),
            )
        )
        n_bytes = rows.select(F.sum(octet_length("text") + 1)).first()[0] or 0
        slot_bits = slot_bits_for(n_bytes)
        n_batches = min(_MOST_WAVES, n_bytes // _WAVE_BYTES + 1)
        shards = TaskFileSystem(Folder(spark, folder).qualified_path())
        n_passes = min(n_batches, _LEARNING_PASSES)
        common_contexts = train_shards(
            rows.select("text", "training"),
            code,
            slot_bits,
            shards,
            n_passes,
            unigram_counts,
        )
        batch_scores = [
            _score_batch(batch, model, slot_bits, shards, common_contexts)
            for batch in _split_into_batches(rows, n_batches)
        ]
        doc_metadata = stage(rows.select("doc", "row"))
    common_contexts.destroy()
    release(rows)
    partial_scores = reduce(lambda left, right: left.union(right), batch_scores)
    return doc_metadata.join(_drop_rare_tokens(partial_scores), "row"), partial_scores


def _drop_rare_tokens(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.withColumn("own", col("own").dropFields("rare_tokens"))


def _split_into_batches(rows: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split materialized rows into evenly sized block id ranges, so each scan can skip the other ranges' files."""
    block_id = col("block")
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        rows.select(block_id)
        .distinct()
        .agg(percentile_approx(block_id, quantiles))
        .first()[0]
        if quantiles
        else []
    )
    return [
        rows.filter((block_id > low) & (block_id <= high))
        for low, high in pairwise(sorted({-1, *bounds, MAX_DOC_ID}))
    ]


def _score_batch(
    rows: DataFrame,
    model: Broadcast,
    slot_bits: int,
    shards: TaskFileSystem,
    common_contexts: Broadcast,
) -> DataFrame:
    scorer = None

    def score_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
        nonlocal scorer
        scorer, is_training = (
            scorer or _make_scoring_kernel(model.value),
            texts["training"].to_numpy(),
        )
        scores = scorer(
            Texts.of(texts["text"]),
            lambda stream: nibble_odds(
                stream, is_training, responses, slot_bits, common_contexts
            ),
        )
        return pa.table({"row": texts["row"], **scores})

    # Use the same projection for shard lookups and scoring so Spark reuses one shuffle of the texts.
    blocks = rows.select("block", "row", "training", "text")
    responses = shard_answers(
        blocks, model.value.code, slot_bits, shards, common_contexts
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, f"row bigint, {_DOC_SCORE_SCHEMA}")
    )
    return stage(scores.select("row", struct("*").dropFields("row").alias("own")))


def _train_odds(
    texts: DataFrame, code: pa.Array, n_tables: int, slot_bits: int, n_salts: int
) -> np.ndarray:
    """Compute ``bit_odds`` for every slot of the first ``n_tables`` tables from counts over all ``texts``."""

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_tables, SLOT_SIZE << slot_bits), np.uint32)
        n_counted = 0
        for batch in batches:
            for (block,) in iter_text_blocks(batch["text"], block_bytes=_BLOCK_BYTES):
                stream = NibbleStream(Tokens.of(block), code)
                if (n_counted := n_counted + stream.offsets[-1]) > np.iinfo(
                    counts.dtype
                ).max:
                    counts = counts.astype(np.int64)
                for table, cells in zip(counts, stream.cells(slot_bits)):
                    np.add.at(table, cells, table.dtype.type(1))
        for stripe, cells in enumerate(counts.reshape(-1, _STRIPE_CELLS)):
            yield from _packed(stripe, cells)

    partial_counts = texts.mapInArrow(count_cells, _STRIPE_COUNTS_SCHEMA)
    if n_salts > 1:
        salted_groups = partial_counts.withColumn(
            "share", spark_partition_id() % n_salts
        ).groupBy("stripe", "share")
        partial_counts = salted_groups.applyInArrow(
            _stripe_counts, _STRIPE_COUNTS_SCHEMA
        )
    staged_odds = stage(
        partial_counts.groupBy("stripe").applyInArrow(
            _stripe_odds, "stripe bigint, odds binary"
        )
    )
    stripes = staged_odds.toArrow()
    release(staged_odds)
    odds = np.zeros((n_tables << slot_bits, SLOT_SIZE - 1), np.int8)
    by_stripe = odds.reshape(n_tables << slot_bits - _STRIPE_BITS, -1)
    by_stripe[stripes["stripe"].to_numpy()] = from_binary_array(
        stripes["odds"], np.int8
    )[1].reshape(-1, by_stripe.shape[1])
    return odds


def _stripe_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from _packed(key[0].as_py(), _sum_counts(batches))


def _stripe_odds(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"stripe": [key[0]], "odds": [bit_odds(_sum_counts(batches)).tobytes()]}
    )


def _packed(stripe: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield a stripe's counts as one sparse-encoded row, or nothing if they are all zero."""
    if len(nonzero_cells := np.flatnonzero(counts != 0)):
        packed = [
            [nonzero_cells.astype(np.uint16).tobytes()],
            [counts[nonzero_cells].astype(np.int64).tobytes()],
        ]
        yield pa.record_batch([[stripe], *packed], ["stripe", "cells", "counts"])


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(_STRIPE_CELLS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            from_binary_array(batch["cells"], np.uint16)[1],
            from_binary_array(batch["counts"], np.int64)[1],
        )
    return counts


def _make_scoring_kernel(model: _Model) -> Kernel:
    def score_block(
        texts: Texts,
        lookup_odds: Callable[[NibbleStream], Iterable[np.ndarray]] = lambda _: (),
    ) -> dict:
        tokens = Tokens.of(texts)
        stream = NibbleStream(tokens, model.code)
        bits = code_lengths(stream, model.cell_odds, lookup_odds(stream)) - math.log2(
            model.mixer_share
        )
        return compute_partial_score(tokens, bits, model.frequent, model.per_count) | {
            "n_bytes": stream.n_bytes
        }

    return score_block
