"""An exact Jaccard similarity self-join over word shingles, using PartEnum signatures.

Each text becomes a set of 64-bit hashes of its ``shingle_words``-word n-grams, after ASCII lowercasing. A shorter
text is a single shingle. Identical sets are deduplicated up front. Most sets are pruned because their signatures are
unique; the remaining candidates are verified exactly, so there are no false negatives or false positives. Empty
signatures are too frequent to count, so a set that might match only on an empty signature is never pruned this way.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    substring,
    unhex,
    when,
)

from barmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
    splitmix64,
)
from barmart.llm.documents import (
    distinct_texts,
    doc_order,
    skew_join,
    stage,
    make_text_udf,
    text_key,
)
from barmart.llm.part_enum import PartEnum
from barmart.llm.shared_keys import find_shared_keys
from barmart.llm.verification import (
    SETS_PER_BLOCK,
    find_similar_pairs,
    find_similarity_components,
)
from barmart.llm.words import Texts, Words, hash_ngrams
from barmart.scratch import release


@dataclass(frozen=True)
class Similarity:
    """Similarity join settings: the match criteria and the number of sets per comparison block."""

    shingle_words: int = 5
    scheme: PartEnum = PartEnum(percent=80)
    block_sets: int = SETS_PER_BLOCK


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts that are null or have no words produce empty sets and match nothing. Long texts are not truncated. The
    similarity threshold is inclusive. Rows are matched on text regardless of id, and ``component_id`` is null if all
    ids in the component are null. Other columns are ignored.
    """
    rows = _assign_components(docs, similarity)
    component_ids = rows.groupBy("set_id").agg(F.min("doc_id").alias("component_id"))
    return skew_join(rows, component_ids, "set_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, with only the input columns.

    The row with the smallest id is kept, with ties broken by text hash. Exact duplicate rows are kept once.
    """
    key_cols = ["place", "text_key"]
    sort_key = doc_order().alias("place")
    canonical = (
        _assign_components(docs, similarity)
        .groupBy("set_id")
        .agg(F.min(struct(sort_key, "text_key")).alias("first"))
    )
    rows = docs.select(
        sort_key, text_key().alias("text_key"), struct("*").alias("row")
    ).dropDuplicates(key_cols)
    return rows.join(canonical.select("first.*"), key_cols, "left_semi").select("row.*")


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Group identical sets into equivalence classes, and return all matching class pairs and the class members.

    Each pair appears once, as ``class_id``, ``partner_id`` and ``similarity``. Members have ``doc_id``, ``class_id``
    (the smallest id in the class) and ``n_links``, the number of other rows that the row matches. Unlike the output
    of ``group_near_duplicates``, the pairs grow quadratically with the size of a near-duplicate cluster. Edge cases
    are handled as in that function.
    """
    rows = _rows(docs, similarity)
    nodes = _build_candidate_nodes(docs, rows, similarity)
    classes = stage(
        rows.groupBy("set_id").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("n_rows")
        )
    )
    endpoints = (
        nodes.select("node", "set_id")
        .join(classes, "set_id")
        .select("node", struct(*classes.columns))
    )
    edges = find_similar_pairs(nodes, similarity.scheme.percent, similarity.block_sets)
    edges = stage(
        edges.join(endpoints.toDF("node", "a"), "node").join(
            endpoints.toDF("partner", "b"), "partner"
        )
    )
    release(nodes)

    neighbors = edges.select("a.set_id", "b.n_rows").union(
        edges.select("b.set_id", "a.n_rows")
    )
    neighbor_counts = neighbors.groupBy("set_id").agg(F.sum("n_rows").alias("beyond"))
    n_links = col("n_rows") - 1 + coalesce("beyond", lit(0))
    members = skew_join(rows, classes.join(neighbor_counts, "set_id", "left"), "set_id")
    ids = array_sort(array("a.class_id", "b.class_id"))
    return (
        edges.select(
            ids[0].alias("class_id"), ids[1].alias("partner_id"), "similarity"
        ),
        members.select(
            "doc_id",
            "class_id",
            when(col("n_shingles") > 0, n_links).otherwise(0).alias("n_links"),
        ),
    )


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign the same ``set_id`` to all rows in a connected component."""
    rows = _rows(docs, similarity)
    nodes = _build_candidate_nodes(docs, rows, similarity)
    components = find_similarity_components(
        nodes, similarity.scheme.percent, similarity.block_sets
    )
    sets = nodes.select("node", "set_id")
    roots = (
        components.join(sets, "node")
        .join(sets.toDF("parent", "root_set"), "parent")
        .select("set_id", "root_set")
    )
    grouped = stage(
        skew_join(rows, roots, "set_id", "left").withColumn(
            "set_id", coalesce("root_set", "set_id")
        )
    )
    release(rows, nodes, components)
    return grouped


def _rows(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``n_shingles``, ``set_id`` and ``sparse`` flag.

    The ``set_id`` of an empty set is derived from the text key and document id, so empty sets are not all grouped
    together. A set is ``sparse`` if it probes an empty signature.
    """

    def summarize_sets(texts: Texts) -> dict:
        offsets, elements = _shingle_sets(texts, similarity.shingle_words)
        is_sparse = np.zeros(len(texts), bool)
        is_sparse[
            similarity.scheme.sparse_sets(
                similarity.scheme.signatures(offsets, elements)
            )
        ] = True
        return {
            "id": _hash_sets(offsets, elements),
            "size": np.diff(offsets),
            "sparse": is_sparse,
        }

    set_summary = make_text_udf(
        lambda: summarize_sets, "id binary, size bigint, sparse boolean"
    )("text")
    rows = docs.select("doc_id", text_key().alias("text_key"), set_summary.alias("set"))
    fallback_id = unhex(
        md5(concat("text_key", doc_order().cast("string").cast("binary")))
    )
    set_id = (
        when(col("set.size") > 0, col("set.id")).otherwise(fallback_id).alias("set_id")
    )
    return stage(
        rows.select(
            "doc_id",
            "text_key",
            col("set.size").alias("n_shingles"),
            set_id,
            "set.sparse",
        )
    )


def _build_candidate_nodes(
    docs: DataFrame, rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct sets that may have a match, each with a node id and its probe signatures."""

    def compute_signatures(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        sets = _shingle_sets(texts, similarity.shingle_words)
        signatures = similarity.scheme.signatures(*sets)
        id_prefixes = np.frombuffer(b"".join(_hash_sets(*sets)), np.uint64)[::2]
        return (
            signatures.keys[~signatures.empty],
            id_prefixes[signatures.owners()[~signatures.empty], None],
        )

    def select_probes(texts: Texts, shared_signatures: pa.Array) -> dict:
        sets = _shingle_sets(texts, similarity.shingle_words)
        signatures = similarity.scheme.signatures(*sets)
        keys = signatures.keys.view(np.int64)
        lookup_keys, lookup_counts = shared_signatures.flatten().flatten()
        frequencies = (
            lookup_counts.take(pc.index_in(keys, lookup_keys)).fill_null(1).to_numpy()
        )
        probes = similarity.scheme.probes(signatures, frequencies)
        counts = np.bincount(signatures.owners()[probes], minlength=len(texts))
        return {
            "elements": to_binary_array(*sets),
            "probes": to_list_array(lengths_to_offsets(counts), keys[probes]),
        }

    shared_keys = stage(
        find_shared_keys(
            docs, compute_signatures, rows.select(F.sum("n_shingles")).first()[0] or 0
        )
    )
    key_counts = stage(shared_keys.groupBy("key").count())
    keys_by_set = (
        shared_keys.join(key_counts, "key")
        .groupBy("owner")
        .agg(collect_list(struct("key", "count")).alias("shared"))
    )
    distinct_sets = rows.groupBy("set_id").agg(
        F.min("text_key").alias("text_key"),
        F.min("n_shingles").alias("size"),
        F.max("sparse").alias("sparse"),
    )
    candidates = distinct_sets.withColumn("owner", substring("set_id", 1, 8)).join(
        keys_by_set, "owner", "left"
    )
    candidates = candidates.filter(col("shared").isNotNull() | col("sparse"))
    candidates = candidates.withColumn("shared", coalesce("shared", array()))
    probe_col = make_text_udf(
        lambda: select_probes, "elements binary, probes array<bigint>"
    )("text", "shared")
    with_probes = candidates.join(distinct_texts(docs), "text_key").select(
        "set_id", "size", probe_col.alias("set")
    )
    nodes = with_probes.select("set_id", "size", "set.*").filter(
        array_size("probes") > 0
    )
    nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))
    release(shared_keys, key_counts)
    return nodes


def _shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted, distinct shingle hashes of each text."""
    words = Words(texts.lower())
    # Zero-pad each text so shingles do not cross document boundaries.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    shingles = splitmix64(
        hash_ngrams(hashes, width)[concat_ranges(padded_offsets[:-1], counts)]
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = run_starts(shingles, offsets_to_row_indices(offsets))
    return lengths_to_offsets(is_run_start)[offsets], shingles[is_run_start]


def _hash_sets(offsets: np.ndarray, elements: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(elements[start:end])
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
