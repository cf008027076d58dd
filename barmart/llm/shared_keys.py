"""Find hash keys shared by multiple texts, optimized for the case where most keys are unique."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmart.llm.arrays import (
    to_binary_array,
    from_binary_array,
    duplicate_run_mask,
    run_starts,
)
from barmart.llm.documents import BLOCK_BYTES, iter_text_blocks, sanitize_text
from barmart.llm.words import Texts
from barmart.session import default_task_count

# Returns a block's 64-bit keys and, for each key, its owner id as a row of 64-bit words.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_BUCKET = 1 << 20


def find_shared_keys(
    docs: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return the (``key``, ``owner``) pairs for keys that have multiple owners or repeat within one text.

    A key with a single owner may also be returned if two different texts share that owner. Keys are shuffled as packed
    arrays, and the bucket count scales with ``expected_keys`` to keep bucket size constant. To avoid skew from hot
    keys, a block sends each key to its bucket only once; further occurrences are already known to be shared and are
    partitioned by owner instead.
    """
    n_tasks = default_task_count(docs.sparkSession)
    n_buckets = n_tasks * max(1, round(expected_keys / _KEYS_PER_BUCKET / n_tasks))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in iter_text_blocks(
                batch["text"].unique(), block_bytes=2 * BLOCK_BYTES
            ):
                yield _pack_by_bucket(*extract_keys(texts), n_buckets)

    texts_df = docs.select(sanitize_text().alias("text"))
    packed_df = texts_df.mapInArrow(
        pack_batches, "bucket int, keys binary, owners binary, known binary"
    )
    # Partition by id, since hash partitioning would give some tasks several times as many buckets as others.
    partitioned_df = packed_df.repartitionById(n_tasks, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "key bigint, owner binary"
    )


def _pack_by_bucket(
    keys: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    key_order = np.argsort(keys)
    is_first = run_starts(keys[key_order])
    known_shared = np.zeros(len(keys), bool)
    partition_keys = keys.copy()
    duplicate_indices = key_order[~is_first]
    known_shared[key_order[duplicate_run_mask(is_first)]] = True
    partition_keys[duplicate_indices] = owners[duplicate_indices, 0]
    bucket_ids = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))

    # A stable sort keeps each owner's entries contiguous, which improves shuffle compression.
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_starts(bucket_ids[order])), len(keys))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "keys": to_binary_array(offsets, keys[order]),
            "owners": to_binary_array(
                offsets * owners.shape[1], owners.take(order, axis=0).ravel()
            ),
            "known": to_binary_array(offsets, known_shared[order]),
        }
    )


def _find_shared_in_bucket(packs: pa.Table) -> pa.Table:
    keys = from_binary_array(packs["keys"], np.int64)[1]
    known_shared = from_binary_array(packs["known"], bool)[1]
    owners = from_binary_array(packs["owners"], np.uint64)[1].reshape(len(keys), -1)
    order = np.argsort(keys)
    order = order[duplicate_run_mask(run_starts(keys[order])) | known_shared[order]]

    # Deduplicate (key, owner) pairs so that copies of a text in different blocks do not count as sharing a key.
    order = order[np.lexsort((~known_shared[order], *owners[order].T, keys[order]))]
    order = order[run_starts(keys[order], *owners[order].T)]
    order = order[duplicate_run_mask(run_starts(keys[order])) | known_shared[order]]
    offsets = np.arange(len(order) + 1) * owners.shape[1]
    return pa.table(
        {"key": keys[order], "owner": to_binary_array(offsets, owners[order].ravel())}
    )
