"""Store a corpus as raw token ids in binary shards, with an index for constant-time document lookup.

A store is a directory containing:

- ``shards/N.bin``: raw little-endian token ids, sorted by ascending ``doc_id`` across all shards.
- ``index/N.mph``: for the keys that hash to partition N, an eight-byte length prefix, a minimal perfect hash function,
  and one ``SLOT_DTYPE`` record per key. The slot's fingerprint is used to reject keys that are not in the store.
- ``keys``: the keys as a Parquet table, since the index cannot enumerate them.
- ``manifest.json``: written last, so a store without it is incomplete.

Tasks access the binary files through pyarrow, so the directory must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    floor,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from barmart.llm.arrays import (
    to_binary_array,
    split_by_size,
    lengths_to_offsets,
    run_starts,
)
from barmart.llm.byte_bpe import ByteBpe, load_tokenizer
from barmart.llm.documents import (
    BLOCK_BYTES,
    doc_order,
    skew_join,
    stage,
    iter_text_blocks,
    sanitize_text,
)
from barmart.llm.perfect_hash import PerfectHash
from barmart.llm.words import Texts
from barmart.scratch import release
from barmart.session import default_task_count
from barmart.sources.files import Folder
from barmart.sources.task_files import TaskFileSystem

# ``offset`` is a document's token offset within its shard; ``start`` is its global token offset in the store.
LOCATION_COLUMNS = ("shard", "offset", "n_tokens", "start")
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)

_MANIFEST_FILE = "manifest.json"
_IDS_PER_READ = 1 << 20


class TokenStore:
    """Reader for a completed store. Documents are keyed by ``doc_id`` and ``copy``, which is 0 for unique ids."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.manifest = json.loads(folder.read_text(_MANIFEST_FILE))
        self._spark = spark
        self._path = path
        self._files = TaskFileSystem(folder.qualified_path())
        self._index_parts: dict[int, _IndexPartition] = {}

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every document."""
        return self._spark.read.parquet(f"{self._path}/keys")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Costs one slot read and one shard read."""
        key = f"{'' if doc_id is None else doc_id}#{copy}"
        part = zlib.crc32(key.encode()) % self.manifest["index_parts"]
        if part not in self._index_parts:
            self._index_parts[part] = _IndexPartition(self._files, part)
        _, slots = self._index_parts[part].find([key])
        return (
            _read_ids(self._files, slots, self.manifest["id_type"])
            if len(slots)
            else None
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return the ``LOCATION_COLUMNS`` for each key found, matching on ``doc_id`` and, if present, ``copy``."""
        fs = self._files

        def look_up_keys(
            part: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            index = _IndexPartition(fs, part[0].as_py())
            for batch in batches:
                matched_indices, slots = index.find(
                    batch["key"].to_numpy(zero_copy_only=False)
                )
                matched_keys = {
                    name: batch[name].take(matched_indices)
                    for name in ("doc_id", "copy")
                }
                yield pa.record_batch(
                    matched_keys
                    | {name: slots[name].astype(np.int64) for name in LOCATION_COLUMNS}
                )

        copy = col("copy") if "copy" in keys.columns else lit(0)
        lookup_keys = keys.select(
            col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy")
        )
        keys_by_part = _with_index_key(
            lookup_keys, self.manifest["index_parts"]
        ).groupBy("part")
        return keys_by_part.applyInArrow(
            look_up_keys,
            ", ".join(
                f"{name} bigint" for name in ("doc_id", "copy", *LOCATION_COLUMNS)
            ),
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Locate ``keys`` (all by default) and add their token ``ids`` as little-endian unsigned 32-bit integers."""
        fs = self._files
        id_type = self.manifest["id_type"]

        def fetch_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in split_by_size(
                    batch["n_tokens"].to_numpy(), _IDS_PER_READ
                ):
                    locations = {
                        name: batch[name][row_slice].to_numpy()
                        for name in LOCATION_COLUMNS
                    }
                    ids = _read_ids(fs, locations, id_type).astype("<u4")
                    yield batch[row_slice].append_column(
                        "ids",
                        to_binary_array(lengths_to_offsets(locations["n_tokens"]), ids),
                    )

        locations_df = self.locate(self.keys() if keys is None else keys)
        partitioned_df = locations_df.repartition(
            default_task_count(self._spark), floor(col("start") / _IDS_PER_READ)
        )
        return partitioned_df.sortWithinPartitions("start").mapInArrow(
            fetch_ids, f"{locations_df.schema.toDDL()}, ids binary"
        )

    def checksums(self) -> DataFrame:
        """Read every document through the index and return its ``start``, ``n_tokens`` and the CRC-32 of its ids."""
        return self.read().select(
            "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    keys_per_part: int = 1 << 16,
    shard_bytes: int = 512 << 20,
) -> TokenStore:
    """Tokenize every text, append ``end_id``, and write a store to ``path``, which must be empty.

    The corpus size is computed first, to choose enough shards to average at most ``shard_bytes`` of text each and
    reach full parallelism. Writes are atomic and a retried task rewrites the same file, so the job tolerates
    executor loss.

    Null and empty texts encode as just the end id, and long texts are never truncated. Every row is stored: rows with
    duplicate ids are ordered by text hash and numbered by ``copy``, and null ids sort last. An empty input produces
    an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    fs = TaskFileSystem(folder.qualified_path())
    tokenizer = load_tokenizer(tokenizer_path)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"

    doc_locations = stage(
        _write_shards(
            _partition_into_shards(docs, shard_bytes), fs, tokenizer, end_id, id_type
        )
    )
    n_docs, n_tokens = doc_locations.select(
        count("*"), coalesce(F.sum("n_tokens"), lit(0))
    ).first()
    n_parts = n_docs // keys_per_part + 1

    def write_index_partition(part: pa.Table) -> pa.Table:
        _IndexPartition.write(fs, part)
        return part.select(["doc_id", "copy"])

    entries_by_part = _with_index_key(
        _add_start_and_copy(doc_locations), n_parts
    ).groupBy("part")
    entries_by_part.applyInArrow(
        write_index_partition, "doc_id bigint, copy bigint"
    ).write.parquet(f"{path}/keys")
    release(doc_locations)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "index_parts": n_parts,
    }
    folder.add_text(_MANIFEST_FILE, json.dumps(manifest))
    return TokenStore(spark, path)


def _partition_into_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort the ids and texts into storage order, with one partition per shard."""
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    total_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        default_task_count(docs.sparkSession), total_bytes // shard_bytes + 1
    )
    # The order of identical rows is irrelevant, so salt with the input partition id to spread them across shards.
    texts = texts.withColumn("origin", spark_partition_id())
    sort_keys = [doc_order(), xxhash64("text")]
    return texts.repartitionByRange(
        n_shards, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)


def _write_shards(
    docs: DataFrame, fs: TaskFileSystem, tokenizer: Tokenizer, end_id: int, id_type: str
) -> DataFrame:
    """Return each document's shard, row, offset and token count. Evaluating the result writes the shard files."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        bpe = ByteBpe(tokenizer_broadcast.value)
        n_rows = n_ids = 0
        with fs.create(_shard_name(shard)) as stream:
            for batch in chain([first_batch], batches):
                for texts, doc_ids in iter_text_blocks(
                    batch["text"], batch["doc_id"], block_bytes=2 * BLOCK_BYTES
                ):
                    offsets, ids = _encode(texts, bpe, end_id, id_type)
                    stream.write(ids)
                    columns = {
                        "doc_id": doc_ids,
                        "shard": [shard] * len(texts),
                        "row": n_rows + np.arange(len(texts)),
                    }
                    yield pa.record_batch(
                        columns
                        | {"offset": n_ids + offsets[:-1], "n_tokens": np.diff(offsets)}
                    )
                    n_rows, n_ids = n_rows + len(texts), n_ids + len(ids)

    return docs.mapInArrow(
        write_shard,
        "doc_id bigint, shard bigint, row bigint, offset bigint, n_tokens bigint",
    )


def _add_start_and_copy(doc_locations: DataFrame) -> DataFrame:
    """Add each document's ``start`` and ``copy``. The running-total window only processes one row per shard."""
    shard_totals = doc_locations.groupBy("shard").agg(
        count("*").alias("rows"), F.sum("n_tokens").alias("ids")
    )
    prefix_sums = [
        F.sum(name).over(Window.orderBy("shard")) - col(name)
        for name in ("rows", "ids")
    ]
    entries = skew_join(
        doc_locations,
        shard_totals.select("shard", *prefix_sums).toDF(
            "shard", "rows_before", "ids_before"
        ),
        "shard",
    )
    entries = entries.withColumn("start", col("ids_before") + col("offset"))
    entries = entries.withColumns(
        {"row": col("rows_before") + col("row"), "place": doc_order()}
    )
    doc_id_stats = entries.groupBy("place").agg(
        F.min("row").alias("first_row"), count("*").alias("n")
    )
    with_first_row = skew_join(
        entries, doc_id_stats.filter(col("n") > 1), "place", "left"
    )
    return with_first_row.select(
        "doc_id",
        (col("row") - coalesce("first_row", "row")).alias("copy"),
        *LOCATION_COLUMNS,
    )


def _with_index_key(df: DataFrame, n_parts: int) -> DataFrame:
    key = concat_ws("#", coalesce(col("doc_id").cast("string"), lit("")), "copy")
    return df.withColumns({"key": key, "part": crc32(key) % n_parts})


def _encode(
    texts: Texts, bpe: ByteBpe, end_id: int, id_type: str
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a block of texts, appending ``end_id`` to each, and return the offsets and token ids."""
    offsets, indices, unique_pre_tokens = bpe.pre_tokens(texts)
    tokens = bpe.ids(unique_pre_tokens).take(indices)
    offsets = tokens.offsets.to_numpy()[offsets]
    ids = tokens.values.to_numpy().astype(id_type)
    return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)


class _IndexPartition:
    """A single index file. Only the hash function is kept in memory, and empty partitions have no file."""

    def __init__(self, fs: TaskFileSystem, part: int):
        self._files, self._name = fs, _index_name(part)
        self._function = PerfectHash.build(_hash_keys([]))
        self._slots_at = 0
        if fs.exists(self._name):
            with fs.open(self._name) as file:
                size = int.from_bytes(file.read(8), "little")
                self._function = PerfectHash.from_bytes(file.read(size))
                self._slots_at = 8 + size

    @staticmethod
    def write(fs: TaskFileSystem, part: pa.Table) -> None:
        digests = _hash_keys(part["key"].to_numpy())
        perfect_hash = PerfectHash.build(digests)
        slots = np.empty(len(digests), SLOT_DTYPE)
        slot_indices = perfect_hash.slots(digests)
        slots["fingerprint"][slot_indices] = digests[:, 0]
        for name in LOCATION_COLUMNS:
            slots[name][slot_indices] = part[name].to_numpy()
        serialized_hash = perfect_hash.to_bytes()
        with fs.create(_index_name(part["part"][0].as_py())) as stream:
            stream.write(
                len(serialized_hash).to_bytes(8, "little")
                + serialized_hash
                + slots.tobytes()
            )

    def find(self, keys: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and slots of the ``keys`` found in this partition."""
        digests = _hash_keys(keys)
        slot_indices = self._function.slots(digests)
        if not len(candidates := np.flatnonzero(slot_indices >= 0)):
            return candidates, np.empty(0, SLOT_DTYPE)
        first = slot_indices[candidates].min()
        last = slot_indices[candidates].max()
        with self._files.open(self._name) as file:
            data = file.read_at(
                (last - first + 1) * SLOT_DTYPE.itemsize,
                self._slots_at + first * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(data, SLOT_DTYPE)[slot_indices[candidates] - first]
        is_match = slots["fingerprint"] == digests[candidates, 0]
        return candidates[is_match], slots[is_match]


def _read_ids(
    fs: TaskFileSystem, locations: np.ndarray | dict, id_type: str
) -> np.ndarray:
    """Read and concatenate the token ids at ``locations``, coalescing reads of adjacent documents in a shard."""
    item_size = np.dtype(id_type).itemsize
    offsets = lengths_to_offsets(locations["n_tokens"])
    first_rows = np.flatnonzero(
        run_starts(locations["shard"], locations["offset"] - offsets[:-1])
    )
    chunks = []
    for first_row, length in zip(
        first_rows, np.diff(offsets[first_rows], append=offsets[-1])
    ):
        with fs.open(name := _shard_name(locations["shard"][first_row])) as file:
            chunks.append(
                file.read_at(
                    length * item_size, locations["offset"][first_row] * item_size
                )
            )
        if len(chunks[-1]) < length * item_size:
            raise OSError(f"{name} is shorter than its index says")
    return np.frombuffer(b"".join(chunks), id_type)


def _hash_keys(keys: Iterable[str]) -> np.ndarray:
    return np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys), "<u8"
    ).reshape(-1, 2)


def _shard_name(shard: int) -> str:
    return f"shards/{shard:08d}.bin"


def _index_name(part: int) -> str:
    return f"index/{part:08d}.mph"
