"""Long-context tables, which grow with the corpus and are therefore sharded instead of broadcast.

Counts from all texts are aggregated by shard, and each shard's odds are written to a file. A bounded cache of the most
frequent cells is broadcast to every task. Each block of texts deduplicates its cache misses and requests their odds
from the corresponding shards. Storage is sparse, so the slot space can be large. Most contexts occur only once.
Their odds depend only on whether that text is in the training set, and are not stored.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from barmart.llm.arrays import (
    to_binary_array,
    split_by_size,
    from_binary_array,
    duplicate_run_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
)
from barmart.llm.context_mixing import (
    SHORT_TABLES,
    TABLES,
    WORD_TABLE,
    NibbleStream,
    sparse_odds,
)
from barmart.llm.documents import BLOCK_BYTES, stage, iter_text_blocks
from barmart.llm.unigrams import Tokens, aggregate_token_counts
from barmart.llm.words import Texts
from barmart.scratch import release
from barmart.sources.task_files import TaskFileSystem

_LONG_TABLES = range(SHORT_TABLES, TABLES)
# Maximum bytes of text per shard of each table. A cell index within a shard is a 28-bit slot followed by a nibble.
_SHARD_BYTES = 4 << 20
_SLOT_BITS, _CELL_BITS = 28, 32
# Number of cell occurrences that a task buffers per table for map-side aggregation.
_GATHERED_USES = 4 << 20
_TRAINING_BLOCK_BYTES = BLOCK_BYTES // 4
# More shards mean smaller parts from each task. Small parts are packed and unpacked in batches of up to these sizes.
_PACKED_CELLS, _UNPACKED_BYTES = 1 << 15, 1 << 16
# A tally (an encoded count) has 32 bits, so larger counts are split across several entries.
_MAX_COUNT = (1 << 31) - 1
_SHARD_KEY_SCHEMA = "table bigint, shard bigint"
_SINGLETON_ODDS = sparse_odds(np.zeros(1, np.int64), np.ones(1, np.int64))[0]
# Safe as a sentinel because quantized log odds are never -128.
_MISSING_ODDS = np.uint32(0x80808080)
# The cache holds 16 MB per table and at most 512 KB per shard. Each entry ("seat") stores a cell and its odds.
_TABLE_SEAT_BITS, _SHARD_SEAT_BITS = 21, 16


def slot_bits_for(n_bytes: int) -> int:
    """Return a slot index width that gives at least 64 slots per byte of text, so that hash collisions are rare."""
    return _SLOT_BITS + (n_bytes // _SHARD_BYTES).bit_length()


def train_shards(
    texts: DataFrame,
    nibble_code: pa.Array,
    slot_bits: int,
    fs: TaskFileSystem,
    passes: int,
    totals: DataFrame | None = None,
) -> Broadcast:
    """Write to ``fs`` the odds of the cells used by any ``text``, estimated from the ``training`` rows.

    Each of the ``passes`` scans all texts and shuffles the counts for its subset of the shards. Returns the broadcast
    cache of frequent cells, which avoids most lookup requests. Pass the output of ``aggregate_token_counts`` as
    ``totals`` to avoid recomputing it.
    """
    totals = aggregate_token_counts(texts) if totals is None else totals
    n_shards = 1 << slot_bits - _SLOT_BITS
    seat_bits = _cache_index_bits(slot_bits)
    n_cached_shards = min(n_shards, 1 << _TABLE_SEAT_BITS - seat_bits)
    cache = np.full(
        (len(_LONG_TABLES), n_cached_shards + 1, 1 << seat_bits),
        _MISSING_ODDS,
        np.uint64,
    )
    # Split the shards of all tables as one sequence, so that a pass does not have to process every table.
    pass_offsets = np.arange(passes + 1) * len(_LONG_TABLES) * n_shards // passes
    for pass_index in range(passes):
        bounds = (
            pass_offsets[pass_index : pass_index + 2]
            - n_shards * np.arange(len(_LONG_TABLES))[:, None]
        ).clip(0, n_shards)
        shard_ranges = {
            table: range(low, high)
            for table, (low, high) in zip(_LONG_TABLES, bounds)
            if low < high
        }
        count_dfs = (
            [
                _count_word_cells(
                    totals, nibble_code, slot_bits, shard_ranges.pop(WORD_TABLE)
                )
            ]
            if WORD_TABLE in shard_ranges
            else []
        )
        if shard_ranges:
            count_dfs.append(_count_cells(texts, nibble_code, slot_bits, shard_ranges))
        shards = reduce(lambda left, right: left.union(right), count_dfs).groupBy(
            "table", "shard"
        )
        staged_df = stage(
            shards.applyInArrow(
                lambda shard: _write_shard(shard, fs, seat_bits),
                f"{_SHARD_KEY_SCHEMA}, seats binary",
            )
        )
        table, shard, cache_entries = (
            staged_df.filter(staged_df.shard < n_cached_shards).toArrow().columns
        )
        release(staged_df)
        cache_entries = from_binary_array(cache_entries, np.uint64)[1].reshape(
            -1, 1 << seat_bits
        )
        cache[table.to_numpy() - SHORT_TABLES, shard.to_numpy()] = cache_entries
    return texts.sparkSession.sparkContext.broadcast(cache)


def shard_answers(
    texts: DataFrame,
    nibble_code: pa.Array,
    slot_bits: int,
    fs: TaskFileSystem,
    cache: Broadcast | None = None,
) -> DataFrame:
    """Look up the ``odds`` that each ``block`` needs from each ``table`` and ``shard``, excluding ``cache`` hits."""

    def build_requests(block: pa.Table) -> pa.Table:
        stream = NibbleStream(Tokens.of(Texts.of(block["text"])), nibble_code)
        block_id = block["block"][0].as_py()
        cache_results = _lookup_cached_odds(stream, slot_bits, cache)
        return pa.concat_tables(
            _build_lookup_requests(block_id, table, cells)
            for table, _, _, cells in cache_results
        )

    def resolve_requests(requests: pa.Table) -> pa.Table:
        with fs.open(_shard_file_name(requests)) as file:
            cells, odds = _unpacked([file.read()])
        offsets, query_cells = from_binary_array(requests["cells"], np.uint32)
        odds_column = to_binary_array(offsets, _lookup_odds(cells, odds, query_cells))
        return requests.select(["block", "table", "shard"]).append_column(
            "odds", odds_column
        )

    requests_df = texts.groupBy("block").applyInArrow(
        build_requests, f"block bigint, {_SHARD_KEY_SCHEMA}, cells binary"
    )
    return requests_df.groupBy("table", "shard").applyInArrow(
        resolve_requests, f"block bigint, {_SHARD_KEY_SCHEMA}, odds binary"
    )


def nibble_odds(
    stream: NibbleStream,
    training: np.ndarray,
    responses: pa.Table,
    slot_bits: int,
    cache: Broadcast | None = None,
) -> Iterator[np.ndarray]:
    """Yield a block's per-nibble odds for each long table, given its ``shard_answers`` for the same ``cache``."""
    is_training = training.repeat(np.diff(stream.offsets))
    for table, odds, miss_indices, cells in _lookup_cached_odds(
        stream, slot_bits, cache
    ):
        fetched = from_binary_array(
            responses.filter(pc.field("table") == table).sort_by("shard")["odds"],
            np.uint32,
        )[1]
        fetched = _expand_unique_values(fetched, cells)
        odds[miss_indices] = np.where(
            fetched == _MISSING_ODDS,
            is_training.take(miss_indices) * _SINGLETON_ODDS,
            fetched,
        )
        yield odds


def _lookup_cached_odds(
    stream: NibbleStream, slot_bits: int, cache: Broadcast | None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each long table with its cached per-nibble odds, and the indices and cells of the cache misses."""
    for table, cells in zip(_LONG_TABLES, stream.cells(slot_bits, _LONG_TABLES)):
        entries = (
            cache.value[table - SHORT_TABLES]
            if cache
            else np.array([_MISSING_ODDS], np.uint64)
        )
        # Indices of uncached shards are clipped to the last entry, which is empty.
        odds, cached_cells = _split_uint64(
            entries.take(_cache_index(cells, _cache_index_bits(slot_bits)), mode="clip")
        )
        odds = odds.copy()
        miss_indices = np.flatnonzero(
            (cached_cells != _split_uint64(cells)[0]) | (odds == _MISSING_ODDS)
        )
        yield table, odds, miss_indices, cells.take(miss_indices)


def _cache_index_bits(slot_bits: int) -> int:
    """Return the index width of a shard's cache, which is always large enough for the cells of one slot."""
    return min(_SHARD_SEAT_BITS, max(4, _TABLE_SEAT_BITS - (slot_bits - _SLOT_BITS)))


def _cache_index(cells: np.ndarray, seat_bits: int) -> np.ndarray:
    indices = cells >> _CELL_BITS - seat_bits
    indices ^= cells.astype(np.uint8) & 15
    return indices


def _build_shard_cache(
    cells: np.ndarray, odds: np.ndarray, counts: np.ndarray, seat_bits: int
) -> np.ndarray:
    """Build a shard's direct-mapped cache, keeping the most frequent cell when indices collide."""
    indices = _cache_index(cells, seat_bits).astype(np.intp)
    max_counts = np.zeros(1 << seat_bits, counts.dtype)
    np.maximum.at(max_counts, indices, counts)
    most_frequent = np.flatnonzero(counts == max_counts.take(indices))
    entries = np.full(len(max_counts), _MISSING_ODDS, np.uint64)
    entries[indices[most_frequent]] = _pack_uint64(
        odds[most_frequent], cells[most_frequent]
    )
    return entries


def _count_cells(
    texts: DataFrame,
    nibble_code: pa.Array,
    slot_bits: int,
    shard_ranges: dict[int, range],
) -> DataFrame:
    """Count the cells in each table's ``shard_ranges``. A tally is twice the count, or 1 for held-out texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {}
        for batch in batches:
            for block, training in iter_text_blocks(
                batch["text"], batch["training"], block_bytes=_TRAINING_BLOCK_BYTES
            ):
                stream = NibbleStream(Tokens.of(block), nibble_code)
                is_training = training.to_numpy(zero_copy_only=False).repeat(
                    np.diff(stream.offsets)
                )
                for (table, shards), cells in zip(
                    shard_ranges.items(), stream.cells(slot_bits, shard_ranges)
                ):
                    in_range = (cells >= shards.start << _CELL_BITS) & (
                        cells < shards.stop << _CELL_BITS
                    )
                    cells <<= 1
                    cells |= is_training
                    buffers.setdefault(table, []).append(
                        cells if in_range.all() else cells.compress(in_range)
                    )
                    if sum(map(len, buffers[table])) >= _GATHERED_USES:
                        yield from _aggregate_cell_counts(
                            table, np.concatenate(buffers.pop(table))
                        )
        for table, cells in buffers.items():
            yield from _aggregate_cell_counts(table, np.concatenate(cells))

    return texts.mapInArrow(count_partition, f"{_SHARD_KEY_SCHEMA}, tallies binary")


def _count_word_cells(
    totals: DataFrame, nibble_code: pa.Array, slot_bits: int, shards: range
) -> DataFrame:
    """Like ``_count_cells``, for the word table. A token's cells are position-independent, so it is encoded once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _rebatch_words(batches):
            stream = NibbleStream(Tokens.apart(words["token"]), nibble_code)
            order, sorted_cells = _sort_cells(
                next(stream.cells(slot_bits, [WORD_TABLE]))
            )
            shard_slice = slice(
                *np.searchsorted(
                    sorted_cells,
                    [shards.start << _CELL_BITS, shards.stop << _CELL_BITS],
                )
            )
            runs, word_indices = _run_offsets(
                sorted_cells[shard_slice]
            ), offsets_to_row_indices(stream.offsets).take(order[shard_slice])
            cells, weights = sorted_cells[shard_slice].take(runs[:-1]), words.select(
                ["count", "lookups"]
            ).take(word_indices)
            counts, lookups = (
                np.diff(lengths_to_offsets(column.to_numpy()).take(runs))
                for column in weights.columns
            )
            held_out_cells = cells.compress(lookups > counts)
            yield from _pack_by_shard(
                WORD_TABLE, held_out_cells, np.ones_like(held_out_cells)
            )
            while (has_remaining := counts > 0).any():
                cells = cells.compress(has_remaining)
                counts = counts.compress(has_remaining)
                yield from _pack_by_shard(
                    WORD_TABLE, cells, 2 * np.minimum(counts, _MAX_COUNT)
                )
                counts -= _MAX_COUNT

    return totals.mapInArrow(count_partition, f"{_SHARD_KEY_SCHEMA}, tallies binary")


def _rebatch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split and merge batches into blocks of similar byte size, regardless of token length."""
    block, size = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["token"]).to_numpy() + 1
        for rows in split_by_size(sizes, _TRAINING_BLOCK_BYTES):
            block.append(batch[rows])
            if (size := size + sizes[rows].sum()) >= _TRAINING_BLOCK_BYTES:
                yield pa.Table.from_batches(block)
                block, size = [], 0
    if block:
        yield pa.Table.from_batches(block)


def _aggregate_cell_counts(
    table: int, occurrences: np.ndarray
) -> Iterator[pa.RecordBatch]:
    occurrences.sort()
    runs = _run_offsets(occurrences)
    occurrences = occurrences.take(runs[:-1])
    is_training = occurrences.astype(np.uint32) & 1
    tallies = np.diff(runs).astype(np.uint32) * is_training << 1 | is_training ^ 1
    occurrences >>= 1
    return _pack_by_shard(table, occurrences, tallies)


def _pack_by_shard(
    table: int, cells: np.ndarray, tallies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    cells, shards = _split_uint64(cells)
    offsets = _run_offsets(shards)
    shards = shards[offsets[:-1]].astype(np.int64)
    packed = []
    for parts in split_by_size(np.diff(offsets), _PACKED_CELLS):
        start = offsets[parts.start]
        end = offsets[parts.stop]
        packed += _packed(
            cells[start:end], tallies[start:end], (offsets[parts][1:] - start).tolist()
        )
    if packed:
        yield pa.record_batch(
            {"table": np.full_like(shards, table), "shard": shards, "tallies": packed}
        )


def _write_shard(shard: pa.Table, fs: TaskFileSystem, seat_bits: int) -> pa.Table:
    packed = shard["tallies"].to_numpy()
    sizes = pc.binary_length(shard["tallies"]).to_numpy()
    parts = (_unpacked(packed[rows]) for rows in split_by_size(sizes, _UNPACKED_BYTES))
    entries = np.concatenate([_pack_uint64(tallies, cells) for cells, tallies in parts])
    entries.sort()
    tallies, cells = _split_uint64(entries)
    # Slots that occur only once in training, or only in held-out texts, need no stored odds.
    tallies, cells = _split_uint64(
        entries.compress(duplicate_run_mask(run_starts(cells >> 4)) | (tallies > 2))
    )
    runs = _run_offsets(cells)
    cells, is_held_out = cells[runs[:-1]], tallies[runs[:-1]] == 1
    counts = np.diff(lengths_to_offsets(tallies >> 1).take(runs))
    odds = sparse_odds(cells, counts)
    stored_indices = np.flatnonzero(
        (counts > 0) & (odds != _SINGLETON_ODDS) | is_held_out & (odds != 0)
    )
    cells, odds, counts = (
        column.take(stored_indices) for column in (cells, odds, counts)
    )
    with fs.create(_shard_file_name(shard)) as file:
        file.write(_packed(cells, odds, cuts=[])[0])
    cache_entries = _build_shard_cache(cells, odds, counts, seat_bits)
    return shard.select(["table", "shard"])[:1].append_column(
        "seats", [[cache_entries.tobytes()]]
    )


def _build_lookup_requests(block: int, table: int, cells: np.ndarray) -> pa.Table:
    cells = np.sort(cells)
    cells = cells.compress(run_starts(cells))
    offsets = _run_offsets(cells >> _CELL_BITS)
    shards = cells[offsets[:-1]] >> _CELL_BITS
    return pa.table(
        {
            "block": np.full_like(shards, block),
            "table": np.full_like(shards, table),
            "shard": shards,
            "cells": to_binary_array(offsets, cells.astype(np.uint32)),
        }
    )


def _lookup_odds(
    cells: np.ndarray, odds: np.ndarray, query_cells: np.ndarray
) -> np.ndarray:
    """Look up ``query_cells`` in the sorted ``cells`` and return their ``odds``, or ``_MISSING_ODDS`` if absent."""
    # Cells are hashes, so their high bits locate them to within a few linear probes. This is faster than binary search.
    shift = _CELL_BITS - max(1, len(cells).bit_length())
    positions = lengths_to_offsets(np.bincount(cells >> shift)).take(
        query_cells >> shift, mode="clip"
    )
    cells = np.append(cells, ~np.uint32(0))
    pending = np.flatnonzero(cells.take(positions) < query_cells)
    while len(pending):
        positions[pending] = next_positions = positions.take(pending) + 1
        pending = pending.compress(
            cells.take(next_positions) < query_cells.take(pending)
        )
    return np.where(
        cells.take(positions) == query_cells,
        np.append(odds, _MISSING_ODDS).take(positions),
        _MISSING_ODDS,
    )


def _expand_unique_values(values: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the value of every cell, given the ``values`` of the sorted, distinct cells."""
    order, sorted_cells = _sort_cells(cells)
    expanded = np.empty(len(cells), values.dtype)
    expanded[order] = values.take(np.cumsum(run_starts(sorted_cells)) - 1)
    return expanded


def _sort_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``cells``, and the sorted cells."""
    # Sorting values is much faster than argsort, so pack the positions into the low bits. If that truncates the
    # cells, the result is nearly sorted and cheap to finish with argsort.
    position_bits = len(cells).bit_length()
    dropped_bits = max(0, int(cells.max(initial=0)).bit_length() + position_bits - 63)
    sorted_cells = cells >> dropped_bits << position_bits | np.arange(len(cells))
    sorted_cells.sort()
    order = sorted_cells & (1 << position_bits) - 1
    sorted_cells >>= position_bits
    if dropped_bits:
        order = order[np.argsort(cells[order], kind="stable")]
        sorted_cells = cells[order]
    return order, sorted_cells


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(run_starts(values), True))


def _split_uint64(values: np.ndarray) -> np.ndarray:
    """Return views of the low and high 32 bits of ``values``."""
    return values.view("<u4").reshape(-1, 2).T


def _pack_uint64(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.stack([low, high], axis=1).view("<u8").ravel()


def _shard_file_name(shard: pa.Table) -> str:
    return f"{shard['table'][0]}_{shard['shard'][0]}.odds"


def _packed(cells: np.ndarray, values: np.ndarray, cuts: list[int]) -> list[bytes]:
    """Compress sorted cells and their values into one part per shard. A new shard starts at each offset in ``cuts``.

    Delta encoding and byte shuffling improve the compression ratio.
    """
    columns = np.array([cells, values], "<u4")
    columns[0, 1:] -= cells[:-1]
    columns[0, cuts] = cells[cuts]
    planes = np.ascontiguousarray(
        columns.view(np.uint8).reshape(2, len(cells), 4).transpose(0, 2, 1)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(planes[:, :, start:end].ravel())
        for start, end in pairwise([0, *cuts, len(cells)])
    ]


def _unpacked(parts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress parts produced by ``_packed`` and return their concatenated cells and values."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.ndarray((2, 4, len(part) // 8), np.uint8, part)
        for part in map(decompress, parts)
    ]
    deltas, values = np.stack(
        np.concatenate(planes, axis=2).transpose(1, 0, 2), axis=2
    ).view("<u4")[:, :, 0]
    cells = np.cumsum(deltas, dtype=np.uint32)
    sizes = [part.shape[2] for part in planes]
    cells[sizes[0] :] -= cells[np.cumsum(sizes)[:-1] - 1].repeat(sizes[1:])
    return cells, values
