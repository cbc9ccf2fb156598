"""Shuffle large numbers of short rows of small integers by packing them into one Spark row per batch and shard.

A job runs in a few passes, each over one shard range, so only that range's shuffle data is on disk at a time.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playerpulse.llm.batches import Columns, map_partitions
from playerpulse.llm.texts import utf8_bytes

PACKED_COLUMNS = ("heads", "extras", "wholes")
PACKED_SCHEMA = ", ".join(f"{name} binary" for name in PACKED_COLUMNS)
BLOCK_SCHEMA = f"shard int, piece int, kind int, {PACKED_SCHEMA}"

_SORT_COLUMNS = ("shard", "piece", "kind")

# Values below the short limit are encoded in two bytes, those below the medium limit in three, and others in eleven.
_SHORT_VALUE_LIMIT = 0xE000
_MEDIUM_VALUE_LIMIT = 2**21 - 1


@dataclass(frozen=True)
class ShardRange:
    """A range of ``size`` shards starting at ``first``, in a hash space split into ``n_shards`` equal shards."""

    first: int
    size: int
    n_shards: int

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard of each hash, whether or not it is in this range."""
        return ((hashes.view(np.uint64) >> 32) * self.n_shards >> 32).view(np.int64)

    def select(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and shards of the hashes in this range, sorted by shard."""
        start, end = (
            self._lowest_hash(shard) for shard in (self.first, self.first + self.size)
        )
        indices = np.flatnonzero(
            (hashes.view(np.uint64) >= start) & (hashes.view(np.uint64) <= end - 1)
        )
        shards = self.shards_of(hashes[indices])
        order = stable_argsort(shards)
        return indices[order], shards[order]

    def _lowest_hash(self, shard: int) -> int:
        return ((shard << 32) + self.n_shards - 1) // self.n_shards << 32


@dataclass(frozen=True)
class BlockRun:
    """Consecutive blocks with the same shard, piece and kind."""

    shard: int
    piece: int
    kind: int
    blocks: pa.RecordBatch

    def unpack(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded values of all blocks and each block's offsets."""
        return unpack(self.blocks)


def plan_shard_ranges(
    spark: SparkSession, n_rows: int, rows_per_shard: int, n_passes: int
) -> list[ShardRange]:
    """Return one range per pass, with shards small enough to fit in a task and numerous enough to use all cores."""
    shards_per_pass = max(
        math.ceil(n_rows / rows_per_shard / n_passes),
        spark.sparkContext.defaultParallelism,
    )
    return [
        ShardRange(i * shards_per_pass, shards_per_pass, n_passes * shards_per_pass)
        for i in range(n_passes)
    ]


def map_shards(
    blocks: DataFrame,
    shard_range: ShardRange,
    schema: str,
    func: Callable[[Iterator[BlockRun]], Iterable[Columns]],
) -> DataFrame:
    """Repartition to one task per shard in the range, and apply ``func`` to its blocks sorted by piece and kind."""

    def iter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockRun]:
        for batch in batches:
            sort_keys = [batch[name].to_numpy() for name in _SORT_COLUMNS]
            for start, end in itertools.pairwise(run_offsets(*sort_keys)):
                yield BlockRun(
                    *(int(key[start]) for key in sort_keys),
                    batch.slice(start, end - start),
                )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, shard_runs in itertools.groupby(
            iter_runs(batches), lambda run: run.shard
        ):
            yield from func(shard_runs)

    return map_partitions(
        blocks.repartitionById(shard_range.size, "shard").sortWithinPartitions(
            *_SORT_COLUMNS
        ),
        schema,
        process_partition,
    )


def to_blocks(
    rows: np.ndarray, shards: np.ndarray, kind: int, pieces: np.ndarray | None = None
) -> Columns:
    """Pack a matrix into ``BLOCK_SCHEMA`` columns, with one block per run of rows sharing a shard and piece."""
    pieces = np.zeros(len(rows), np.int32) if pieces is None else pieces
    offsets = run_offsets(shards, pieces)
    starts = offsets[:-1]
    sort_keys = {
        "shard": shards[starts],
        "piece": pieces[starts],
        "kind": np.full(len(starts), kind),
    }
    return {**sort_keys, **pack(rows.ravel(), offsets * rows.shape[1])}


def collect_values_by_kind(runs: Iterable[BlockRun]) -> dict[int, np.ndarray]:
    """Unpack the runs of one piece and concatenate their values by kind."""
    runs_by_kind = itertools.groupby(runs, lambda run: run.kind)
    return {
        kind: np.concatenate([run.unpack()[0] for run in group])
        for kind, group in runs_by_kind
    }


def pop_rows(
    values_by_kind: dict[int, np.ndarray], kind: int, width: int
) -> np.ndarray:
    """Remove one kind from a ``collect_values_by_kind`` result and return it as a possibly empty matrix."""
    return values_by_kind.pop(kind, np.empty(0, np.int64)).reshape(-1, width)


def pack(values: np.ndarray, offsets: np.ndarray) -> Columns:
    """Encode any 64-bit integers as ``PACKED_SCHEMA`` columns, with one row per pair of consecutive offsets."""
    overflow_indices = np.flatnonzero(values.view(np.uint64) >= _SHORT_VALUE_LIMIT)
    clipped = np.minimum(values[overflow_indices].view(np.uint64), _MEDIUM_VALUE_LIMIT)
    full_width_indices = overflow_indices[clipped == _MEDIUM_VALUE_LIMIT]
    prefixes = values.astype(np.uint16)
    prefixes[overflow_indices] = _SHORT_VALUE_LIMIT + (clipped >> 8)
    return {
        "heads": to_binary(prefixes, offsets),
        "extras": to_binary(
            clipped.astype(np.uint8), np.searchsorted(overflow_indices, offsets)
        ),
        "wholes": to_binary(
            values[full_width_indices], np.searchsorted(full_width_indices, offsets)
        ),
    }


def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``PACKED_SCHEMA`` columns into values and offsets."""
    (prefixes, offsets), (low_bytes, _), (full_width_bytes, _) = (
        utf8_bytes(batch[name]) for name in PACKED_COLUMNS
    )
    values = prefixes.view(np.uint16).astype(np.int64)
    overflow_indices = np.flatnonzero(prefixes.view(np.uint16) >= _SHORT_VALUE_LIMIT)
    overflow_values = (values[overflow_indices] - _SHORT_VALUE_LIMIT) << 8 | low_bytes
    overflow_values[overflow_values == _MEDIUM_VALUE_LIMIT] = full_width_bytes.view(
        np.int64
    )
    values[overflow_indices] = overflow_values
    return values, offsets // 2


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices for small, non-negative integers. NumPy sorts narrow dtypes in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split values at the offsets into a binary array. Spark copies binary in bulk but converts lists per element."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode all rows of a ``to_binary`` column into one flat array."""
    return utf8_bytes(column)[0].view(dtype)
