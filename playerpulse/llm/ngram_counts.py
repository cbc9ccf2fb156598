"""Exact counts of all repeated word n-grams in a corpus, up to a maximum length.

An n-gram is stored as a row of word codes in reverse order. Each token is shuffled once for all lengths, as the window
ending at that token. Windows are sharded by their shortest suffix that contains an infrequent word, so all occurrences
of that n-gram and its longer extensions are co-located without causing skew. N-grams consisting only of frequent words
are pre-aggregated in each batch, and only their partial counts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from playerpulse.llm import blocks
from playerpulse.llm.batches import Columns, map_partitions
from playerpulse.llm.texts import splitmix64_hash
from playerpulse.llm.weights import SortedHashes

# End-of-text sentinel, used as both a hash and a word code.
END_TOKEN = 0

_COUNTS_SCHEMA = f"length int, {blocks.PACKED_SCHEMA}"
_HASH_MULTIPLIER = 0x61C8864680B583EB


@dataclass(frozen=True)
class Counts:
    """N-grams of a single length with their counts. Bigrams also store the unigram count of their most recent word."""

    rows: np.ndarray
    length: int

    @staticmethod
    def width(length: int) -> int:
        return length + (2 if length == 2 else 1)

    @classmethod
    def of(cls, batch: pa.RecordBatch, length: int) -> "Counts":
        """Unpack the n-grams of the given length from a batch of ``count_repeated_ngrams`` output."""
        values, _ = blocks.unpack(batch.filter(batch["length"].to_numpy() == length))
        return cls(values.reshape(-1, cls.width(length)), length)

    @property
    def ngrams(self) -> np.ndarray:
        return self.rows[:, : self.length]

    @property
    def counts(self) -> np.ndarray:
        return self.rows[:, self.length]

    @property
    def word_counts(self) -> np.ndarray:
        return self.rows[:, self.length + 1]


def extend_keys(keys: np.ndarray | int, preceding_words: np.ndarray) -> np.ndarray:
    """Return the 64-bit keys of n-grams extended by one preceding word. The empty n-gram has key 0."""
    return splitmix64_hash((keys + _HASH_MULTIPLIER) ^ preceding_words)


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Compute the hash key of each n-gram row."""
    keys = np.zeros(len(ngrams), np.int64)
    for words in ngrams.T:
        keys = extend_keys(keys, words)
    return keys


def sliding_windows(codes: np.ndarray, length: int) -> np.ndarray:
    """Return a view of each token and its left context. An ``END_TOKEN`` in the context marks the start of the text."""
    padded = np.concatenate((np.full(length, END_TOKEN), codes))
    return np.lib.stride_tricks.sliding_window_view(padded, length)[1:, ::-1]


def gather_rows(
    view: np.ndarray, indices: np.ndarray, *extra_columns: np.ndarray
) -> np.ndarray:
    """Copy the selected rows into a matrix and append extra columns. NumPy gathers columns faster than short rows."""
    return np.column_stack([*(column[indices] for column in view.T), *extra_columns])


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the keys, returning each key's group id and the index of one representative per group."""
    group_ids, unique_keys = pd.factorize(keys)
    representatives = np.empty(len(unique_keys), np.int64)
    representatives[group_ids] = np.arange(len(keys))
    return group_ids, representatives


def count_repeated_ngrams(
    texts: DataFrame,
    max_length: int,
    frequent_counts: np.ndarray,
    shard_range: blocks.ShardRange,
) -> DataFrame:
    """Count the n-grams in ``shard_range`` that occur at least twice.

    ``texts`` holds packed word codes, with each text terminated by ``END_TOKEN``. Frequent words have the lowest codes,
    starting at ``END_TOKEN``, and ``frequent_counts`` holds their counts indexed by code.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _scatter(
                blocks.unpack(batch)[0], max_length, len(frequent_counts), shard_range
            )

    def count(runs: Iterator[blocks.BlockRun]) -> Iterator[Columns]:
        return _count_shard(
            blocks.collect_values_by_kind(runs), max_length, frequent_counts
        )

    return blocks.map_shards(
        map_partitions(texts, blocks.BLOCK_SCHEMA, scatter),
        shard_range,
        _COUNTS_SCHEMA,
        count,
    )


def _scatter(
    codes: np.ndarray, max_length: int, n_frequent: int, shard_range: blocks.ShardRange
) -> Iterator[Columns]:
    """Yield blocks of windows (kind = shortest length to count) and partial counts (kind = negated n-gram length)."""
    windows = sliding_windows(codes, max_length)
    positions = np.arange(len(codes))
    leading_words = codes
    keys = extend_keys(0, codes)
    for length in range(1, max_length + 1):
        is_frequent = leading_words.view(np.uint64) < n_frequent
        indices, shards = shard_range.select(keys)
        should_combine = is_frequent[indices]
        yield blocks.to_blocks(
            gather_rows(windows, positions[indices[~should_combine]]),
            shards[~should_combine],
            length,
        )

        indices = indices[should_combine]
        shards = shards[should_combine]
        group_ids, representatives = group_keys(keys[indices])
        partial_counts = gather_rows(
            windows[:, :length],
            positions[indices[representatives]],
            np.bincount(group_ids),
        )
        yield blocks.to_blocks(partial_counts, shards[representatives], -length)

        if length < max_length:
            extendable = np.flatnonzero(is_frequent)
            extendable = extendable[
                windows[:, length][positions[extendable]] != END_TOKEN
            ]
            positions = positions[extendable]
            leading_words = windows[:, length][positions]
            keys = extend_keys(keys[extendable], leading_words)


def _count_shard(
    by_kind: dict[int, np.ndarray], max_length: int, frequent_counts: np.ndarray
) -> Iterator[Columns]:
    """Count n-grams by increasing length, pruning windows with a unique suffix since no extension of it can repeat."""
    windows = np.empty((0, max_length), np.int64)
    keys = np.empty(0, np.int64)
    for length in range(1, max_length + 1):
        new_windows = blocks.pop_rows(by_kind, length, max_length)
        partial_counts = blocks.pop_rows(by_kind, -length, length + 1)
        keys = np.concatenate(
            (
                extend_keys(keys, windows[:, length - 1]),
                ngram_keys(new_windows[:, :length]),
            )
        )
        windows = np.concatenate((windows, new_windows))
        group_ids, representatives = group_keys(keys)
        counts = np.bincount(group_ids)
        repeated = counts > 1
        ngram_counts = np.column_stack(
            (
                windows.take(representatives[repeated], axis=0)[:, :length],
                counts[repeated],
            )
        )
        rows = np.concatenate((ngram_counts, _sum_repeated_counts(partial_counts)))
        if length == 1:
            unigrams = np.concatenate(
                (
                    ngram_counts,
                    np.column_stack((np.arange(len(frequent_counts)), frequent_counts)),
                )
            )
            word_counts = SortedHashes.of(*unigrams.T)
        elif length == 2:
            rows = np.column_stack((rows, word_counts.look_up(rows[:, 0])[1]))
        yield {
            "length": [length],
            **blocks.pack(rows.ravel(), np.array([0, rows.size])),
        }

        if length < max_length:
            extendable = np.flatnonzero(
                repeated[group_ids] & (windows[:, length] != END_TOKEN)
            )
            windows = windows.take(extendable, axis=0)
            keys = keys[extendable]


def _sum_repeated_counts(partial_counts: np.ndarray) -> np.ndarray:
    group_ids, representatives = group_keys(ngram_keys(partial_counts[:, :-1]))
    totals = partial_counts[representatives]
    totals[:, -1] = np.bincount(group_ids, partial_counts[:, -1])
    return totals[totals[:, -1] > 1]
