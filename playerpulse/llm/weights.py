"""Sum model weights over the n-grams of each text, for models of any size.

The most frequent entries, up to a fixed limit, are broadcast as sorted hash arrays and summed during the scan.
The remaining keys are summed with a join. That join is not skewed, because the hot keys are broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.batches import to_list_array
from playerpulse.llm.texts import lengths_to_offsets
from playerpulse.workspace import stage

# 32 MB at 16 bytes per entry.
MAX_BROADCAST_ENTRIES = 2_000_000


@dataclass(frozen=True)
class SortedHashes:
    """Mapping from 64-bit hashes to values, stored as parallel arrays for binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashes":
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a found mask and each key's value (0 if missing). Searches in key order for CPU cache locality."""
        found = np.zeros(len(keys), bool)
        values = np.zeros(len(keys), self.values.dtype)
        if len(self.keys):
            order = np.argsort(keys)
            sorted_keys = keys[order]
            indices = np.searchsorted(self.keys, sorted_keys).clip(
                max=len(self.keys) - 1
            )
            hits = self.keys[indices] == sorted_keys
            found[order], values[order] = hits, np.where(hits, self.values[indices], 0)
        return found, values


@dataclass(frozen=True)
class WeightTable:
    """Weights by key, split into a broadcast ``head`` and an optional ``tail`` DataFrame of the remaining entries."""

    head: Broadcast[SortedHashes]
    tail: DataFrame | None

    @classmethod
    def of(cls, entries: DataFrame, max_broadcast_entries: int) -> "WeightTable":
        """Split stored ``(key, weight, uses)`` rows into head and tail using a histogram of ``uses``."""
        bucket = F.floor(4 * F.log2(F.col("uses") + 1))
        capacity = max_broadcast_entries
        max_tail_bucket = -1
        for bucket_id, bucket_size in sorted(
            entries.groupBy(bucket).count().collect(), reverse=True
        ):
            capacity -= bucket_size
            if capacity < 0:
                max_tail_bucket = bucket_id
                break
        head = (
            entries.filter(bucket > max_tail_bucket).select("key", "weight").toArrow()
        )
        head_lookup = SortedHashes.of(head["key"].to_numpy(), head["weight"].to_numpy())
        tail = (
            entries.filter(bucket <= max_tail_bucket).select("key", "weight")
            if max_tail_bucket >= 0
            else None
        )
        return cls(entries.sparkSession.sparkContext.broadcast(head_lookup), tail)


def group_keys_by_text(
    keys: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group keys into one list per text, the format expected by ``add_tail_weights``."""
    return to_list_array(
        keys[np.argsort(text_indices, kind="stable")],
        lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)),
    )


def add_tail_weights(df: DataFrame, tables: dict[str, WeightTable]) -> DataFrame:
    """Replace each named key column with the count (``found``) and total ``weight`` of matches in its table's tail.

    The input is staged once, so it should not contain text. Sums are computed per row, even if rows share an id.
    """
    staged = stage(df.withColumn("row_number", F.monotonically_increasing_id()))
    zero_totals = F.struct(
        F.lit(0).cast("long").alias("found"), F.lit(0.0).alias("weight")
    )
    result = staged.drop(*tables)
    for name, table in tables.items():
        if table.tail is None:
            result = result.withColumn(name, zero_totals)
            continue
        totals = (
            staged.select("row_number", F.explode(name).alias("key"))
            .join(table.tail, "key")
            .groupBy("row_number")
            .agg(
                F.struct(
                    F.count("*").alias("found"), F.sum("weight").alias("weight")
                ).alias(name)
            )
        )
        result = result.join(totals, "row_number", "left").withColumn(
            name, F.coalesce(name, zero_totals)
        )
    return result.drop("row_number")
