"""Join helpers that handle key skew and broadcast only data of measured or bounded size."""

import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.tallies import filter_frequent_groups
from playerpulse.workspace import checkpoint, stage_with_metrics

BROADCAST_ROWS_SETTING = "spark.playerpulse.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 * 2**20
HOT_KEYS = 10_000
MAX_PUSHED_KEYS = 1_000

# Bloom filter size in 64-bit words. Gives a false positive rate of about 2% at 30 million keys.
FILTER_WORDS = 2**22


@dataclass(frozen=True)
class Lookup:
    """A narrow, staged lookup table with its row count and whether it is small enough to broadcast."""

    rows: DataFrame
    count: int
    is_small: bool

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small. Use for joins without key skew."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast limits for row count and text bytes."""
    return _within_broadcast_limits(df, *df.agg(*_size_measures(df)).first())


def stage_lookup(df: DataFrame) -> Lookup:
    """Stage a narrow DataFrame for one or more joins, collecting size metrics during the write."""
    staged, (count, text_bytes) = stage_with_metrics(df, *_size_measures(df))
    return Lookup(staged, count, _within_broadcast_limits(df, count, text_bytes))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small. Use for joins without key skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a skewed fact table to a narrow lookup table that has one row per key.

    A small lookup is broadcast in full. For a large one, only the hot keys are broadcast: those with at least
    ``1 / HOT_KEYS`` of all fact rows, so there are at most ``HOT_KEYS``. The remaining keys use a shuffle join.
    """
    join = join_null_safe if null_safe else DataFrame.join
    keys = list(keys)
    is_small = lookup.is_small if isinstance(lookup, Lookup) else fits_broadcast(lookup)
    lookup = lookup.rows if isinstance(lookup, Lookup) else lookup
    if is_small:
        return join(facts, F.broadcast(lookup), keys, how)

    hot_key_counts = filter_frequent_groups(
        facts.groupBy(*keys).count(), "count", one_in=HOT_KEYS
    )
    hot_keys = F.broadcast(checkpoint(hot_key_counts.select(*keys)))
    hot_lookup = F.broadcast(join_null_safe(lookup, hot_keys, keys, "left_semi"))
    hot_joined = join(
        join_null_safe(facts, hot_keys, keys, "left_semi"), hot_lookup, keys, how
    )
    cold_joined = join(
        join_null_safe(facts, hot_keys, keys, "left_anti"), lookup, keys, how
    )
    return hot_joined.unionByName(cold_joined)


def frequency_lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Like an inner ``lookup_join`` on one string key, using the key frequencies in the lookup's ``frequency_col``.

    The most frequent keys are broadcast up to the size limit, so only fact rows with the remaining keys are shuffled.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key)

    capacity = _get_max_broadcast_rows(lookup)
    max_rare_bucket = -1
    is_short_key = F.octet_length(key) <= MAX_BROADCAST_TEXT_BYTES // max(capacity, 1)
    bucket = F.floor(4 * F.log2(F.col(frequency_col) + 1))
    for bucket_id, bucket_size in sorted(
        lookup.filter(is_short_key).groupBy(bucket).count().collect(), reverse=True
    ):
        capacity -= bucket_size
        if capacity < 0:
            max_rare_bucket = bucket_id
            break
    is_frequent = is_short_key & (bucket > max_rare_bucket)
    frequent_lookup = F.broadcast(lookup.filter(is_frequent))
    rare_joined = facts.join(frequent_lookup, key, "left_anti").join(
        lookup.filter(~is_frequent), key
    )
    return facts.join(frequent_lookup, key).unionByName(rare_joined)


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter of ``keys_df`` while scanning a large table. Callers must join to remove false positives.

    This lets a daily delivery be joined to the full history without shuffling it. Each key sets four bits in the
    filter, and at most ``FILTER_WORDS`` rows are broadcast regardless of the number of keys.
    """
    # Hashes depend on the data type, so cast the keys on both sides to the table's types.
    typed_keys = [
        f"try_cast({key} AS {table.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    word_index = F.expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return table.join(F.broadcast(bloom_filter), may_match, "left_semi")


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is among the distinct keys in ``keys_df``. Small key sets are pushed down to the scan."""
    values = [row[key] for row in keys_df.select(key).take(MAX_PUSHED_KEYS + 1)]
    if len(values) <= MAX_PUSHED_KEYS:
        return table.filter(F.col(key).isin(values))
    return lookup_join(table, keys_df.select(key), [key], "left_semi")


def _size_measures(df: DataFrame) -> list[Column]:
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return [F.count("*"), F.zeroifnull(F.sum(sum(lengths, F.lit(0).cast("long"))))]


def _get_max_broadcast_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def _within_broadcast_limits(df: DataFrame, count: int, text_bytes: int) -> bool:
    return (
        count <= _get_max_broadcast_rows(df) and text_bytes <= MAX_BROADCAST_TEXT_BYTES
    )
