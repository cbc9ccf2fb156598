"""Order-dependent operators that avoid processing an entire group in a single task.

A standard window function sorts all rows of a group in one partition. These operators either drop rows before the
shuffle or split each group into blocks, process them independently, and exchange only one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.operators.joins import join_null_safe, lookup_join, stage_lookup
from playerpulse.workspace import checkpoint

_TOP_K_SALTS = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group under a total order, with a 1-based rank in ``rank_col``.

    For ``k`` up to the window group limit threshold, Spark shuffles only each task's top ``k`` rows per group.
    Above it, a salted pass reduces the group sizes first.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_SALTS)))
    return take_top_k(df, *keys)


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column | None,
    columns: Mapping[str, str],
) -> DataFrame:
    """For each ``{name: source}``, add the sum of ``source`` over the group's preceding rows (0 for the first row).

    ``order_by`` must be unique within a group, and ``block`` must be non-decreasing in ``order_by``. Pass ``None``
    for ``block`` only when the group size is bounded.
    """
    summed = _with_preceding_aggregate(
        df, keys, order_by, block, columns, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )
    return summed.fillna(0, list(columns))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column | None,
    columns: Mapping[str, str],
) -> DataFrame:
    """Like ``with_preceding_sum``, but for the maximum. Forward-fills a struct whose first field is ``order_by``."""
    return _with_preceding_aggregate(
        df, keys, order_by, block, columns, F.max, F.greatest
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``block`` column of evenly sized range partitions, for sort keys with no natural buckets.

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same blocks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    block_width: float | None,
    rank_col: str,
) -> DataFrame:
    """Add each row's 1-based rank within its group by ascending ``value``. Nulls come first and ties share a rank.

    Only distinct values are sorted, in blocks of ``block_width``; pass ``None`` if cardinality is low. Ranks for
    heavily tied values are broadcast, so those rows are never shuffled into a single task.
    """
    with_value = df.withColumn("_value", value)
    block = None if block_width is None else F.floor(F.col("_value") / block_width)
    cumulative_counts = with_preceding_sum(
        with_value.groupBy(*keys, "_value").count(),
        keys,
        "_value",
        block,
        {"_lower": "count"},
    )
    ranks = cumulative_counts.select(
        *keys, "_value", (F.col("_lower") + 1).cast("int").alias(rank_col)
    )
    return lookup_join(
        with_value, stage_lookup(ranks), [*keys, "_value"], null_safe=True
    ).drop("_value")


def exact_median(
    df: DataFrame, key: str, value: Column, bucket_width: int
) -> DataFrame:
    """Compute the exact ``median`` of non-null integers per non-null key, averaging the middle two for even counts.

    A histogram with buckets of ``bucket_width`` locates the median buckets, and only their values are sorted.
    """
    values = df.select(
        key, value.alias("value"), F.floor(value / bucket_width).alias("bucket")
    ).filter(all_not_null(key, "value"))

    def contains_median(preceding_count: Column) -> Column:
        return (2 * preceding_count <= F.col("total")) & (
            2 * (preceding_count + F.col("count")) >= F.col("total")
        )

    histogram = with_preceding_sum(
        values.groupBy(key, "bucket").count(), [key], "bucket", None, {"below": "count"}
    )
    median_buckets = (
        histogram.withColumn("total", F.sum("count").over(Window.partitionBy(key)))
        .filter(contains_median(F.col("below")))
        .drop("count")
    )
    candidates = (
        lookup_join(values, checkpoint(median_buckets), [key, "bucket"])
        .groupBy(*median_buckets.columns, "value")
        .count()
    )
    return (
        with_preceding_sum(
            candidates, [key, "bucket"], "value", None, {"inside": "count"}
        )
        .filter(contains_median(F.col("below") + F.col("inside")))
        .groupBy(key)
        .agg(F.avg("value").alias("median"))
    )


def split_by_range(df: DataFrame, column: str, max_splits: int) -> list[DataFrame]:
    """Split a DataFrame into at most ``max_splits`` contiguous ranges of a non-null column, of roughly equal size."""
    if max_splits <= 1:
        return [df]
    quantiles = df.agg(
        F.percentile_approx(column, [i / max_splits for i in range(1, max_splits)])
    ).first()[0]
    splits = []
    for boundary in sorted(set(quantiles or ())):
        splits.append(df.filter(F.col(column) <= boundary))
        df = df.filter(F.col(column) > boundary)
    return [*splits, df]


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        aggregate(non_key_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column | None,
    columns: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_window_exprs(
        partition_cols: Sequence[str], sort_col: str
    ) -> dict[str, Column]:
        return {
            name: aggregate(source).over(
                _preceding_rows_window(partition_cols, sort_col)
            )
            for name, source in columns.items()
        }

    if block is None:
        return df.withColumns(build_window_exprs(keys, order_by))

    block_keys = [*keys, "_block"]
    with_block = df.withColumn("_block", block)
    block_aggregates = with_block.groupBy(*block_keys).agg(
        *[aggregate(source).alias(source) for source in columns.values()]
    )
    carry_cols = {name: f"_carried_{name}" for name in columns}
    preceding_aggregates = block_aggregates.select(
        *block_keys,
        *[
            column.alias(carry_cols[name])
            for name, column in build_window_exprs(keys, "_block").items()
        ],
    )
    return (
        join_null_safe(
            with_block.withColumns(build_window_exprs(block_keys, order_by)),
            preceding_aggregates,
            block_keys,
        )
        .withColumns(
            {name: combine(F.col(name), F.col(carry_cols[name])) for name in columns}
        )
        .drop("_block", *carry_cols.values())
    )


def _preceding_rows_window(partition_cols: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
