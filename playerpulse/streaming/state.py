"""Streaming state: review deduplication and tables that are updated incrementally by each micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.operators.joins import prefilter_by_keys, union_by_name
from playerpulse.operators.tallies import merge_measures
from playerpulse.schemas import column_types
from playerpulse.sources.tables import VersionedTable
from playerpulse.streaming.runner import run_stream

Merge = Callable[[DataFrame], DataFrame]

COMPACT_EVERY = 20


def run_deduplicated_stream(
    deliveries: DataFrame,
    columns: Sequence[str],
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Like ``run_stream``, but emit only the id and ``columns`` of each review's first row, in the batch it arrives in.

    The state is a cumulative delivery count per review. Counts above 1 are unioned with the batch's rows, and a review
    is new if all its deliveries are in the current batch. ``dropDuplicates`` would keep an arbitrary row and shuffle
    every duplicate. Duplicates can arrive arbitrarily late, so state never expires.
    """

    def write_new_reviews(rows_and_counts: DataFrame, batch_id: int) -> None:
        is_new = (F.count("row") == F.coalesce(F.max("so_far"), F.lit(1))).alias(
            "is_new"
        )
        first_rows = rows_and_counts.groupBy("review_id").agg(
            F.min_by("row", "arrival_no").alias("first"), is_new
        )
        write_batch(
            first_rows.filter("is_new").select("review_id", "first.*"), batch_id
        )

    rows = deliveries.filter(all_not_null("review_id")).select(
        "review_id", "arrival_no", F.struct(*columns).alias("row")
    )
    counts = (
        rows.groupBy("review_id")
        .agg(F.count("*").alias("so_far"))
        .filter(F.col("so_far") > 1)
    )
    run_stream(union_by_name([rows, counts]), checkpoint_dir, write_new_reviews, every)


class IncrementalTable:
    """A merge-on-read table that combines the increments of all micro-batches using ``merge``.

    A batch normally writes only its own increment, versioned by batch id, so replays are idempotent. Every
    ``fold_every`` batches the table is compacted into a full snapshot instead, which bounds the merge work on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge,
        fold_every: int = COMPACT_EVERY,
    ):
        self._empty = spark.createDataFrame([], schema).limit(0)
        self._folded = VersionedTable(spark, f"{path}/folded")
        self._increments = VersionedTable(spark, f"{path}/increments")
        self._merge = merge
        self._fold_every = fold_every

    def add(self, increment: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch and return the rows written, which include every key that the batch updated."""
        if (batch_id + 1) % self._fold_every:
            return self._increments.publish(increment, batch_id).read()
        return self._folded.publish(
            self._merge(union_by_name([*self._parts(batch_id), increment])), batch_id
        ).read()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its contents prior to batch ``before``."""
        return self._merge(union_by_name(self._parts(before)))

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but only for the given distinct ``keys``. Other rows are neither merged nor shuffled."""
        prefiltered = prefilter_by_keys(
            union_by_name(self._parts(before)), keys, keys.columns
        )
        return self._merge(prefiltered).join(keys, keys.columns, "left_semi")

    def _parts(self, before: int | None) -> list[DataFrame]:
        snapshot_id = self._folded.latest_version(before)
        parts = (
            self._folded.read_range(snapshot_id - 1, before),
            self._increments.read_range(snapshot_id, before),
        )
        return [self._empty, *(part for part in parts if part is not None)]


def running_totals(
    spark: SparkSession,
    path: str,
    key_schema: str,
    measures: Sequence[str],
    fold_every: int = COMPACT_EVERY,
) -> IncrementalTable:
    """Return an incremental table of additive measures, grouped by the columns in the DDL string ``key_schema``."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*column_types(key_schema)).agg(*merge_measures(*measures))

    schema = ", ".join([key_schema, *(f"{name} BIGINT" for name in measures)])
    return IncrementalTable(spark, path, schema, merge, fold_every)
