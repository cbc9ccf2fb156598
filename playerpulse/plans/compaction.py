"""Small-file compaction for the store. Late-arriving reviews add a file to many old month partitions every day."""

import math
from collections import defaultdict
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.operators.joins import join_null_safe, lookup_join, stage_lookup
from playerpulse.operators.ordering import with_preceding_sum
from playerpulse.sources.store import ReviewStore

TARGET_FILE_BYTES = 128 * 2**20


def compact(store: ReviewStore, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Merge files under half the target size until each month has at most one such file. Rows are unchanged.

    Other files are left in place, so compaction is idempotent. Each pass writes a new table version, which
    becomes visible only once complete. Any base reviews are first rewritten into month partitions.
    """
    if store.has_base_reviews():
        store.rewrite_reviews(lambda reviews: reviews)
    while small_files_by_month := _find_small_files_by_month(store, target_bytes):
        paths = [
            path for file_sizes in small_files_by_month.values() for path in file_sizes
        ]
        files_per_month = {
            month: math.ceil(sum(file_sizes.values()) / target_bytes)
            for month, file_sizes in small_files_by_month.items()
        }
        store.replace_files(
            paths, _repartition_for_output(store.reviews_in(paths), files_per_month)
        )


def _find_small_files_by_month(
    store: ReviewStore, target_bytes: int
) -> dict[date | None, dict[str, int]]:
    small_file_rows = store.reviews_with_files().filter(
        F.col("file_size") < target_bytes // 2
    )
    sizes_by_month = defaultdict(dict)
    for month, path, size in (
        small_file_rows.select("review_month", "file_path", "file_size")
        .distinct()
        .collect()
    ):
        sizes_by_month[month][path] = size
    return {
        month: file_sizes
        for month, file_sizes in sizes_by_month.items()
        if len(file_sizes) > 1
    }


def _repartition_for_output(
    reviews: DataFrame, files_per_month: dict[date | None, int]
) -> DataFrame:
    """Range-partition each month evenly by game, one partition per output file. Large games are split by review id hash."""
    months = pa.table(
        {
            "review_month": pa.array(files_per_month, pa.date32()),
            "files": list(files_per_month.values()),
        }
    )
    month_offsets = with_preceding_sum(
        reviews.sparkSession.createDataFrame(months),
        [],
        "review_month",
        None,
        {"first": "files"},
    )
    game_counts = reviews.groupBy("review_month", "appid").count()
    game_ranges = with_preceding_sum(
        game_counts, ["review_month"], "appid", None, {"before": "count"}
    )
    game_ranges = game_ranges.withColumn(
        "total", F.sum("count").over(Window.partitionBy("review_month"))
    )

    row_offset = F.col("before") + F.pmod(F.xxhash64("review_id"), F.col("count"))
    partition_id = (
        F.col("first") + F.floor(row_offset * F.col("files") / F.col("total"))
    ).cast("int")
    range_lookup = stage_lookup(
        join_null_safe(game_ranges, month_offsets, ["review_month"])
    )
    joined = lookup_join(
        reviews, range_lookup, ["review_month", "appid"], null_safe=True
    )
    return joined.repartitionById(sum(files_per_month.values()), partition_id).select(
        *reviews.columns
    )
