"""Incremental extraction using a per-game watermark on creation time, with counts of missed late-arriving reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from playerpulse.operators.tallies import merge_measures
from playerpulse.operators.validation import GROUP_KEY
from playerpulse.sources.tables import Table, VersionedTable
from playerpulse.workspace import checkpoint


def extract_after_watermark(
    deliveries: DataFrame, stored_reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Stage each batch's rows created after their game's watermark, and return metrics per batch and game.

    The first run initialises the watermarks from the stored reviews; later runs resume from the saved watermarks.
    A watermark is the running maximum over all rows of earlier batches, staged or not, so all batches can be
    processed in a single pass.
    """
    spark = deliveries.sparkSession
    staging = Table(spark, f"{output_dir}/staging")
    watermark_table = VersionedTable(spark, f"{output_dir}/marks")
    initial_watermarks = (
        watermark_table.read()
        if watermark_table.latest()
        else checkpoint(_watermark_per_game(stored_reviews, "timestamp_created"))
    )

    keyed_deliveries = deliveries.filter(all_not_null("review_id", "appid"))
    watermarks = checkpoint(_watermarks_per_batch(keyed_deliveries, initial_watermarks))
    is_after_watermark = all_not_null("timestamp_created") & F.coalesce(
        F.col("timestamp_created") > F.col("mark_before"), F.lit(True)
    )
    with_watermarks = lookup_join(
        keyed_deliveries, watermarks.select(*GROUP_KEY, "mark_before"), GROUP_KEY
    )

    # Write rows before watermarks. If the job fails between the two writes, a rerun only re-extracts the same rows.
    staging.add_missing(
        with_watermarks.filter(is_after_watermark).select(*deliveries.columns),
        ["arrival_no"],
    )
    watermark_table.publish(
        _watermark_per_game(
            union_by_name(
                [initial_watermarks, watermarks.withColumnRenamed("mark_after", "mark")]
            ),
            "mark",
        )
    )

    skipped = checkpoint(
        with_watermarks.filter(~is_after_watermark)
        .groupBy(*GROUP_KEY, "review_id")
        .agg(F.count("*").alias("n_passed"))
    )
    seen_ids = stored_reviews.select("review_id").union(
        staging.read().select("review_id")
    )
    candidate_ids = prefilter_by_keys(seen_ids, skipped, ["review_id"]).distinct()
    missed = skipped.join(candidate_ids, "review_id", "left_anti").select(
        *GROUP_KEY, F.lit(1).alias("n_missed")
    )
    skip_counts = (
        union_by_name([skipped, missed])
        .groupBy(*GROUP_KEY)
        .agg(*merge_measures("n_passed", "n_missed"))
    )
    return (
        watermarks.join(skip_counts, list(GROUP_KEY), "left")
        .fillna(0, ["n_passed", "n_missed"])
        .withColumn("n_taken", F.col("n_rows") - F.col("n_passed"))
        .select(
            *GROUP_KEY, "mark_before", "n_taken", "n_passed", "n_missed", "mark_after"
        )
    )


def _watermarks_per_batch(
    deliveries: DataFrame, initial_watermarks: DataFrame
) -> DataFrame:
    earlier_batches = (
        Window.partitionBy("appid")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deliveries.groupBy(*GROUP_KEY)
        .agg(F.count("*").alias("n_rows"), F.max("timestamp_created").alias("newest"))
        .join(initial_watermarks, "appid", "left")
        .withColumn(
            "mark_before", F.greatest("mark", F.max("newest").over(earlier_batches))
        )
        .select(
            *GROUP_KEY,
            "n_rows",
            "mark_before",
            F.greatest("mark_before", "newest").alias("mark_after"),
        )
    )


def _watermark_per_game(df: DataFrame, timestamp_col: str) -> DataFrame:
    return (
        df.filter(all_not_null("appid"))
        .groupBy("appid")
        .agg(F.max(timestamp_col).alias("mark"))
    )
