"""A change log of review text and votes. The store misses these changes because it keeps only first versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.text import digest
from playerpulse.operators.joins import union_by_name
from playerpulse.operators.ordering import (
    last_per_key,
    with_preceding_max,
    with_preceding_sum,
    with_range_blocks,
)
from playerpulse.sources.tables import VersionedTable
from playerpulse.streaming.runner import run_stream
from playerpulse.streaming.state import IncrementalTable
from playerpulse.workspace import checkpoint

EDITS_SCHEMA = """
    arrival_no BIGINT, review_id BIGINT, appid BIGINT, previous_arrival_no BIGINT, edit_no INT,
    text_changed BOOLEAN, old_vote BOOLEAN, new_vote BOOLEAN
"""
_LAST_VERSIONS_SCHEMA = "review_id BIGINT, arrival_no BIGINT, digest BINARY, voted_up BOOLEAN, n_edits BIGINT"


class EditLog:
    """Detects edits by comparing each delivery with the previous one for the same review, regardless of its age.

    A state table holds the latest version of each review, with its text hashed. Per-key streaming state would send
    every delivery of a review to one task, so deliveries are range-partitioned by arrival instead to avoid skew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._progress = f"{folder}/progress"
        self._log = VersionedTable(spark, f"{folder}/edits")
        self._last_versions = IncrementalTable(
            spark,
            f"{folder}/versions",
            _LAST_VERSIONS_SCHEMA,
            lambda df: last_per_key(df, ["review_id"], ["arrival_no"]),
        )

    def update(self, deliveries: DataFrame, every: str | None = None) -> None:
        """Process a stream of deliveries, appending each edit to the log exactly once."""
        versions = deliveries.filter(all_not_null("review_id")).select(
            "review_id",
            "arrival_no",
            "appid",
            digest(F.col("review_text")).alias("digest"),
            "voted_up",
        )
        run_stream(versions, self._progress, self._add, every)

    def read(self) -> DataFrame:
        """Return all edits logged so far."""
        edits = self._log.read_range()
        return self._spark.createDataFrame([], EDITS_SCHEMA) if edits is None else edits

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        state_df = self._last_versions.read_keys(
            batch_df.select("review_id").distinct(), before=batch_id
        )
        compared = checkpoint(_compare_with_previous(batch_df, state_df))
        self._log.publish(_number_edits(compared), batch_id)
        per_review = compared.groupBy("review_id")
        latest = per_review.agg(
            F.max("version").alias("version"), F.sum("n_edits").alias("n_edits")
        )
        self._last_versions.add(
            latest.select("review_id", "version.*", "n_edits"), batch_id
        )


def _compare_with_previous(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add each row's ``previous`` version. ``n_edits`` is 1 for an edit and the cumulative count for a state row."""
    df = with_range_blocks(
        union_by_name([batch_df, state_df]), ["review_id", "arrival_no"]
    )
    df = df.withColumn("version", F.struct("arrival_no", "digest", "voted_up"))
    text_changed = ~F.col("digest").eqNullSafe(F.col("previous.digest"))
    vote_changed = ~F.col("voted_up").eqNullSafe(F.col("previous.voted_up"))
    return (
        with_preceding_max(
            df, ["review_id"], "arrival_no", F.col("block"), {"previous": "version"}
        )
        .withColumns(
            {
                "text_changed": text_changed,
                "is_edit": all_not_null("previous") & (text_changed | vote_changed),
            }
        )
        .withColumn("n_edits", F.coalesce("n_edits", F.col("is_edit").cast("long")))
    )


def _number_edits(compared: DataFrame) -> DataFrame:
    edited = compared.filter(F.col("n_edits") > 0)
    numbered = with_preceding_sum(
        edited,
        ["review_id"],
        "arrival_no",
        F.col("block"),
        {"earlier_edits": "n_edits"},
    )
    return numbered.filter("is_edit").select(
        "arrival_no",
        "review_id",
        "appid",
        F.col("previous.arrival_no").alias("previous_arrival_no"),
        (F.col("earlier_edits") + 1).cast("int").alias("edit_no"),
        "text_changed",
        F.col("previous.voted_up").alias("old_vote"),
        F.col("voted_up").alias("new_vote"),
    )
