"""The review store: a games dimension table, a reviews table, and the auxiliary tables written by load jobs."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerpulse import schemas
from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import review_month, utc_now
from playerpulse.operators.joins import (
    join_null_safe,
    prefilter_by_keys,
    union_by_name,
    stage_lookup,
)
from playerpulse.operators.ordering import first_per_key
from playerpulse.operators.scoring import Scorer
from playerpulse.operators.validation import is_invalid_game
from playerpulse.sources.tables import Table, VersionedTable
from playerpulse.workspace import stage_with_metrics

logger = logging.getLogger(__name__)

STORED_REVIEWS = f"{schemas.REVIEWS}, {schemas.PROVENANCE}, review_month DATE"
_PARTITION_BY = ("review_month",)


class ReviewStore:
    """Parquet tables under one root directory. Concurrent writers are not supported.

    Reviews are partitioned by month, range-partitioned into files by game, and sorted by label and game within each
    file, so filters on time, game or label skip most of the data. Inserts keep the first row stored for each id.
    Only new ids are inserted, so loads are idempotent and a failed load can be recovered by rerunning it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._games = self.table("games")
        self._reviews = VersionedTable(spark, f"{self.root}/reviews")

    def create(
        self, base_games: str | None = None, base_reviews: str | None = None
    ) -> "ReviewStore":
        """Create the tables if they do not exist.

        A store can be initialised from existing Parquet data, which is read in place and never copied or modified.
        """
        self._games.create(schemas.GAMES, base=base_games)
        if self._reviews.latest() is None:
            self._reviews.draft().create(STORED_REVIEWS, _PARTITION_BY, base_reviews)
        return self

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return self._games.exists()

    def table(self, name: str) -> Table:
        """Return a table under the store's root, such as a quarantine or report table."""
        return Table(self.spark, f"{self.root}/{name}")

    def games(self) -> DataFrame:
        """Return all stored games."""
        return self._games.read()

    def added_games(self) -> DataFrame:
        """Return the games that are not part of the base dataset."""
        return self._games.read_appended()

    def reviews(self) -> DataFrame:
        """Return all stored reviews, including their provenance columns."""
        return self._reviews.read()

    def reviews_with_files(self) -> DataFrame:
        """Return all stored reviews with the ``file_path`` and ``file_size`` metadata columns."""
        return self._reviews.current().read("file_path", "file_size")

    def reviews_in(self, files: Sequence[str]) -> DataFrame:
        """Return the reviews in the given files without opening any other file."""
        return (
            self._reviews.current()
            .read("file_path")
            .filter(F.col("file_path").isin(*files))
            .drop("file_path")
        )

    def has_base_reviews(self) -> bool:
        """Return whether any reviews are still read from the base dataset."""
        return self._reviews.current().base is not None

    def added_reviews(self) -> DataFrame:
        """Return the reviews ingested from a feed run or a delivery."""
        is_ingested = F.col("run_id").isNotNull() | F.col("arrival_no").isNotNull()
        return self._reviews.current().read_appended().filter(is_ingested)

    def insert_games(self, catalogue: DataFrame, order: str = "game_order") -> int:
        """Insert the first row by ``order`` for each new game id and return the number inserted.

        Nothing is written if there are no new games or if any of them fails validation.
        """
        deduplicated = first_per_key(catalogue, ["appid"], [order]).select(
            *schemas.column_types(schemas.GAMES)
        )
        new_games = deduplicated.join(self.games(), "appid", "left_anti")
        staged, (count, invalid_count) = stage_with_metrics(
            new_games, F.count("*"), F.count_if(is_invalid_game())
        )
        if invalid_count:
            raise ValueError(
                f"{invalid_count} new games lack an id or a name, or have too long a name or genre."
            )
        if count:
            self._games.append(staged)
        logger.info("Added %d games to %s.", count, self.root)
        return count

    def unseen(self, candidates: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return the first row by ``order`` for each id not yet stored. ``candidates`` must already be valid."""
        return deduplicate_new_reviews(candidates, self.reviews(), order)

    def append_reviews(
        self, new_reviews: DataFrame, scorer: Scorer | None = None
    ) -> int:
        """Append new, deduplicated reviews with an ingestion timestamp and return the row count.

        ``scorer`` runs last, so duplicates are never scored and the work is partitioned as evenly as the output files.
        """
        return self._append(new_reviews, new_reviews.count(), scorer)

    def insert_reviews(
        self, candidates: DataFrame, order: Sequence[str], scorer: Scorer | None = None
    ) -> int:
        """Insert the first row for each new id in the validated ``candidates`` and return the number inserted."""
        return self._append(
            *_deduplicate_new_with_count(candidates, self.reviews(), order), scorer
        )

    def rewrite_reviews(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to all reviews and write a new version, which becomes visible only once complete.

        Files written by the store are already partitioned and need no shuffle. Returns the written rows, including
        any columns added by ``transform``, which are not visible to other readers of the store.
        """
        current = self._reviews.current()
        draft = self._reviews.draft()
        df = transform(self.lay_out(current.read()) if current.base else current.read())
        _sort_for_files(df).write.partitionBy(*_PARTITION_BY).parquet(draft.path)
        draft.create(STORED_REVIEWS, _PARTITION_BY)
        return self.spark.read.schema(df.schema).parquet(draft.path)

    def replace_files(self, files: Sequence[str], df: DataFrame) -> None:
        """Write a version that replaces ``files`` with the already partitioned ``df``. Other files are read in place."""
        current = self._reviews.current()
        draft = self._reviews.draft()
        _sort_for_files(df).write.partitionBy(*_PARTITION_BY).parquet(draft.path)
        draft.succeed(current, files)

    def replace_reviews(self, reviews: DataFrame) -> None:
        """Upsert reviews by ``review_id``, rewriting only the files that contain a matching id."""
        ids = stage_lookup(reviews.select("review_id")).hinted()
        matched_files = (
            self.reviews_with_files()
            .join(ids, "review_id", "left_semi")
            .select("file_path")
            .distinct()
        )
        files = [file for (file,) in matched_files.collect()]
        unchanged = self.reviews_in(files).join(ids, "review_id", "left_anti")
        self.replace_files(
            files, self.lay_out(unchanged.unionByName(to_stored_schema(reviews)))
        )

    def check_unique_ids(self) -> None:
        """Raise if an ingested review has a duplicate id, which can only happen with concurrent writers."""
        ids = prefilter_by_keys(
            self.reviews().select("review_id"), self.added_reviews(), ["review_id"]
        )
        if (
            duplicate := ids.groupBy("review_id")
            .count()
            .filter(F.col("count") > 1)
            .first()
        ):
            raise RuntimeError(
                f"Review {duplicate['review_id']} is stored {duplicate['count']} times."
            )

    @staticmethod
    def lay_out(reviews: DataFrame) -> DataFrame:
        """Apply the stored schema and range-partition for writing. Including the id splits skewed games across files."""
        return to_stored_schema(reviews).repartitionByRange(
            *_PARTITION_BY, "appid", "review_id"
        )

    def _append(self, new_reviews: DataFrame, count: int, scorer: Scorer | None) -> int:
        if count:
            df = self.lay_out(new_reviews)
            self._reviews.current().append(
                _sort_for_files(scorer(df) if scorer else df)
            )
        logger.info("Added %d reviews to %s.", count, self.root)
        return count


def deduplicate_new_reviews(
    candidates: DataFrame, stored: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the first candidate for each ``review_id`` not in ``stored``. Reads only the id column of ``stored``."""
    return _deduplicate_new_with_count(candidates, stored, order)[0]


def select_new_review_keys(
    candidates: DataFrame, stored: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the ``review_id`` and ``order`` columns of ``deduplicate_new_reviews`` without reading review text."""
    existing_ids = prefilter_by_keys(
        stored.select("review_id"), candidates, ["review_id"]
    )
    # Existing ids have a null rank, so they sort before any candidate with the same id.
    all_keys = union_by_name(
        [candidates.select("review_id", *order, F.lit(1).alias("rank")), existing_ids]
    )
    return (
        first_per_key(all_keys, ["review_id"], ["rank", *order])
        .filter(all_not_null("rank"))
        .drop("rank")
    )


def _deduplicate_new_with_count(
    candidates: DataFrame, stored: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    new_keys = stage_lookup(select_new_review_keys(candidates, stored, order))
    matched = join_null_safe(
        candidates, new_keys.hinted(), ["review_id", *order], "left_semi"
    )
    staged, (count,) = stage_with_metrics(matched, F.count("*"))
    # A redelivered message has the same id and order values, so both copies match the join.
    return (
        staged.dropDuplicates(["review_id"]) if count > new_keys.count else staged
    ), new_keys.count


def to_stored_schema(reviews: DataFrame) -> DataFrame:
    """Conform reviews to the stored schema, adding ``ingested_at`` as the current time if the column is missing."""
    timestamped = (
        reviews
        if "ingested_at" in reviews.columns
        else reviews.withColumn("ingested_at", utc_now())
    )
    return timestamped.withColumn("review_month", review_month()).to(
        StructType.fromDDL(STORED_REVIEWS)
    )


def _sort_for_files(reviews: DataFrame) -> DataFrame:
    return reviews.sortWithinPartitions(
        *_PARTITION_BY, "sentiment_label", "appid", "timestamp_created"
    )
