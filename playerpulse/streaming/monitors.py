"""Streaming aggregates over deliveries. Each review is counted once, no matter how late it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import is_late, review_day
from playerpulse.operators.deliveries import filter_language
from playerpulse.operators.scoring import Scorer
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    mean_score,
    build_measures,
    aggregate_by_game_name,
)
from playerpulse.schemas import LABELS, SCORED_LANGUAGE
from playerpulse.sources.tables import VersionedTable
from playerpulse.streaming.state import run_deduplicated_stream, running_totals
from playerpulse.workspace import stage


class GameSummary:
    """Review count, mean score and label counts per game name."""

    _MEASURES = ("n_reviews", *SCORE_MEASURES, *LABELS)

    def __init__(self, spark: SparkSession, folder: str):
        self._progress = f"{folder}/progress"
        # The table has only one row per game, so compact it on every micro-batch.
        self._totals = running_totals(
            spark, f"{folder}/summary", "game_name STRING", self._MEASURES, fold_every=1
        )

    def update(
        self,
        deliveries: DataFrame,
        games: DataFrame,
        scorer: Scorer,
        every: str | None = None,
    ) -> None:
        """Process a stream of deliveries. A review first delivered in an unscored language is never counted."""

        def process_batch(new_reviews: DataFrame, batch_id: int) -> None:
            # Stage first: a scorer may evaluate its input repeatedly, but streaming state must be updated only once.
            scored = scorer(stage(filter_language(new_reviews)))
            self._totals.add(
                aggregate_by_game_name(scored, games, [], self._MEASURES), batch_id
            )

        # Rows in other languages are still needed for deduplication. Null out their text to avoid shuffling it.
        text_to_score = F.when(
            F.col("language") == SCORED_LANGUAGE, F.col("review_text")
        )
        pruned = deliveries.withColumn("review_text", text_to_score)
        run_deduplicated_stream(
            pruned,
            ["appid", "language", "review_text"],
            self._progress,
            process_batch,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current summary."""
        total = F.col("n_reviews").alias("total")
        mean = mean_score().alias("avg_sentiment")
        return self._totals.read().select("game_name", total, mean, *LABELS)


class DailyVotes:
    """Review and vote counts per game and posting date. Late-arriving reviews update the day they were posted."""

    def __init__(self, spark: SparkSession, folder: str):
        self._progress = f"{folder}/progress"
        measures = ("n_reviews", "n_up", "n_down", "n_late")
        self._totals = running_totals(
            spark, f"{folder}/daily", "appid BIGINT, review_day DATE", measures
        )

    def update(self, deliveries: DataFrame, every: str | None = None) -> None:
        """Update the daily counts from a stream of deliveries."""

        def process_batch(new_reviews: DataFrame, batch_id: int) -> None:
            per_day = new_reviews.filter(all_not_null("appid", "review_day")).groupBy(
                "appid", "review_day"
            )
            counts = per_day.agg(
                *build_measures("n_reviews", "n_up", "n_down"),
                F.count_if("late").alias("n_late"),
            )
            self._totals.add(counts, batch_id)

        dated = deliveries.withColumns(
            {"review_day": review_day(), "late": is_late(F.col("fetched_at"))}
        )
        run_deduplicated_stream(
            dated,
            ["appid", "review_day", "voted_up", "late"],
            self._progress,
            process_batch,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._totals.read()


class BombAlerts:
    """Detects review bombing from each game's down votes in 24-hour windows that slide every six hours."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_down: int = 5,
        min_down_share: float = 0.75,
    ):
        self._progress = f"{folder}/progress"
        key_schema = "appid BIGINT, window_start TIMESTAMP_NTZ"
        self._windows = running_totals(
            spark, f"{folder}/windows", key_schema, ("n_votes", "n_down")
        )
        self._alerts = VersionedTable(spark, f"{folder}/alerts")
        self._min_down = min_down
        self._min_down_share = min_down_share

    def update(self, deliveries: DataFrame, every: str | None = None) -> None:
        """Process a stream of deliveries, raising alerts and retracting those that no longer meet the thresholds."""
        run_deduplicated_stream(
            deliveries,
            ["appid", "timestamp_created", "voted_up"],
            self._progress,
            self._add,
            every,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the active alerts, or those that were active prior to micro-batch ``before``."""
        published = self._alerts.latest(before)
        return (
            published.read()
            if published
            else self._flooded(self._windows.read().limit(0))
        )

    def _add(self, new_reviews: DataFrame, batch_id: int) -> None:
        window_start = F.window("timestamp_created", "24 hours", "6 hours")[
            "start"
        ].alias("window_start")
        windows = new_reviews.filter(all_not_null(*new_reviews.columns)).groupBy(
            "appid", window_start
        )
        updated_keys = self._windows.add(
            windows.agg(*build_measures("n_votes", "n_down")), batch_id
        ).select("appid", "window_start")
        unchanged = self.read(before=batch_id).join(
            updated_keys, updated_keys.columns, "left_anti"
        )
        recomputed = self._flooded(
            self._windows.read_keys(updated_keys, before=batch_id + 1)
        )
        self._alerts.publish(unchanged.unionByName(recomputed), batch_id)

    def _flooded(self, windows: DataFrame) -> DataFrame:
        n_down = F.col("n_down")
        n_votes = F.col("n_votes")
        alerts = windows.filter(
            (n_down >= self._min_down) & (n_down >= n_votes * self._min_down_share)
        )
        return alerts.withColumn("down_share", n_down / n_votes)
