"""Review bombing detection: days on which a game's downvotes far exceed its rolling baseline.

Windows run over daily aggregates, so partition size is bounded by the number of days rather than reviews.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import review_day
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    merge_measures,
    mean_score,
    aggregate_reviews,
)


@dataclass(frozen=True)
class OutlierTest:
    """Thresholds for flagging a day: at least ``min_down`` downvotes and a trailing z-score above ``min_z``."""

    baseline_days: int = 28
    min_down: int = 5
    min_z: float = 3.0


def review_bomb_days(
    reviews: DataFrame, config: OutlierTest = OutlierTest()
) -> DataFrame:
    """Return each game's flagged days with their baseline statistics."""
    daily_stats = _flag_outlier_days(
        reviews.filter(all_not_null("timestamp_created")), config, ()
    )
    return daily_stats.filter("flagged").select(
        "appid",
        "review_day",
        "n_reviews",
        "n_down",
        "baseline_mean",
        "baseline_sd",
        "z_score",
    )


def review_bomb_episodes(
    reviews: DataFrame, config: OutlierTest = OutlierTest(), max_gap: int = 3
) -> DataFrame:
    """Group flagged days at most ``max_gap`` days apart into episodes, with mean scores within and excluding each."""
    game_window = Window.partitionBy("appid")
    flagged_day = F.when(F.col("flagged"), F.col("day_no"))
    daily_stats = _flag_outlier_days(reviews, config, SCORE_MEASURES).withColumns(
        {
            "game_count": F.sum("n_scored").over(game_window),
            "game_sum": F.sum("score_sum").over(game_window),
            "last_flag": F.max(flagged_day).over(
                _daily_window().rangeBetween(-max_gap, -1)
            ),
            "next_flag": F.min(flagged_day).over(
                _daily_window().rangeBetween(1, max_gap)
            ),
        }
    )
    starts_episode = F.col("flagged") & F.col("last_flag").isNull()
    within_episode = F.col("next_flag") - F.col("last_flag") <= max_gap
    means = {
        "avg_inside": mean_score(),
        "avg_without": mean_score(
            F.col("game_sum") - F.col("score_sum"),
            F.col("game_count") - F.col("n_scored"),
        ),
        "avg_overall": mean_score("game_sum", "game_count"),
    }
    return (
        daily_stats.withColumn(
            "episode", F.count_if(starts_episode).over(_daily_window())
        )
        .filter(F.col("flagged") | within_episode)
        .groupBy("appid", "episode", "game_count", "game_sum")
        .agg(
            F.min("review_day").alias("first_day"),
            F.max("review_day").alias("last_day"),
            F.count_if("flagged").alias("flagged_days"),
            *merge_measures("n_reviews", "n_down", *SCORE_MEASURES),
        )
        .withColumns(means)
        .drop("episode", "game_count", "game_sum", *SCORE_MEASURES)
    )


def _flag_outlier_days(
    reviews: DataFrame, config: OutlierTest, measures: Sequence[str]
) -> DataFrame:
    """Return daily aggregates with their baseline and ``flagged``. Missing days count as zero in the baseline."""
    daily_totals = aggregate_reviews(
        reviews.filter(all_not_null("appid")).withColumn("review_day", review_day()),
        ["appid", "review_day"],
        ["n_reviews", "n_down", *measures],
    )
    n_days = config.baseline_days
    downvotes = F.col("n_down").cast("double")
    baseline_window = _daily_window().rangeBetween(-n_days, -1)
    rolling_sums = daily_totals.withColumn(
        "day_no", F.unix_date("review_day")
    ).withColumns(
        {
            "sum": F.coalesce(F.sum(downvotes).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(
                F.sum(downvotes * downvotes).over(baseline_window), F.lit(0)
            ),
            "age": F.col("day_no") - F.min("day_no").over(_daily_window()),
        }
    )
    # Scaling by n_days keeps deviation and variance integral, so a z-score of exactly 3 has no rounding error.
    scaled_deviation = n_days * downvotes - F.col("sum")
    scaled_stddev = F.sqrt(
        F.greatest(n_days * F.col("squares") - F.col("sum") ** 2, F.lit(0))
    )
    z_score = scaled_deviation / F.greatest(scaled_stddev, F.lit(n_days))
    is_outlier = (
        (F.col("age") >= n_days)
        & (downvotes >= config.min_down)
        & (z_score > config.min_z)
    )
    return rolling_sums.withColumns(
        {
            "baseline_mean": F.col("sum") / n_days,
            "baseline_sd": scaled_stddev / n_days,
            "z_score": z_score,
            "flagged": is_outlier,
        }
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy("appid").orderBy("day_no")
