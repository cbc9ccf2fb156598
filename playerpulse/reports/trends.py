"""Sentiment trends over time for each game.

Windows run over a game's daily or monthly aggregates, so partition size is bounded by date range, not review volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.segments import assign_segments
from playerpulse.functions.times import review_day, review_month
from playerpulse.operators.joins import union_by_name
from playerpulse.operators.ordering import with_rank
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    merge_measures,
    mean_score,
    aggregate_reviews,
)
from playerpulse.workspace import checkpoint

_RANK_STEP = 0.001


def rolling_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute the daily, 30-day rolling and cumulative mean score for each game and day with reviews."""
    cumulative_window = Window.partitionBy("appid").orderBy(F.unix_date("review_day"))
    rolling_window = cumulative_window.rangeBetween(-29, 0)
    count = F.sum("n_scored")
    total = F.sum("score_sum")
    return _daily_scores(reviews).select(
        "appid",
        "review_day",
        F.col("n_scored").alias("n_day"),
        mean_score().alias("avg_day"),
        count.over(rolling_window).alias("n_30d"),
        mean_score(total.over(rolling_window), count.over(rolling_window)).alias(
            "avg_30d"
        ),
        mean_score(total.over(cumulative_window), count.over(cumulative_window)).alias(
            "avg_to_date"
        ),
    )


def monthly_sentiment_change(reviews: DataFrame) -> DataFrame:
    """Compute each game's month-over-month change in mean score, ranked within the month, largest drop first."""
    dated = _filter_dated_and_scored(reviews).withColumn("review_month", review_month())
    monthly = aggregate_reviews(dated, ["appid", "review_month"], SCORE_MEASURES)
    lagged = F.lag(F.struct("review_month", *SCORE_MEASURES)).over(
        Window.partitionBy("appid").orderBy("review_month")
    )
    prev_month = F.when(
        lagged["review_month"] == F.add_months("review_month", -1), lagged
    )

    # Using a common denominator takes only one division, so equal changes tie exactly.
    count = F.col("n_scored").cast("double")
    prev_count = F.col("previous.n_scored").cast("double")
    delta = mean_score(
        F.col("score_sum") * prev_count - F.col("previous.score_sum") * count,
        count * prev_count,
    )
    changes = checkpoint(
        monthly.withColumn("previous", prev_month).select(
            "appid",
            "review_month",
            "n_scored",
            mean_score().alias("avg_sentiment"),
            mean_score("previous.score_sum", "previous.n_scored").alias("previous_avg"),
            delta.alias("delta"),
        )
    )
    ranked = with_rank(
        changes.filter(all_not_null("delta")),
        ["review_month"],
        F.col("delta"),
        _RANK_STEP,
        "fall_rank",
    )
    return union_by_name([ranked, changes.filter(~all_not_null("delta"))])


def sentiment_change_points(
    reviews: DataFrame, min_reviews: int = 20, min_gain: float = 2.0
) -> DataFrame:
    """Split each game's history into periods of stable sentiment using binary segmentation."""
    history = F.array_sort(
        F.collect_list(F.struct("review_day", *SCORE_MEASURES))
    ).alias("days")
    segment_numbers = assign_segments(
        F.col("days.n_scored"), F.col("days.score_sum"), min_reviews, min_gain
    )
    return (
        _daily_scores(reviews)
        .groupBy("appid")
        .agg(history)
        .withColumn("segment_no", segment_numbers)
        .select("appid", F.inline_outer(F.arrays_zip("segment_no", "days")))
        .select("appid", "segment_no", "days.*")
        .groupBy("appid", "segment_no")
        .agg(
            F.min("review_day").alias("first_day"),
            F.max("review_day").alias("last_day"),
            *merge_measures(*SCORE_MEASURES)
        )
        .withColumns({"n_reviews": F.col("n_scored"), "avg_sentiment": mean_score()})
        .drop(*SCORE_MEASURES)
    )


def _filter_dated_and_scored(reviews: DataFrame) -> DataFrame:
    return reviews.filter(
        all_not_null("appid", "timestamp_created", "sentiment_compound")
    )


def _daily_scores(reviews: DataFrame) -> DataFrame:
    return aggregate_reviews(
        _filter_dated_and_scored(reviews).withColumn("review_day", review_day()),
        ["appid", "review_day"],
        SCORE_MEASURES,
    )
