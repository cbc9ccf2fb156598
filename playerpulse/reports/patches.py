"""Sentiment before and after game patches, and per game version.

To avoid a range join, reviews and patches are unioned into one timeline per game. Metrics are then computed with
running totals or a forward fill.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import review_day
from playerpulse.operators.joins import lookup_join, union_by_name
from playerpulse.operators.ordering import with_preceding_max, with_preceding_sum
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    VOTE_MEASURES,
    merge_measures,
    mean_score,
    build_measures,
    up_rate,
)
from playerpulse.workspace import checkpoint


def patch_impact(
    reviews: DataFrame, patches: DataFrame, window_days: int = 14
) -> DataFrame:
    """Compare scores in the ``window_days`` before and after each dated patch. The release time counts as after."""
    patch_key = ("patch_id", "appid", "released_at")
    boundaries = (
        patches.filter(all_not_null("released_at"))
        .select(*patch_key)
        .distinct()
        .withColumn("side", F.explode(F.lit([-1, 0, 1])))
        .withColumn(
            "instant",
            F.col("released_at") + F.make_dt_interval(F.col("side") * window_days),
        )
    )
    scored = reviews.filter(all_not_null("sentiment_compound"))
    timeline = _build_timeline(
        scored,
        boundaries,
        *build_measures(*SCORE_MEASURES),
        (F.count("side") > 0).alias("is_edge")
    )
    running_totals = with_preceding_sum(
        timeline,
        ["appid"],
        "instant",
        _month_block(),
        {"count": "n_scored", "sum": "score_sum"},
    )

    def sum_over_interval(col_name: str, start_side: int) -> Column:
        start_total, end_total = (
            F.max(F.when(F.col("side") == side, F.col(col_name)))
            for side in (start_side, start_side + 1)
        )
        return end_total - start_total

    return (
        boundaries.join(running_totals.filter("is_edge"), ["appid", "instant"])
        .groupBy(*patch_key)
        .agg(
            sum_over_interval("count", -1).alias("n_before"),
            sum_over_interval("count", 0).alias("n_after"),
            mean_score(
                sum_over_interval("sum", -1), sum_over_interval("count", -1)
            ).alias("avg_before"),
            mean_score(
                sum_over_interval("sum", 0), sum_over_interval("count", 0)
            ).alias("avg_after"),
        )
        .withColumn("delta", F.col("avg_after") - F.col("avg_before"))
    )


def sentiment_by_version(reviews: DataFrame, patches: DataFrame) -> DataFrame:
    """Compute review count, mean score and upvote rate per version. The version is null before a game's first patch."""
    patch = F.struct("released_at", "patch_id", "patch_name").alias("patch")
    releases = patches.filter(all_not_null("released_at")).select(
        "appid", F.col("released_at").alias("instant"), patch
    )
    agg_exprs = [
        F.count("timestamp_created").alias("n_reviews"),
        *build_measures(*SCORE_MEASURES, *VOTE_MEASURES),
    ]
    timeline = _build_timeline(
        reviews, releases, *agg_exprs, F.max("patch").alias("patch")
    )
    version_cols = ("live.patch_id", "live.patch_name", "live.released_at")
    return (
        with_preceding_max(
            timeline, ["appid"], "instant", _month_block(), {"earlier_patch": "patch"}
        )
        .filter(F.col("n_reviews") > 0)
        .groupBy("appid", F.greatest("patch", "earlier_patch").alias("live"))
        .agg(*merge_measures("n_reviews", *SCORE_MEASURES, *VOTE_MEASURES))
        .select(
            "appid",
            *version_cols,
            "n_reviews",
            mean_score().alias("avg_sentiment"),
            up_rate().alias("up_rate")
        )
    )


def _build_timeline(
    reviews: DataFrame, events: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Union reviews with events and aggregate to one row per game and ``instant``.

    Time of day matters only on days with an event. On other days, review timestamps are truncated to midnight so
    that partial aggregation collapses them into one row before the shuffle.
    """
    event_days = events.select(
        "appid",
        F.col("instant").cast("date").alias("day"),
        F.lit(True).alias("eventful"),
    )
    dated_reviews = reviews.filter(
        all_not_null("appid", "timestamp_created")
    ).withColumn("day", review_day())
    instant = F.when(F.col("eventful"), F.col("timestamp_created")).otherwise(
        F.col("day").cast("timestamp_ntz")
    )
    with_event_flag = lookup_join(
        dated_reviews, checkpoint(event_days.distinct()), ["appid", "day"], "left"
    )
    combined = union_by_name([with_event_flag.withColumn("instant", instant), events])
    return checkpoint(combined.groupBy("appid", "instant").agg(*agg_exprs))


def _month_block() -> Column:
    """Return the month used to partition a game's timeline, spreading high-volume games across tasks."""
    return F.trunc(F.col("instant").cast("date"), "month")
