"""Queries for the dashboard's KPI cards, charts and slicer.

The ``build_*`` functions take aggregates that include ``game_name``, so a refresh can reuse a single aggregation.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.times import timestamp_literal, review_month
from playerpulse.operators.joins import lookup_join, union_by_name, filter_by_keys
from playerpulse.operators.tallies import (
    PLAYTIME_MEASURES,
    SCORE_MEASURES,
    merge_measures,
    mean_playtime,
    mean_score,
    sum_or_zero,
    aggregate_reviews,
    aggregate_by_game_name,
)
from playerpulse.reports.playtime import filter_with_playtime_and_score
from playerpulse.schemas import LABELS


def kpi_cards(reviews: DataFrame) -> DataFrame:
    """Compute the four KPIs over all reviews."""
    return aggregate_reviews(
        reviews, ["appid"], ["n_reviews", *SCORE_MEASURES, *PLAYTIME_MEASURES]
    ).agg(*_kpi_aggregates())


def build_kpi_cards(aggregates: DataFrame, games: DataFrame) -> DataFrame:
    """Build the KPIs overall and per game name, including games with no reviews."""
    game_rows = union_by_name(
        [aggregates.filter(F.col("game_name").isNotNull()), games.select("game_name")]
    )
    per_name = game_rows.groupBy(F.lit(False).alias("all_games"), "game_name").agg(
        *_kpi_aggregates()
    )
    return union_by_name(
        [per_name, aggregates.agg(F.lit(True).alias("all_games"), *_kpi_aggregates())]
    )


def monthly_sentiment_trend(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Compute review count and mean score per game name and month. Undated reviews have a null month."""
    with_month = reviews.withColumn("review_month", review_month())
    return build_sentiment_trend(
        aggregate_reviews(
            with_month, ["appid", "review_month"], ["n_reviews", *SCORE_MEASURES]
        ).join(games, "appid")
    )


def build_sentiment_trend(aggregates: DataFrame) -> DataFrame:
    """Build the data for the monthly sentiment line chart."""
    monthly_totals = aggregates.groupBy("game_name", "review_month").agg(
        *merge_measures("n_reviews", *SCORE_MEASURES)
    )
    return monthly_totals.select(
        "game_name", "review_month", "n_reviews", mean_score().alias("avg_sentiment")
    )


def label_distribution(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each label's review count and share per game name. Null labels form their own group."""
    return build_label_distribution(
        aggregate_reviews(reviews, ["appid", "sentiment_label"], ["n_reviews"]).join(
            games, "appid"
        )
    )


def build_label_distribution(aggregates: DataFrame) -> DataFrame:
    """Build the label counts and shares for the stacked bar chart."""
    label_counts = aggregates.groupBy("game_name", "sentiment_label").agg(
        *merge_measures("n_reviews")
    )
    return label_counts.withColumn(
        "label_share",
        F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy("game_name")),
    )


def upvote_label_matrix(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Count upvotes per game name, pivoted by sentiment label."""
    return build_upvote_matrix(
        aggregate_reviews(reviews, ["appid", "sentiment_label"], ["n_up"]).join(
            games, "appid"
        )
    )


def build_upvote_matrix(aggregates: DataFrame) -> DataFrame:
    """Pivot aggregated upvotes into one row per game name and one column per label."""
    pivot_cols = [
        sum_or_zero(F.when(F.col("sentiment_label") == label, F.col("n_up"))).alias(
            label
        )
        for label in LABELS
    ]
    return aggregates.groupBy("game_name").agg(*pivot_cols)


def playtime_vs_sentiment(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return one scatter plot point for each review with a game, a playtime and a score."""
    points = lookup_join(filter_with_playtime_and_score(reviews), games, ["appid"])
    return points.select(
        "review_id", "game_name", "playtime_at_review_minutes", "sentiment_compound"
    )


def filter_by_game_names(
    reviews: DataFrame, games: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Filter reviews by exact game name for the slicer. The result can be passed to any other report."""
    return filter_by_keys(
        reviews, games.filter(F.col("game_name").isin(list(names))), "appid"
    )


def slice_by_game(
    reviews: DataFrame, games: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Compute the dashboard metrics for the selected games by name, month and label."""
    selected_reviews = filter_by_game_names(reviews, games, names).withColumn(
        "review_month", review_month()
    )
    aggregates = aggregate_by_game_name(
        selected_reviews,
        games,
        ["review_month", "sentiment_label"],
        ["n_reviews", "n_up", *SCORE_MEASURES, *PLAYTIME_MEASURES],
    )
    means = {"avg_sentiment": mean_score(), "avg_playtime_minutes": mean_playtime()}
    return aggregates.withColumns(means).drop(*SCORE_MEASURES, *PLAYTIME_MEASURES)


def find_reviews(
    reviews: DataFrame,
    games: DataFrame,
    name: str,
    start: datetime,
    end: datetime,
    label: str,
) -> DataFrame:
    """Filter reviews by game name, label and time range (``end`` exclusive). All three predicates are pushed down."""
    created_at = F.col("timestamp_created")
    matches = filter_by_game_names(reviews, games, [name]).filter(
        (created_at >= timestamp_literal(start))
        & (created_at < timestamp_literal(end))
        & (F.col("sentiment_label") == label)
    )
    if "review_month" in reviews.columns:
        # Enable partition pruning. Keep null months because the store's initial data has no month.
        month = F.col("review_month")
        start_month = F.trunc(timestamp_literal(start).cast("date"), "month")
        end_date = timestamp_literal(end).cast("date")
        matches = matches.filter(month.isNull() | month.between(start_month, end_date))
    return matches.select(
        "review_id",
        "appid",
        "timestamp_created",
        "sentiment_compound",
        "voted_up",
        "review_text",
    )


def _kpi_aggregates() -> list[Column]:
    return [
        sum_or_zero("n_reviews").alias("total_reviews"),
        mean_score(F.sum("score_sum"), F.sum("n_scored")).alias("avg_sentiment"),
        F.try_divide(F.sum("minutes_sum"), F.sum("n_timed")).alias(
            "avg_playtime_minutes"
        ),
        F.count_distinct("appid").alias("games_analyzed"),
    ]
