"""Sentiment comparisons across genres and between games in the same genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import review_month
from playerpulse.operators.joins import lookup_join
from playerpulse.operators.ordering import with_rank
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    VOTE_MEASURES,
    merge_measures,
    mean_score,
    aggregate_reviews,
    up_rate,
    with_null_row,
)
from playerpulse.workspace import checkpoint

_RANK_STEP = 0.001


def genre_sentiment(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Compute game count, review count, mean score and positive rate per genre. Null genres form their own group."""
    measures = ("n_reviews", "positive", *SCORE_MEASURES)
    return (
        aggregate_reviews(reviews, ["appid"], measures)
        .join(games, "appid")
        .groupBy("genre")
        .agg(F.count("*").alias("n_games"), *merge_measures(*measures))
        .withColumns(
            {
                "avg_sentiment": mean_score(),
                "positive_rate": F.col("positive") / F.col("n_reviews"),
            }
        )
        .drop("positive", *SCORE_MEASURES)
    )


def genre_game_month_rollup(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Roll up review metrics at four grains in one scan: overall, genre, game, and game by month."""
    measures = ("n_reviews", *SCORE_MEASURES, *VOTE_MEASURES)
    dimensions = ("genre", "appid", "review_month")
    monthly_totals = aggregate_reviews(
        reviews.withColumn("review_month", review_month()), dimensions[1:], measures
    ).join(games, "appid")
    grain = F.get(
        F.lit(["month", "game", "genre", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        with_null_row(monthly_totals.withColumn("game", F.col("appid")))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.count_distinct("game").alias("n_games"),
            *merge_measures(*measures)
        )
        .filter((F.col("n_reviews") > 0) | (F.col("grain") == "all"))
        .withColumns({"avg_sentiment": mean_score(), "up_rate": up_rate()})
        .select(
            "grain", *dimensions, "n_reviews", "n_games", "avg_sentiment", "up_rate"
        )
    )


def genre_leaderboard(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Rank games within their genre by mean score and by upvote rate, with the difference from the genre mean score."""
    per_game = aggregate_reviews(
        reviews.filter(all_not_null("sentiment_compound", "voted_up")),
        ["appid"],
        [*SCORE_MEASURES, *VOTE_MEASURES],
    )
    game_stats = checkpoint(
        per_game.join(games, "appid").withColumns(
            {"avg_sentiment": mean_score(), "up_rate": up_rate()}
        )
    )
    genre_means = game_stats.groupBy("genre").agg(
        mean_score(F.sum("score_sum"), F.sum("n_scored")).alias("genre_mean")
    )

    # Unpivot into two groups per genre to compute both rankings in one pass.
    unpivoted = game_stats.unpivot(
        ["appid", "genre"], ["avg_sentiment", "up_rate"], "ranked_by", "value"
    )
    ranked = with_rank(
        unpivoted, ["genre", "ranked_by"], -F.col("value"), _RANK_STEP, "rank"
    )
    ranks = ranked.groupBy("appid").agg(
        F.max(F.when(F.col("ranked_by") == "avg_sentiment", F.col("rank"))).alias(
            "score_rank"
        ),
        F.max(F.when(F.col("ranked_by") == "up_rate", F.col("rank"))).alias(
            "vote_rank"
        ),
    )
    return (
        lookup_join(game_stats, genre_means, ["genre"], null_safe=True)
        .join(ranks, "appid")
        .select(
            "appid",
            "game_name",
            "genre",
            F.col("n_scored").alias("n_reviews"),
            "avg_sentiment",
            "up_rate",
            "score_rank",
            "vote_rank",
            (F.col("avg_sentiment") - F.col("genre_mean")).alias("gap_to_genre"),
        )
    )
