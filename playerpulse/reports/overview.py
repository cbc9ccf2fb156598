"""Overview reports for the store: game listings, sentiment summaries and key insights."""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.text import snippet
from playerpulse.operators.joins import lookup_join, union_by_name, filter_by_keys
from playerpulse.operators.tallies import (
    SCORE_MEASURES,
    merge_measures,
    mean_score,
    build_measures,
    aggregate_by_game_name,
)
from playerpulse.reports.playtime import correlation, filter_with_playtime_and_score
from playerpulse.schemas import LABELS
from playerpulse.workspace import checkpoint


def list_games(games: DataFrame) -> DataFrame:
    """Return all games ordered by ``appid``."""
    return games.select("appid", "game_name", "genre").orderBy("appid")


def reviews_with_games(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Enrich reviews with game name and genre, dropping reviews with no matching game."""
    return lookup_join(reviews, games, ["appid"]).select(
        *reviews.columns, "game_name", "genre"
    )


def game_sentiment_summary(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Summarize review count, mean score (three decimals) and label counts per game name.

    Results are sorted by mean score descending, with unscored games first.
    """
    # Use integer arithmetic so that a mean of exactly 0.5005 rounds up to 0.501.
    mean_thousandths = F.expr(
        "(score_sum + if(score_sum < 0, -5, 5) * n_scored) div nullif(10 * n_scored, 0)"
    )
    return (
        aggregate_by_game_name(
            reviews, games, [], ["n_reviews", *SCORE_MEASURES, *LABELS]
        )
        .select(
            "game_name",
            F.col("n_reviews").alias("total"),
            (mean_thousandths / 1000).alias("avg_sentiment"),
            *LABELS,
        )
        .orderBy(F.desc_nulls_first("avg_sentiment"), "game_name")
    )


def vote_label_agreement(reviews: DataFrame) -> DataFrame:
    """Count reviews per vote and label, including nulls, sorted by descending count within each vote."""
    pair_counts = reviews.groupBy("voted_up", "sentiment_label").count()
    return pair_counts.orderBy(F.desc_nulls_first("voted_up"), F.desc("count"))


def sample_reviews(
    reviews: DataFrame, games: DataFrame, sample_size: int = 5, seed: int | None = None
) -> DataFrame:
    """Return a random sample of reviews for spot checks, deterministic for a given seed.

    Sampling reads only IDs. The sampled IDs are then pushed down as a filter to the scan that reads the text.
    """
    sampled = filter_by_keys(
        reviews, sample_review_ids(reviews, sample_size, seed), "review_id"
    )
    display_cols = (
        snippet(F.col("review_text")).alias("snippet"),
        "sentiment_compound",
        "sentiment_label",
    )
    return sampled.join(games, "appid").select("review_id", "game_name", *display_cols)


def sample_review_ids(
    reviews: DataFrame, sample_size: int, seed: int | None
) -> DataFrame:
    """Sample IDs of reviews that have a game. Every stored ``appid`` references a game, so no join is needed."""
    seed = random.getrandbits(32) if seed is None else seed
    sort_key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("review_id").cast("string")))
    hashed_ids = reviews.filter(all_not_null("appid")).select(
        sort_key.alias("lot"), "review_id"
    )
    return hashed_ids.orderBy("lot", "review_id").limit(sample_size).drop("lot")


def sentiment_extremes(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return the game names with the highest and lowest mean scores, including ties."""
    mean = F.col("avg_sentiment")
    means = checkpoint(
        aggregate_by_game_name(reviews, games, [], SCORE_MEASURES).withColumn(
            "avg_sentiment", mean_score()
        )
    )
    return union_by_name(
        means.filter(mean == means.agg(agg_fn(mean)).scalar()).select(
            F.lit(side).alias("side"), "*"
        )
        for side, agg_fn in (("highest", F.max), ("lowest", F.min))
    ).select("side", "game_name", "avg_sentiment", "n_scored")


def positive_rate(reviews: DataFrame) -> DataFrame:
    """Compute the share of reviews labelled positive. The denominator includes unscored reviews."""
    return _positive_rate(reviews.agg(*build_measures("n_reviews", "positive")))


def corpus_coverage(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Count the games and genres with reviews, and compute the mean review count per reviewed game."""
    return _coverage(
        reviews.groupBy("appid").agg(*build_measures("n_reviews")).join(games, "appid")
    )


def insight_report(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Summarize coverage, positive rate, playtime correlation, agreement and sentiment extremes in one row."""
    label = F.col("sentiment_label")
    vote = F.col("voted_up")
    label_matches_vote = F.when(
        label.isin("positive", "negative"), (label == "positive") == vote
    )
    per_game = reviews.groupBy("appid").agg(
        *build_measures("n_reviews", "positive", *SCORE_MEASURES),
        F.count(label_matches_vote).alias("n_compared"),
        F.count_if(label_matches_vote).alias("n_agree"),
    )
    per_game = checkpoint(per_game.join(games, "appid", "left"))
    matched = per_game.filter(all_not_null("game_name"))

    def aggregate_scores_by(col_name: str) -> DataFrame:
        return (
            matched.filter(all_not_null(col_name) & (F.col("n_scored") > 0))
            .groupBy(col_name)
            .agg(*merge_measures(*SCORE_MEASURES))
        )

    def argmin(sort_key: Column, col_name: str) -> Column:
        return F.min(F.struct(sort_key, col_name))[col_name]

    metrics = union_by_name(
        [
            _positive_rate(per_game.agg(*merge_measures("n_reviews", "positive"))),
            filter_with_playtime_and_score(reviews).agg(
                correlation().alias("playtime_corr")
            ),
            per_game.agg(
                F.try_divide(F.sum("n_agree"), F.sum("n_compared")).alias(
                    "agreement_rate"
                )
            ),
            _coverage(matched),
            aggregate_scores_by("game_name").agg(
                argmin(-mean_score(), "game_name").alias("best_game"),
                F.max(mean_score()).alias("best_mean"),
                argmin(mean_score(), "game_name").alias("worst_game"),
                F.min(mean_score()).alias("worst_mean"),
            ),
            aggregate_scores_by("genre").agg(
                argmin(-mean_score(), "genre").alias("best_genre")
            ),
        ]
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


def _positive_rate(totals: DataFrame) -> DataFrame:
    rate = F.try_divide("positive", "n_reviews")
    return totals.select(
        F.col("n_reviews").alias("total_reviews"), rate.alias("positive_rate")
    )


def _coverage(per_game: DataFrame) -> DataFrame:
    return per_game.agg(
        F.count("*").alias("games_compared"),
        F.count_distinct("genre").alias("genres_compared"),
        F.avg("n_reviews").alias("reviews_per_game"),
    )
