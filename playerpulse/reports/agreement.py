"""Agreement metrics between review sentiment scores and player votes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.scores import (
    LABEL_THRESHOLD,
    STRONG_SCORE_THRESHOLD,
    UNITS_PER_SCORE,
    agrees_with_vote,
    score_units,
)
from playerpulse.functions.text import snippet
from playerpulse.operators.joins import lookup_join
from playerpulse.operators.ordering import with_preceding_sum
from playerpulse.operators.tallies import (
    merge_measures,
    build_measures,
    sum_or_zero,
    with_null_row,
)
from playerpulse.workspace import checkpoint


def agreement_by_band(reviews: DataFrame) -> DataFrame:
    """Compute the agreement rate for the neutral, moderate and extreme score bands."""
    abs_score = F.abs("sentiment_compound")
    band = (
        F.when(abs_score < LABEL_THRESHOLD, "neutral")
        .when(abs_score < STRONG_SCORE_THRESHOLD, "moderate")
        .otherwise("extreme")
    )
    return (
        _filter_scored_and_voted(reviews)
        .groupBy(band.alias("band"))
        .agg(
            *build_measures("n_reviews"),
            F.count_if(agrees_with_vote()).alias("n_agree")
        )
        .withColumn("agreement_rate", F.col("n_agree") / F.col("n_reviews"))
    )


def label_threshold_sweep(
    reviews: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute label counts and agreement rate for each neutral-band threshold, given as a positive percentage.

    Reviews are pre-aggregated by absolute score in 1% buckets, so thresholds are evaluated on at most 101 rows.
    """
    score = F.col("sentiment_compound")
    strength = F.floor(F.abs(score_units()) / (UNITS_PER_SCORE // 100)).alias(
        "strength"
    )
    conditions = {
        "n_positive": score > 0,
        "n_negative": score < 0,
        "n_agree": agrees_with_vote(),
    }
    by_strength = (
        _filter_scored_and_voted(reviews)
        .groupBy(strength)
        .agg(
            *build_measures("n_reviews"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    outside_band = F.col("strength") >= F.col("threshold_pct")
    n_non_neutral = F.col("n_positive") + F.col("n_negative")
    return (
        with_null_row(by_strength)
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .groupBy("threshold_pct")
        .agg(
            *merge_measures("n_reviews"),
            *[
                sum_or_zero(F.when(outside_band, F.col(name))).alias(name)
                for name in conditions
            ]
        )
        .withColumns(
            {
                "n_neutral": F.col("n_reviews") - n_non_neutral,
                "agreement_rate": F.try_divide("n_agree", n_non_neutral),
            }
        )
        .select(
            "threshold_pct",
            "n_positive",
            "n_neutral",
            "n_negative",
            "n_agree",
            "agreement_rate",
        )
    )


def score_vote_auc(reviews: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the score as a predictor of the vote, per game and overall."""
    histogram = with_null_row(
        vote_histogram(reviews, ["appid"], F.col("sentiment_compound"))
    )
    histogram_rollup = (
        histogram.withColumn("all_games", F.explode(F.lit([True, False])))
        .filter(F.col("all_games") | all_not_null("appid"))
        .groupBy(
            "all_games",
            F.when(~F.col("all_games"), F.col("appid")).alias("appid"),
            "level",
        )
        .agg(*merge_measures("n_up", "n_down"))
    )
    return area_under_curve(histogram_rollup, ["all_games", "appid"])


def vote_histogram(df: DataFrame, keys: Sequence[str], score: Column) -> DataFrame:
    """Count upvotes and downvotes per group and ``level``. Four-decimal scores in [-1, 1] have 20,001 levels."""
    valid_rows = df.filter(score.isNotNull() & all_not_null("voted_up"))
    level = F.rint(score * UNITS_PER_SCORE).cast("int").alias("level")
    return valid_rows.groupBy(*keys, level).agg(*build_measures("n_up", "n_down"))


def area_under_curve(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC as the share of concordant upvote/downvote pairs (ties count half), without a cross join."""
    concordant_pairs = F.col("n_up") * (F.col("down_below") + F.col("n_down") / 2)
    total_pairs = F.sum("n_up").cast("double") * F.sum("n_down")
    return (
        with_preceding_sum(histogram, keys, "level", None, {"down_below": "n_down"})
        .groupBy(*keys)
        .agg(
            *merge_measures("n_up", "n_down"),
            F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc")
        )
    )


def strongest_disagreements(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return reviews whose strong score contradicts their vote, ranked by absolute score within game and kind.

    Ranks are computed over distinct scores, which limits each game and kind to 5,001 rows.
    """
    abs_score = F.abs("sentiment_compound")
    kind = F.when(F.col("voted_up"), "blame_with_up_vote").otherwise(
        "praise_with_down_vote"
    )
    disagreements = _filter_scored_and_voted(reviews).filter(
        (abs_score >= STRONG_SCORE_THRESHOLD) & ~agrees_with_vote()
    )
    score_counts = (
        disagreements.groupBy("appid", "sentiment_compound", kind.alias("kind"))
        .count()
        .withColumn("order", -abs_score)
    )
    ranks = with_preceding_sum(
        score_counts, ["appid", "kind"], "order", None, {"stronger": "count"}
    ).join(games, "appid")
    snippets = disagreements.select(
        "review_id",
        "appid",
        "sentiment_compound",
        snippet(F.col("review_text")).alias("snippet"),
    )
    return (
        lookup_join(
            snippets,
            checkpoint(ranks.drop("order", "count", "genre")),
            ["appid", "sentiment_compound"],
        )
        .withColumn("strength_rank", (F.col("stronger") + 1).cast("int"))
        .select(
            "review_id",
            "appid",
            "game_name",
            "kind",
            "sentiment_compound",
            "strength_rank",
            "snippet",
        )
    )


def _filter_scored_and_voted(reviews: DataFrame) -> DataFrame:
    return reviews.filter(all_not_null("sentiment_compound", "voted_up"))
