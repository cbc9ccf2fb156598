"""Aspect-based sentiment analysis of the review sentences that mention each aspect of a game."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import true_condition_names, all_not_null
from playerpulse.functions.lookup import evaluate_once
from playerpulse.functions.text import split_sentences, words
from playerpulse.operators.deliveries import filter_language
from playerpulse.operators.scoring import score_reviews
from playerpulse.operators.tallies import SCORE_MEASURES, mean_score, aggregate_reviews

# Lowercase keywords used to match sentences to each aspect.
ASPECTS = {
    "performance": ("framerate", "stutter", "loading"),
    "online": ("server", "matchmaking", "netcode"),
    "cheating": ("anticheat", "aimbot", "exploit"),
    "price": ("price", "refund", "paywall"),
    "story": ("story", "ending", "dialogue"),
    "controls": ("camera", "controller", "keybinding"),
}


def aspect_sentiment(
    reviews: DataFrame,
    lexicon: DataFrame,
    aspects: Mapping[str, Sequence[str]] = ASPECTS,
) -> DataFrame:
    """Aggregate sentiment per game and aspect from English reviews, scoring each sentence independently.

    Only sentences that mention an aspect are scored, and only their aggregates are shuffled.
    """
    matched_aspects = evaluate_once(
        words(F.col("review_text")),
        lambda tokens: true_condition_names(
            {
                name: F.arrays_overlap(tokens, F.lit(list(keywords)))
                for name, keywords in aspects.items()
            }
        ),
    )
    mentions = (
        filter_language(reviews)
        .filter(all_not_null("appid"))
        .select(
            "appid",
            "review_id",
            F.posexplode_outer(split_sentences(F.col("review_text"))).alias(
                "pos", "review_text"
            ),
        )
        .withColumn("aspect", F.explode_outer(matched_aspects))
        .filter(all_not_null("aspect"))
        .withColumn("mention", F.struct("review_id", "pos", "aspect"))
    )
    measures = ("n_reviews", "positive", "negative", *SCORE_MEASURES)
    per_review = aggregate_reviews(
        score_reviews(mentions, lexicon, "mention"),
        ["appid", "aspect", "review_id"],
        measures,
    )
    return per_review.groupBy("appid", "aspect").agg(
        F.sum("n_reviews").alias("n_sentences"),
        F.count("*").alias("n_reviews"),
        F.sum("positive").alias("n_positive"),
        F.sum("negative").alias("n_negative"),
        mean_score(F.sum("score_sum"), F.sum("n_scored")).alias("avg_sentiment"),
    )
