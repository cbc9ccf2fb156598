"""Word polarity learned from votes, used to find missing slang and incorrect valences in the lexicon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.text import words
from playerpulse.operators.deliveries import filter_language
from playerpulse.operators.tallies import build_measures, aggregate_reviews


def learn_domain_lexicon(
    reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Compute each frequent word's smoothed log odds ratio of up to down votes and compare it with the lexicon."""
    voted_reviews = filter_language(reviews).filter(all_not_null("voted_up"))
    review_words = voted_reviews.select(
        "voted_up",
        F.explode(F.array_distinct(words(F.col("review_text")))).alias("word"),
    )
    vote_totals = voted_reviews.agg(
        F.struct(*build_measures("n_up", "n_down"))
    ).scalar()

    def compute_smoothed_odds(count_col: str) -> Column:
        return (F.col(count_col) + 1) / (
            F.col("all_votes")[count_col] - F.col(count_col) + 1
        )

    lexicon_words = lexicon.filter(F.col("kind") == "word").selectExpr(
        "token AS word", "valence AS known_valence"
    )
    finding = (
        F.when(F.col("known_valence").isNull(), "new")
        .when(F.signum("known_valence") * F.signum("log_odds") < 0, "conflict")
        .otherwise("known")
    )
    return (
        aggregate_reviews(review_words, ["word"], ["n_up", "n_down"])
        .filter(F.col("n_up") + F.col("n_down") >= min_reviews)
        .withColumn("all_votes", vote_totals)
        .withColumn(
            "log_odds",
            F.ln(compute_smoothed_odds("n_up") / compute_smoothed_odds("n_down")),
        )
        .join(lexicon_words, "word", "left")
        .select(
            "word",
            "n_up",
            "n_down",
            "log_odds",
            "known_valence",
            finding.alias("finding"),
        )
    )
