"""Rescore all stored reviews after a change to the lexicon or scoring rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.scoring import Scorer
from playerpulse.sources.store import ReviewStore


def rescore(store: ReviewStore, scorer: Scorer) -> DataFrame:
    """Write a rescored version of all reviews and return a summary of label and score changes.

    The previous values are written alongside the new ones, which avoids joining the two versions to compare them.
    """
    new_score = F.col("sentiment_compound")
    new_label = F.col("sentiment_label")
    previous_values = {
        "old_score": F.col("sentiment_compound"),
        "old_label": F.col("sentiment_label"),
    }
    rescored = store.rewrite_reviews(
        lambda reviews: scorer(reviews.withColumns(previous_values))
    )
    return rescored.groupBy("old_label", new_label.alias("new_label")).agg(
        F.count("*").alias("n_reviews"),
        F.avg("old_score").alias("old_mean"),
        F.avg(new_score).alias("new_mean"),
        F.avg(F.abs(new_score - F.col("old_score"))).alias("mean_abs_shift"),
    )
