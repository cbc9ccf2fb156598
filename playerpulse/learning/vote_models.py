"""Sentiment learned from the players' own votes instead of a lexicon.

The model is a calibrated naive Bayes classifier. Training aggregates term counts once, with no iterations, and
produces a readable table of terms and weights that is applied like a lexicon.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.scores import score_to_label
from playerpulse.learning.evaluation import (
    has_text_and_vote,
    is_held_out,
    publish_quality_metrics,
)
from playerpulse.learning.terms import extract_english_terms, extract_multilingual_terms
from playerpulse.operators.deliveries import filter_language
from playerpulse.operators.joins import frequency_lookup_join
from playerpulse.operators.tallies import sum_or_zero
from playerpulse.schemas import SCORED_LANGUAGE
from playerpulse.sources.tables import VersionedTable
from playerpulse.workspace import stage

# Neutral pseudocount added to every term, which shrinks the weights of rare terms towards zero.
SMOOTHING = 3.0
_MIN_VARIANCE = 1e-3

# Fixed-point unit. Its integer multiples sum exactly, so identical texts get identical sums in any term order.
_WEIGHT_UNIT = 2.0**-40


class VoteModel:
    """A vote classifier persisted in a folder as two tables: ``weights`` per term, and a one-row ``calibration``.

    Its input has an array of distinct ``terms``, and a ``key`` column that uniquely identifies a row.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str = "review_id"):
        self.key = key
        self.weights = VersionedTable(spark, f"{folder}/weights")
        self.calibration = VersionedTable(spark, f"{folder}/calibration")

    def fit(self, examples: DataFrame) -> None:
        """Fit a weight for every term in the examples to predict ``voted_up``, calibrate, and save the model."""
        self.weights.publish(_fit_term_weights(examples))
        self.calibration.publish(_fit_calibration(self._with_evidence(examples)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p_up``, the probability of an up vote according to the saved model."""
        intercept, slope = self.calibration.read().select("intercept", "slope").first()
        probability = 1 / (1 + F.exp(-intercept - slope * F.col("evidence")))
        return self._with_evidence(df).select(*df.columns, probability.alias("p_up"))

    def _with_evidence(self, df: DataFrame) -> DataFrame:
        """Add length-normalized ``evidence``. Weights are summed map-side to shuffle totals instead of terms."""
        weights = self.weights.read().withColumn(
            "weight", F.rint(F.col("weight") / _WEIGHT_UNIT)
        )
        terms = df.select(self.key, F.explode("terms").alias("term"))
        weighted_terms = frequency_lookup_join(terms, weights, "term", "n_reviews")
        totals = weighted_terms.groupBy(self.key).agg(
            (F.sum("weight") * _WEIGHT_UNIT).alias("_total")
        )
        joined_df = df.withColumn("_share", _length_normalization_factor()).join(
            totals, self.key, "left"
        )
        return joined_df.select(
            *df.columns, (F.zeroifnull("_total") * F.col("_share")).alias("evidence")
        )


def learn_vote_classifier(reviews: DataFrame, folder: str) -> DataFrame:
    """Train a classifier and predict the vote of each English review from its text.

    Publishes the model, the predictions, and held-out metrics for the model and the stored score under ``folder``.
    """
    examples = filter_language(reviews).select(
        "review_id", "voted_up", "sentiment_compound", "review_text"
    )
    predictions = _fit_and_predict(
        examples, extract_english_terms(F.col("review_text")), folder
    )
    publish_quality_metrics(
        predictions, folder, {"model": "p_up", "stored_score": "sentiment_compound"}
    )
    predicted_up = (F.col("p_up") >= 0.5).alias("predicted_up")
    return predictions.select("review_id", "held_out", "voted_up", "p_up", predicted_up)


def learn_multilingual_sentiment(reviews: DataFrame, folder: str) -> DataFrame:
    """Score and label non-English reviews, and publish held-out metrics per language.

    All languages share one model, so a review with a rare, misspelt or missing language is still scored.
    """
    non_english_df = reviews.filter(~F.col("language").eqNullSafe(SCORED_LANGUAGE))
    examples = non_english_df.select("review_id", "language", "voted_up", "review_text")
    predictions = _fit_and_predict(
        examples, extract_multilingual_terms(F.col("review_text")), folder
    )
    publish_quality_metrics(predictions, folder, {"model": "p_up"}, ["language"])
    score = 2 * F.col("p_up") - 1
    sentiment_columns = [
        score.alias("learned_score"),
        score_to_label(score).alias("learned_label"),
    ]
    return predictions.select(
        "review_id", "language", "held_out", "voted_up", *sentiment_columns
    )


def _fit_and_predict(reviews: DataFrame, terms: Column, folder: str) -> DataFrame:
    """Fit on the training split and publish the saved model's predictions for all rows with text and a vote."""
    spark = reviews.sparkSession
    columns = {
        "held_out": is_held_out(),
        "terms": F.array_distinct(terms),
        "row_no": F.monotonically_increasing_id(),
    }
    examples = stage(
        reviews.filter(has_text_and_vote()).withColumns(columns).drop("review_text")
    )
    model = VoteModel(spark, f"{folder}/model", key="row_no")
    model.fit(examples.filter(~F.col("held_out")))
    predictions = model.predict(examples).drop("terms", "row_no")
    return VersionedTable(spark, f"{folder}/predictions").publish(predictions).read()


def _length_normalization_factor() -> Column:
    """Return the per-term factor 1 / sqrt(term count), so evidence grows sublinearly with review length."""
    return 1 / F.sqrt(F.greatest(F.array_size("terms"), F.lit(1)))


def _fit_term_weights(examples: DataFrame) -> DataFrame:
    """Compute each term's smoothed log odds of an up vote, relative to the baseline across all terms."""
    vote = F.col("voted_up")
    length_norm = F.col("share")
    weighted_df = examples.withColumn("share", _length_normalization_factor())

    def sum_by_vote(value: Column) -> list[Column]:
        return [
            sum_or_zero(F.when(vote, value)).alias("up"),
            sum_or_zero(F.when(~vote, value)).alias("down"),
        ]

    total_up, total_down = weighted_df.agg(
        *sum_by_vote(length_norm * F.array_size("terms"))
    ).first()
    base_rate = (total_up + 1) / (total_up + total_down + 2)
    odds = (F.col("up") + SMOOTHING * base_rate) / (
        F.col("down") + SMOOTHING * (1 - base_rate)
    )
    return (
        weighted_df.select(vote, length_norm, F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_reviews"), *sum_by_vote(length_norm))
        .select(
            "term",
            "n_reviews",
            (F.ln(odds) - math.log(base_rate / (1 - base_rate))).alias("weight"),
        )
    )


def _fit_calibration(examples: DataFrame) -> DataFrame:
    """Fit a linear map from evidence to log odds in closed form, assuming Gaussian evidence within each class."""
    vote = F.col("voted_up")
    evidence = F.col("evidence")
    mean_up = F.avg(F.when(vote, evidence))
    mean_down = F.avg(F.when(~vote, evidence))
    n_up, n_down = F.count_if(vote), F.count_if(~vote)
    sum_of_squares = n_up * F.var_pop(F.when(vote, evidence)) + n_down * F.var_pop(
        F.when(~vote, evidence)
    )
    slope = (mean_up - mean_down) / (
        F.try_divide(sum_of_squares, n_up + n_down) + _MIN_VARIANCE
    )
    # If either class is missing, the slope is null and every review gets the smoothed rate of up votes.
    shift = F.coalesce(slope * (mean_up + mean_down) / 2, F.lit(0.0))
    intercept = F.ln((n_up + 1) / (n_down + 1)) - shift
    return examples.agg(
        intercept.alias("intercept"), F.coalesce(slope, F.lit(0.0)).alias("slope")
    )
