"""Queries that train models on the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from playerpulse.learning import (
    calibration,
    clusters,
    domain_lexicon,
    neural,
    topics,
    vote_models,
)
from playerpulse.reports.texts import filter_negative_reviews
from playerpulse.sources.dataset import (
    has_table,
    read_table,
    read_tables,
    ensure_parallelism,
)
from playerpulse.workspace import new_folder


def learn_vote_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier and predict the upvote probability of each English review."""
    reviews = ensure_parallelism(read_table(spark, data_dir, "reviews"))
    return vote_models.learn_vote_classifier(reviews, new_folder(spark, "classifier"))


def learn_multilingual_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to score and label reviews in languages that the lexicon does not support."""
    reviews = ensure_parallelism(read_table(spark, data_dir, "reviews"))
    return vote_models.learn_multilingual_sentiment(
        reviews, new_folder(spark, "multilingual")
    )


def neural_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored reviews using pretrained word vectors fine-tuned on the votes."""
    reviews = ensure_parallelism(read_table(spark, data_dir, "reviews"))
    vectors = None
    if has_table(spark, data_dir, "word_vectors"):
        vectors = read_table(spark, data_dir, "word_vectors").withColumnRenamed(
            "token", "word"
        )
    return neural.neural_sentiment_model(reviews, new_folder(spark, "neural"), vectors)


def learn_domain_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's polarity from the votes and return it alongside its lexicon value."""
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "lexicon")
    return domain_lexicon.learn_domain_lexicon(ensure_parallelism(reviews), lexicon)


def negative_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eight topics from the negative reviews and assign each review its dominant topic."""
    reviews = ensure_parallelism(read_table(spark, data_dir, "reviews"))
    return topics.discover_topics(
        filter_negative_reviews(reviews), new_folder(spark, "topics")
    )


def calibrate_score_to_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model upvote probability as a function of sentiment score and playtime, per genre."""
    return calibration.calibrate_score_to_vote(
        *read_tables(spark, data_dir, "reviews", "games")
    )


def cluster_game_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games into five clusters by sentiment, votes and playtime."""
    return clusters.cluster_game_profiles(read_table(spark, data_dir, "reviews"))
