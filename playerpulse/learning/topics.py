"""Discover common themes in reviews by fitting a topic model on all their words."""

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.text import words
from playerpulse.learning.topic_model import (
    update_topics,
    initialize_topics,
    predict_topic_distribution,
)
from playerpulse.operators.ordering import top_k_per_group
from playerpulse.sources.tables import VersionedTable
from playerpulse.workspace import stage

# Words are hashed into this many features, so no word is dropped and the model size is independent of the corpus.
WORD_HASH_BUCKETS = 2**15
WORDS_PER_TOPIC = 10
TRAINING_PASSES = 12

# Weight of a stop word relative to other words. At full weight, topics would reflect phrasing instead of subject.
STOP_WORD_WEIGHT = 0.1


def discover_topics(
    reviews: DataFrame, folder: str, topics: int = 8, seed: int = 7
) -> DataFrame:
    """Return the dominant topic, its weight and its top words for each review that has at least one word.

    A table of the topics with their review counts and top words is published under ``folder``.
    """
    distinct_words = F.array_distinct(words(F.col("review_text"))).alias("words")
    features_df = stage(
        reviews.select("review_id", "appid", distinct_words).withColumn(
            "features", _hash_words(F.col("words"))
        )
    )
    assignments = stage(
        _assign_topics(features_df.filter(F.array_size("features") > 0), topics, seed)
    )
    topic_summary = (
        VersionedTable(reviews.sparkSession, f"{folder}/topics")
        .publish(_describe_topics(assignments))
        .read()
    )
    # The broadcast side has one row per topic.
    enriched_df = assignments.join(F.broadcast(topic_summary), "topic")
    return enriched_df.select(
        "review_id", "appid", "topic", "topic_weight", "top_words"
    )


def _hash_words(word_array: Column) -> Column:
    return F.transform(
        word_array, lambda word: F.pmod(F.hash(word), F.lit(WORD_HASH_BUCKETS))
    )


def _assign_topics(features_df: DataFrame, n_topics: int, seed: int) -> DataFrame:
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    weights = np.ones(WORD_HASH_BUCKETS)
    weights[
        features_df.sparkSession.range(1).select(_hash_words(stop_words)).first()[0]
    ] = STOP_WORD_WEIGHT

    model = initialize_topics(WORD_HASH_BUCKETS, n_topics, seed)
    for _ in range(TRAINING_PASSES):
        model = update_topics(features_df, model, weights)
    distribution = F.col("shares")
    return features_df.withColumn(
        "shares", predict_topic_distribution(F.col("features"), model, weights)
    ).select(
        *features_df.drop("features").columns,
        (F.array_position(distribution, F.array_max(distribution)) - 1)
        .cast("int")
        .alias("topic"),
        F.array_max(distribution).alias("topic_weight"),
    )


def _describe_topics(assignments: DataFrame) -> DataFrame:
    """Return each topic's review count and the words that are frequent in its reviews but rare in the others."""
    topic_sizes = F.broadcast(
        assignments.groupBy("topic").agg(F.count("*").alias("n_reviews"))
    )
    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    count_in_other_topics = F.sum("count").over(Window.partitionBy("word")) - F.col(
        "count"
    )
    n_other_reviews = assignments.agg(F.count("*")).scalar() - F.col("n_reviews")
    frequency = F.col("count") / F.col("n_reviews")
    scored_words = (
        word_counts.withColumn("elsewhere", count_in_other_topics)
        .join(topic_sizes, "topic")
        .withColumn(
            "relevance",
            frequency
            * F.ln(frequency * (n_other_reviews + 1) / (F.col("elsewhere") + 1)),
        )
    )
    return (
        top_k_per_group(
            scored_words,
            ["topic"],
            [F.desc("relevance"), "word"],
            WORDS_PER_TOPIC,
            "place",
        )
        .groupBy("topic", "n_reviews")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias(
                "top_words"
            )
        )
    )
