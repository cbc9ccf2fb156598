"""Probabilistic latent semantic analysis (Hofmann, 1999), fitted by expectation-maximisation (EM).

The model is a matrix of each word feature's probability under each topic. Every iteration scans all reviews.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing pseudocounts, added to every topic-feature count and every review-topic count respectively.
WORD_PRIOR = 0.01
TOPIC_PRIOR = 0.01

_INFERENCE_ITERATIONS = 8


def initialize_topics(n_features: int, n_topics: int, seed: int) -> np.ndarray:
    """Return a randomly initialized feature-by-topic probability matrix."""
    return _normalised(
        np.random.default_rng(seed).uniform(0.5, 1.5, (n_features, n_topics)), axis=0
    )


def update_topics(
    reviews: DataFrame, model: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run one EM iteration over the ``features`` column, scaling each occurrence by its feature's weight."""
    columns = [f"topic{topic_id}" for topic_id in range(model.shape[1])]

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(model)
        for batch in batches:
            features, expected_counts, _ = infer_topics(
                batch["features"], model, weights
            )
            totals += np.column_stack(
                [
                    np.bincount(features, counts, len(model))
                    for counts in expected_counts
                ]
            )
        used_ids = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch([used_ids, *totals[used_ids].T], ["feature", *columns])

    schema = ", ".join(["feature BIGINT", *(f"{name} DOUBLE" for name in columns)])
    totals_df = (
        reviews.select("features")
        .mapInArrow(compute_expected_counts, schema)
        .groupBy("feature")
        .sum(*columns)
    )
    features, *totals = totals_df.toArrow().columns
    smoothed_counts = np.full_like(model, WORD_PRIOR)
    smoothed_counts[features.to_numpy()] += np.column_stack(totals)
    return _normalised(smoothed_counts, axis=0)


def predict_topic_distribution(
    features: Column, model: np.ndarray, weights: np.ndarray
) -> Column:
    """Predict a review's topic distribution from a non-empty array of features."""

    @F.arrow_udf("array<double>")
    def predict_batch(reviews: pa.Array) -> pa.Array:
        return pa.array(list(infer_topics(reviews, model, weights)[2].T))

    return predict_batch(features)


def infer_topics(
    reviews: pa.ListArray, model: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened features, their expected counts per topic, and topic distributions for non-empty reviews."""
    features = reviews.flatten().to_numpy()
    lengths = reviews.value_lengths().to_numpy()
    likelihood = np.ascontiguousarray(model[features].T)
    topic_counts = np.ones((model.shape[1], len(reviews)))
    for _ in range(_INFERENCE_ITERATIONS):
        expected_counts = likelihood * topic_counts.repeat(lengths, axis=1)
        expected_counts *= weights[features] / expected_counts.sum(axis=0)
        topic_counts = (
            np.add.reduceat(expected_counts, lengths.cumsum() - lengths, axis=1)
            + TOPIC_PRIOR
        )
    return features, expected_counts, _normalised(topic_counts, axis=0)


def _normalised(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
