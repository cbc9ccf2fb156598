"""A neural network that predicts a vote from pooled word embeddings, trained in parallel by parameter averaging.

Its parameters are stored in one matrix: an embedding row per term id, then the output weights, then a row whose
first element is the output bias. A review updates only the embeddings of its own terms.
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

BATCH_SIZE = 64
LEARNING_RATE = 0.1


def initialize_parameters(
    n_terms: int, row_ids: np.ndarray, word_vectors: np.ndarray, seed: int
) -> np.ndarray:
    """Build parameters from word vectors, centred and scaled to avoid saturating tanh, and a random output layer."""
    embedding_dim = word_vectors.shape[1]
    parameters = np.zeros((n_terms + 2, embedding_dim), np.float32)
    parameters[row_ids] = (
        0.1 * (word_vectors - word_vectors.mean(axis=0)) / (word_vectors.std() or 1.0)
    )
    # Only the signs are random. An output weight near zero would pass no gradient back to the embeddings.
    parameters[-2] = np.random.default_rng(seed).choice(
        [-1, 1], embedding_dim
    ) / np.sqrt(embedding_dim)
    return parameters


def train_epoch(examples: DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Train one epoch on ``term_ids`` and ``voted_up``. Rows are averaged across tasks, weighted by update count."""
    columns = [f"p{dim}" for dim in range(parameters.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_params = parameters.copy()
        grad_sq_sum = np.zeros_like(parameters)
        n_updates = np.zeros(len(parameters))
        for batch in batches:
            for start in range(0, len(batch), BATCH_SIZE):
                row_ids, gradient = loss_gradient(
                    local_params, batch.slice(start, BATCH_SIZE)
                )
                # AdaGrad: the step size stays large for rare words and decays for frequent ones.
                grad_sq_sum[row_ids] += gradient**2
                local_params[row_ids] -= (
                    LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[row_ids] + 1e-2)
                )
                n_updates[row_ids] += 1
        used_ids = np.flatnonzero(n_updates)
        yield pa.record_batch(
            [used_ids, n_updates[used_ids], *local_params[used_ids].T.astype(float)],
            ["row", "uses", *columns],
        )

    schema = ", ".join(
        ["row BIGINT", *(f"{name} DOUBLE" for name in ("uses", *columns))]
    )
    task_params = examples.select("term_ids", "voted_up").mapInArrow(
        train_partition, schema
    )
    averages = task_params.groupBy("row").agg(
        *[F.sum(F.col(name) * F.col("uses")) / F.sum("uses") for name in columns]
    )
    row_ids, *values = averages.toArrow().columns
    updated_params = parameters.copy()
    updated_params[row_ids.to_numpy()] = np.column_stack(values)
    return updated_params


def predict_up_vote_probability(term_ids: Column, parameters: np.ndarray) -> Column:
    """Predict the probability of an up vote from a non-null array of term ids."""

    @F.arrow_udf("double")
    def predict_batch(reviews: pa.Array) -> pa.Array:
        return pa.array(forward(parameters, reviews)[1])

    return predict_batch(term_ids)


def forward(
    parameters: np.ndarray, reviews: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and the probability of an up vote for each review."""
    term_ids, review_indices, term_weights = _flatten_term_ids(reviews)
    hidden = np.tanh(
        _sum_by_group(review_indices, parameters[term_ids] * term_weights, len(reviews))
    )
    return hidden, 1 / (1 + np.exp(-hidden @ parameters[-2] - parameters[-1, 0]))


def loss_gradient(
    parameters: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the parameter rows a batch uses and the log loss gradient for each."""
    term_ids, review_indices, term_weights = _flatten_term_ids(batch["term_ids"])
    hidden, probability = forward(parameters, batch["term_ids"])
    error = probability - batch["voted_up"].to_numpy(zero_copy_only=False)
    review_grad = np.outer(error, parameters[-2]) * (1 - hidden**2)
    row_ids, inverse_indices = np.unique(term_ids, return_inverse=True)
    embedding_grad = _sum_by_group(
        inverse_indices, review_grad[review_indices] * term_weights, len(row_ids)
    )
    bias_grad = np.eye(1, parameters.shape[1]) * error.sum()
    return np.append(row_ids, [-2, -1]), np.vstack(
        [embedding_grad, error @ hidden, bias_grad]
    )


def _flatten_term_ids(
    reviews: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened term ids, with the review index and pooling weight of each."""
    lengths = reviews.value_lengths().to_numpy()
    review_indices = np.repeat(np.arange(len(reviews)), lengths)
    return (
        reviews.flatten().to_numpy(),
        review_indices,
        lengths[review_indices, None] ** -0.5,
    )


def _sum_by_group(
    group_ids: np.ndarray, vectors: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, component, n_groups) for component in vectors.T]
    )
