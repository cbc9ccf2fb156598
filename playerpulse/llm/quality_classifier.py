"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel. Training then needs only fixed-size
aggregates, so it can use every labelled row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.batches import add_columns, from_matrix, to_matrix, sanitize_text
from playerpulse.llm.text_statistics import text_profile
from playerpulse.operators.joins import stage_lookup
from playerpulse.workspace import stage

_FOLDS = 5
_ROWS_PER_TASK = 50_000
_CALIBRATION_BINS_PER_UNIT = 500

# Prevents a statistic with near-zero variance in the training data from dominating the distance.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate ``exp(-|(x - y) / scales|^2 / 2)``, plus an intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(scales), n_features)) / scales[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, profiles: np.ndarray) -> np.ndarray:
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            profiles @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(profiles))])


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        raw_scores = self.features(text_profile(texts)) @ self.weights
        calibrated_scores = np.interp(
            raw_scores, self.ridge_scores, self.probabilities
        ).round(9)
        return {
            "score": calibrated_scores,
            "predicted": (calibrated_scores >= 0.5).astype(np.int32),
        }


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from the texts of all labelled documents.

    Labels are joined on ``doc_id``. Null ids and other label values are ignored, multiple labels for a document are
    averaged, and duplicate documents count once. Calibration uses only out-of-fold scores. If there is only one
    class, every text is assigned to it; if there are no labels, every text scores 0.5.
    """
    examples = _labelled_profiles(docs, labels, seed)
    n_examples = examples.count()
    if not n_examples:
        features = FourierFeatures.draw(
            np.ones(text_profile(pa.array([""])).shape[1]), n_features, seed
        )
        return QualityClassifier(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    examples = examples.coalesce(math.ceil(n_examples / _ROWS_PER_TASK))
    stddevs = _compute_stddevs(examples)
    features = FourierFeatures.draw(
        np.maximum(stddevs, _MIN_STDDEV) * math.sqrt(len(stddevs)), n_features, seed
    )
    fold_equations = _normal_equations(examples, features)
    total = fold_equations.sum(axis=0)
    fold_weights = np.array(
        [solve_ridge(total - held_out, penalty) for held_out in fold_equations]
    )
    return QualityClassifier(
        features,
        solve_ridge(total, penalty),
        *_fit_calibration(examples, features, fold_weights),
    )


def with_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Scoring uses only ``text``, without truncation. Null texts are treated as empty. Duplicate rows are preserved.
    """
    return add_columns(
        docs, "score double, predicted int", classifier.predict, sanitize_text()
    )


def filter_high_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return the original rows that score at least ``min_score``."""
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), classifier)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve ``[X'X | X'y]`` for the ridge weights. The intercept comes last and is effectively unpenalized."""
    penalties = np.append(np.full(len(equations) - 1, penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def fit_isotonic_regression(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression using the pool adjacent violators algorithm.

    ``bins`` holds (row count, score sum, label sum), sorted by score. Returns each pool's mean score and mean label.
    """
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _labelled_profiles(docs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Build the training examples, computing text statistics before the label join to avoid shuffling text."""
    quality = F.col("quality").try_cast("double")
    targets = stage_lookup(
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
    )
    texts = docs.select("doc_id", "text")
    if targets.is_small:
        texts = texts.join(targets.hinted(), "doc_id", "left_semi")
    profiles = add_columns(
        texts,
        "profile array<double>",
        lambda batch: {"profile": from_matrix(text_profile(batch))},
        sanitize_text(),
    )
    examples = (
        profiles.select("doc_id", "profile").distinct().join(targets.rows, "doc_id")
    )
    fold = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_FOLDS))
    return stage(examples.select("profile", "label", fold.alias("fold")))


def _compute_stddevs(examples: DataFrame) -> np.ndarray:
    """Return each statistic's standard deviation, rounded so the result does not depend on summation order."""
    stddevs = (
        examples.select(F.posexplode("profile")).groupBy("pos").agg(F.stddev_pop("col"))
    )
    return np.round([stddev for _, stddev in sorted(stddevs.collect())], 6)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute ``[X'X | X'y]`` for each fold by summing within partitions, then aggregating by matrix row."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS, size, size + 1))
        for batch in batches:
            design = np.column_stack(
                [features(to_matrix(batch["profile"])), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = design[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch(
            {
                "line": np.arange(_FOLDS * size),
                "sums": from_matrix(sums.reshape(-1, size + 1)),
            }
        )

    partial_sums = examples.mapInArrow(sum_partition, "line long, sums array<double>")
    matrix_rows = dict(
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
        .collect()
    )
    return np.array([matrix_rows[i].toArray() for i in range(_FOLDS * size)]).reshape(
        _FOLDS, size, size + 1
    )


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(profiles: pa.Array, folds: pa.Array) -> dict[str, np.ndarray]:
        raw_scores = (
            features(to_matrix(profiles)) * fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return {"ridge": raw_scores.clip(-1, 2)}

    bins = (
        add_columns(examples, "ridge double", score_out_of_fold, "profile", "fold")
        .groupBy(F.floor(F.col("ridge") * _CALIBRATION_BINS_PER_UNIT))
        .agg(F.count("*"), F.sum("ridge"), F.sum("label"))
    )
    return fit_isotonic_regression(np.array(sorted(bins.collect()))[:, 1:])
