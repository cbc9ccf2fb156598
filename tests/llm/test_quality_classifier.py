"""Check the quality classifier's held-out accuracy and compare each step with a reference computation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playerpulse.llm import queries
from playerpulse.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    fit_isotonic_regression,
    filter_high_quality,
    with_quality,
)
from playerpulse.llm.text_statistics import text_profile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    generate_long_text,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
GOOD = [generate_text(random.Random(seed), 30 + 5 * seed) for seed in range(30)]
BAD = [text.upper().replace(" ", "$$$ ") for text in GOOD[::2]]
QUALITY_LABELS = [1] * len(GOOD) + [0] * len(BAD)


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit a classifier on data containing duplicate rows, duplicate labels and invalid labels."""
    docs = documents(spark, GOOD + BAD)
    invalid_labels = [(None, 0), (0, None), (1, 7), (999, 0)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(QUALITY_LABELS), *enumerate(QUALITY_LABELS[:9]), *invalid_labels],
    )
    return fit_quality_classifier(
        add_conflicting_columns(
            docs.union(docs.limit(20)), "label", "profile"
        ).repartition(4),
        labels_df,
    )


def test_predicts_held_out_labels_with_calibrated_scores(spark):
    data_dir = get_data_dir("sf0.01")
    scores_df = queries.quality_scores(spark, data_dir)
    held_out = (
        scores_df.join(queries.read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
    assert (held_out.predicted == (held_out.score >= 0.5)).all()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_weights_minimize_ridge_loss_on_deduplicated_rows(classifier):
    design_matrix = classifier.features(text_profile(pa.array(GOOD + BAD)))
    gradient = design_matrix.T @ (
        design_matrix @ classifier.weights - QUALITY_LABELS
    ) + 0.05 * np.append(classifier.weights[:-1], 0)
    assert np.abs(gradient).max() < 1e-6


def test_isotonic_regression_matches_max_min_formula():
    labels = np.random.default_rng(2).random(40) < np.linspace(0, 1, 40)
    expected = [
        max(min(labels[a : b + 1].mean() for b in range(i, 40)) for a in range(i + 1))
        for i in range(40)
    ]
    scores, probabilities = fit_isotonic_regression(
        np.column_stack([np.ones(40), np.arange(40), labels])
    )
    assert (
        probabilities.tolist() == pytest.approx(sorted(set(expected)))
        and (np.diff(scores) > 0).all()
    )


def test_scores_edge_case_and_long_documents_using_full_text(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), GOOD[0] + " " + BAD[-1]]
    rows = collect_sorted_by_key(
        with_quality(
            add_conflicting_columns(documents(spark, texts), "score", "predicted"),
            classifier,
        )
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert rows[0]["score"] == rows[1]["score"] and rows[-1]["predicted"] == 0


def test_filter_returns_high_quality_rows_unchanged(spark, classifier):
    docs = add_conflicting_columns(
        documents(spark, [GOOD[3], GOOD[3], BAD[3]], doc_id=[None, None, 1]), "score"
    )
    assert collect_sorted_tuples(
        filter_high_quality(docs, classifier)
    ) == collect_sorted_tuples(docs.where("doc_id IS NULL"))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [GOOD[0], None, BAD[0]])
    model = fit_quality_classifier(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_sorted_tuples(with_quality(docs, model), "score") == [(score,)] * 3
    assert with_quality(documents(spark, []), model).isEmpty()
