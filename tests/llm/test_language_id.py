"""Tests for language identification: held-out accuracy, gradients, full-text prediction and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playerpulse.llm import queries
from playerpulse.llm.byte_network import WINDOW_BYTES, ByteNetwork
from playerpulse.llm.language_id import (
    fit_language_identifier,
    filter_languages,
    with_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    generate_long_text,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_data_dir, get_physical_plan, collect_sorted_tuples

SYLLABLES = {
    "aa": "ka lo mi ten ur sa vo ne dri pa",
    "bb": "zhu yé qwi bax fö gëch",
    "cc": "да не ко ми ру",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 20
    texts = [generate_text(rng, 60, SYLLABLES[language]) for language in languages]
    return documents(
        spark, [*texts, "unlabelled", None, "123"], lang=[*languages, None, "dd", "ee"]
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled, steps=150)


def test_predicts_language_of_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = (
        queries.document_languages(spark, data_dir)
        .join(queries.read_corpus_table(spark, data_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.15 < len(held_out) / len(predictions) < 0.25
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() >= 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = [
        param.astype(float) for param in ByteNetwork.random(3, 4, rng).parameters()
    ]
    network = ByteNetwork(initial_params[0], initial_params[1:-2], *initial_params[-2:])
    windows = rng.integers(0, 256, (5, WINDOW_BYTES)).astype(np.uint8)
    classes = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), classes]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, classes), strict=True
    ):
        perturbation = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_prediction_uses_full_text_not_just_prefix(identifier):
    prefix = generate_text(random.Random(2), 2_000, SYLLABLES["bb"])
    assert identifier.predict(pa.array([prefix, prefix + generate_long_text()]))[
        "lang_pred"
    ].tolist() == ["bb", "aa"]


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == tuple(SYLLABLES)
    for row in collect_sorted_by_key(
        with_language(
            add_conflicting_columns(
                documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
            ),
            identifier,
        )
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in SYLLABLES, 0 < row["score"] <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row["lang_pred"], row["score"]) == ("und", 0)


def test_training_is_independent_of_partitioning(labelled, identifier):
    retrained = fit_language_identifier(
        add_conflicting_columns(labelled, "draw", "bytes").repartition(5), steps=150
    )
    assert all(
        map(
            np.array_equal,
            retrained.network.parameters(),
            identifier.network.parameters(),
        )
    )


def test_filter_preserves_matching_rows_without_shuffle(labelled, identifier):
    docs = add_conflicting_columns(labelled.union(labelled), "score").withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    filtered_df = filter_languages(docs, identifier, ["cc"])
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs.where("lang = 'cc'")
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_predicts_undetermined_without_training_labels(spark):
    untrained = fit_language_identifier(documents(spark, []))
    assert collect_sorted_tuples(
        with_language(documents(spark, ["word"]), untrained), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert with_language(documents(spark, []), untrained).isEmpty()
