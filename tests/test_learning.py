"""Tests for ML models: holdout accuracy, convergence, and degenerate inputs."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playerpulse import schemas
from playerpulse.learning import (
    calibration,
    clusters,
    network,
    neural,
    topics,
    vote_models,
)
from playerpulse.operators.joins import BROADCAST_ROWS_SETTING
from playerpulse.queries import models as queries
from playerpulse.session import temporary_defaults
from playerpulse.sources.dataset import read_table, read_tables
from playerpulse.sources.tables import VersionedTable
from tests.support import (
    get_data_dir,
    make_df,
    measure_peak_shuffle_bytes,
    collect_sorted_tuples,
)


def compute_holdout_auc(predictions: pd.DataFrame, score_col: str) -> float:
    holdout = predictions[predictions.held_out].dropna(subset=["voted_up", score_col])
    is_positive = holdout.voted_up.astype(bool)
    return (
        holdout[score_col].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def make_labeled_reviews_df(spark, rows, language="english"):
    columns = ("review_text", "voted_up")
    reviews = [
        {"review_id": n, "language": language, **dict(zip(columns, row))}
        for n, row in enumerate(rows)
    ]
    return make_df(spark, schemas.REVIEWS, reviews)


def test_classifier_meets_holdout_auc_without_label_leakage(spark, tmp_path):
    def predict(df, model_name):
        return (
            vote_models.learn_vote_classifier(df, str(tmp_path / model_name))
            .orderBy("review_id")
            .toPandas()
        )

    reviews = read_table(spark, get_data_dir("sf0.01"), "reviews")
    predictions = predict(reviews, "honest")
    assert compute_holdout_auc(predictions, "p_up") > 0.8
    reported_auc = dict(
        collect_sorted_tuples(
            VersionedTable(spark, tmp_path / "honest/quality").read(), "scorer", "auc"
        )
    )
    assert reported_auc["model"] == pytest.approx(
        compute_holdout_auc(predictions, "p_up"), abs=1e-3
    )
    assert 0.5 < reported_auc["stored_score"] < 1

    flipped_df = reviews.withColumn(
        "voted_up", F.col("voted_up") != (F.col("review_id") % 5 == 0)
    )
    assert predict(flipped_df, "flipped").p_up.tolist() == pytest.approx(
        predictions.p_up.tolist()
    )


def test_multilingual_model_meets_holdout_auc(spark):
    predictions = queries.learn_multilingual_sentiment(
        spark, get_data_dir("sf0.1")
    ).toPandas()
    assert compute_holdout_auc(predictions, "learned_score") > 0.68
    assert predictions.learned_score.between(-1, 1).all()


def test_multilingual_model_learns_unsegmented_text_with_null_language(spark, tmp_path):
    examples = [
        ("这个游戏好玩", True),
        ("这个游戏无聊", False),
        (" ", True),
        ("好", None),
    ]
    predictions = vote_models.learn_multilingual_sentiment(
        make_labeled_reviews_df(spark, examples * 10, None), str(tmp_path)
    )
    label_counts = predictions.groupBy("voted_up", "learned_label").count()
    assert collect_sorted_tuples(label_counts) == [
        (False, "negative", 10),
        (True, "positive", 10),
    ]


def test_classifier_predicts_smoothed_rate_for_single_class_labels(spark, tmp_path):
    reviews = make_labeled_reviews_df(spark, [("a", True), ("b", True), ("?", True)])
    predictions = vote_models.learn_vote_classifier(reviews, str(tmp_path))
    assert predictions.toPandas().p_up.tolist() == pytest.approx([0.75] * 3)


def test_neural_model_scores_all_non_blank_reviews(spark):
    predictions = (
        queries.neural_sentiment_model(spark, get_data_dir("sf0.01"))
        .orderBy("review_id")
        .toPandas()
    )
    texts = (
        read_table(spark, get_data_dir("sf0.01"), "reviews")
        .orderBy("review_id")
        .toPandas()
        .review_text
    )
    assert (
        predictions.neural_score.isna().tolist()
        == (texts.fillna("").str.strip() == "").tolist()
    )
    assert compute_holdout_auc(predictions, "neural_score") > 0.72


def test_neural_model_scores_unsegmented_text(spark):
    data_dir = get_data_dir("sf0.1")
    chinese_ids = (
        read_table(spark, data_dir, "reviews")
        .where(F.col("language").contains("chinese"))
        .select("review_id")
    )
    predictions = (
        queries.neural_sentiment_model(spark, data_dir)
        .join(chinese_ids, "review_id")
        .toPandas()
    )
    assert predictions.neural_score.nunique() > 0.8 * len(predictions)
    assert compute_holdout_auc(predictions, "neural_score") > 0.65


def test_neural_model_pretrains_embeddings_when_none_are_provided(spark, tmp_path):
    predictions = neural.neural_sentiment_model(
        read_table(spark, get_data_dir("sf0.01"), "reviews"), str(tmp_path)
    )
    assert compute_holdout_auc(predictions.toPandas(), "neural_score") > 0.72


def test_rarest_terms_in_large_vocabulary_affect_predictions(spark, tmp_path):
    common_texts = [
        " ".join(f"term{100 * text_index + n}" for n in range(100))
        for text_index in range(520)
    ]
    # IDs 0 and 5 are held out. The two rare terms each occur in one training review, the generated terms in two or more.
    rows = [
        ("zyzzyva", True),
        ("zyzzyva", True),
        ("zymurgy", False),
        ("ok", True),
        ("no", False),
        ("zymurgy", True),
    ]
    reviews = make_labeled_reviews_df(
        spark,
        rows
        + [(text, n % 2 == 0) for n, text in enumerate(common_texts) for _ in range(3)],
    )
    embeddings = spark.sql("SELECT 'unrelated' AS word, array(1.0D, 0.5D) AS vector")
    for predictions, score_col in (
        (vote_models.learn_vote_classifier(reviews, str(tmp_path / "votes")), "p_up"),
        (
            neural.neural_sentiment_model(
                reviews, str(tmp_path / "neural"), embeddings
            ),
            "neural_score",
        ),
    ):
        scores = dict(collect_sorted_tuples(predictions, "review_id", score_col))
        assert scores[0] > scores[5]
    assert (
        VersionedTable(spark, tmp_path / "votes/model/weights").read().count() == 52_004
    )


def test_large_vocabulary_does_not_shuffle_every_term(spark, tmp_path):
    n_reviews, n_terms = 6_000, 300
    reviews = spark.range(n_reviews, numPartitions=2).selectExpr(
        "id AS review_id",
        "'english' AS language",
        "id % 2 = 0 AS voted_up",
        "0.0D AS sentiment_compound",
        f"concat_ws(' ', transform(sequence(1, {n_terms}), n -> 'term' || pmod(hash(id, n), 60000))) AS review_text",
    )
    peak_bytes, row_count = measure_peak_shuffle_bytes(
        spark, lambda: vote_models.learn_vote_classifier(reviews, str(tmp_path)).count()
    )
    assert row_count == n_reviews and 0 < peak_bytes < 3 * n_reviews * n_terms


def test_predictions_are_independent_of_broadcast_threshold(spark, tmp_path):
    rows = [
        (f"game kind{n % 2} group{n % 7} rare{n % 30}", n % 2 == 0 or n % 7 == 0)
        for n in range(60)
    ]
    reviews = make_labeled_reviews_df(spark, [*rows, ("unheard", True)])
    reviews = reviews.union(reviews).union(
        reviews.withColumn("review_id", F.lit(None).cast("long"))
    )

    def predict(model_name):
        predictions = vote_models.learn_vote_classifier(
            reviews, str(tmp_path / model_name)
        )
        return predictions.orderBy("review_id", "p_up").toPandas()

    expected = predict("whole")
    with temporary_defaults(spark, {BROADCAST_ROWS_SETTING: "10"}):
        actual = predict("split")
    assert len(actual) == 183 and actual.p_up.tolist() == pytest.approx(
        expected.p_up.tolist()
    )
    assert (actual.p_up.value_counts() % 3 == 0).all()


def test_network_gradient_matches_finite_differences():
    batch = pa.record_batch(
        {"term_ids": [[0, 2], [], [2]], "voted_up": [True, False, False]}
    )
    parameters = np.random.default_rng(0).normal(size=(5, 3))

    def compute_loss(weights: np.ndarray) -> float:
        probabilities = network.forward(weights, batch["term_ids"])[1]
        return -np.log(
            np.where(batch["voted_up"], probabilities, 1 - probabilities)
        ).sum()

    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = np.reshape(
        [
            (compute_loss(parameters + delta) - compute_loss(parameters - delta)) / 2e-6
            for delta in perturbations
        ],
        (5, 3),
    )
    row_indices, gradient = network.loss_gradient(parameters, batch)
    assert row_indices.tolist() == [0, 2, -2, -1] and gradient == pytest.approx(
        numerical_gradient[row_indices], abs=1e-7
    )


def test_provided_embeddings_are_fine_tuned(spark, tmp_path):
    # Both words start with the same embedding, so the model can only distinguish them by fine-tuning it.
    embeddings = spark.sql(
        "SELECT word, array(1.0D, 0.5D) AS vector FROM VALUES ('fun'), ('dull') AS words(word)"
    )
    reviews = make_labeled_reviews_df(
        spark, [("fun", True), ("dull", False), (None, None)] * 10
    )
    predictions = neural.neural_sentiment_model(reviews, str(tmp_path), embeddings)
    assert set(collect_sorted_tuples(predictions, "voted_up", "neural_label")) == {
        (True, "positive"),
        (False, "negative"),
        (None, None),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_topics_are_balanced_and_have_distinctive_top_words(spark, scale):
    data_dir = get_data_dir(scale)
    texts = read_table(spark, data_dir, "reviews").select("review_id", "review_text")
    assignments = (
        queries.negative_review_topics(spark, data_dir)
        .join(texts, "review_id")
        .toPandas()
    )
    token_sets = assignments.review_text.map(
        lambda text: set(re.findall(r"[^\W\d_]+", text.lower()))
    )
    is_distinctive = []
    for topic, top_words in assignments.groupby("topic").top_words.first().items():
        assert len(set(top_words)) == 10
        for word in top_words:
            has_word = np.array([word in tokens for tokens in token_sets])
            is_distinctive.append(
                has_word[assignments.topic == topic].mean()
                >= max(0.05, 2 * has_word[assignments.topic != topic].mean())
            )
    assert (
        assignments.topic.nunique() >= 5
        and assignments.topic.value_counts(normalize=True).max() <= 0.5
    )
    assert (
        assignments.topic_weight.between(1 / 8, 1, inclusive="right").all()
        and np.mean(is_distinctive) > 0.6
    )


def test_review_with_only_stop_words_is_assigned_a_topic(spark, tmp_path):
    reviews = make_labeled_reviews_df(
        spark, [("the", None), ("123", None), (None, None)]
    )
    (row,) = topics.discover_topics(reviews, str(tmp_path)).collect()
    assert (
        (row.review_id, row.top_words) == (0, ["the"])
        and row.topic in range(8)
        and row.topic_weight > 1 / 8
    )


def test_calibration_converges_to_zero_gradient(spark, awkward_dir):
    reviews, games = read_tables(spark, awkward_dir, "reviews", "games")
    # One genre has only upvotes, and in another the score perfectly separates the two classes.
    games = games.withColumn(
        "genre", F.when(F.col("appid").isin(7, 11), F.col("appid").cast("string"))
    )
    vote_override = F.when(F.col("appid") == 11, True).when(
        F.col("appid") == 7, F.col("sentiment_compound") > 0
    )
    reviews = reviews.withColumn("voted_up", vote_override.otherwise(F.col("voted_up")))

    fits = calibration.calibrate_score_to_vote(reviews, games).collect()
    assert {fit.genre for fit in fits} == {"7", "11", None}
    valid_df = reviews.join(games, "appid").where("playtime_at_review_minutes >= 0")
    for fit in fits:
        genre_df = valid_df.where(F.col("genre").eqNullSafe(fit.genre))
        columns = (
            "voted_up",
            F.lit(1),
            "sentiment_compound",
            F.log1p("playtime_at_review_minutes"),
        )
        samples = np.array(genre_df.select(*columns).dropna().collect())
        labels, features = samples[:, 0], samples[:, 1:]
        weights = np.array([fit[name] for name in calibration.COEFFICIENTS])
        probabilities = 1 / (1 + np.exp(-features @ weights))
        assert np.abs(features.T @ (probabilities - labels) + weights).max() < 1e-9
        assert fit.n_reviews == len(labels)
        assert fit.log_loss == pytest.approx(
            -np.log(np.where(labels, probabilities, 1 - probabilities)).mean(), abs=1e-8
        )


def test_clusters_have_low_inertia_and_assign_games_to_nearest_centroid(spark):
    games = queries.cluster_game_profiles(spark, get_data_dir("sf0.1")).toPandas()
    features = games[list(clusters.FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(games.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == games.cluster_id).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.45 * scaled_features.size


def test_identical_games_form_one_cluster(spark):
    reviews = spark.range(40).selectExpr(
        "id % 4 AS appid",
        "true AS voted_up",
        "7 AS playtime_at_review_minutes",
        "0.1D AS sentiment_compound",
    )
    assert (
        collect_sorted_tuples(clusters.cluster_game_profiles(reviews), "cluster_id")
        == [(0,)] * 4
    )
