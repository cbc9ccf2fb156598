"""A small neural sentiment model: pretrained word vectors, fine-tuned end to end on the players' votes.

The vectors can come from any published model, supplied as a table. Without one, a skip-gram language model is
pretrained on the reviews themselves. Terms are hashed into a fixed number of buckets, so no term is out of
vocabulary and the model size is independent of the corpus.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.scores import score_to_label
from playerpulse.learning.evaluation import is_held_out, publish_quality_metrics
from playerpulse.learning.network import (
    initialize_parameters,
    train_epoch,
    predict_up_vote_probability,
)
from playerpulse.learning.terms import extract_terms_with_char_ngrams, strip_term_prefix
from playerpulse.sources.tables import VersionedTable
from playerpulse.workspace import checkpoint, stage

TERM_HASH_BUCKETS = 2**17
EPOCHS = 3
SKIP_GRAM_VECTOR_SIZE = 16


def neural_sentiment_model(
    reviews: DataFrame, folder: str, pretrained: DataFrame | None = None, seed: int = 7
) -> DataFrame:
    """Fine-tune on the training split and score every review. Blank reviews get a null score.

    ``pretrained`` has one ``vector`` array per ``word``; missing terms are initialized to zero. The model, the
    predictions, and held-out metrics for both the model and the stored score are published under ``folder``.
    """
    spark = reviews.sparkSession
    terms = F.coalesce(
        extract_terms_with_char_ngrams(F.col("review_text")), F.array()
    ).alias("terms")
    held_out = is_held_out().alias("held_out")
    tokenized_df = stage(
        reviews.select("review_id", held_out, "voted_up", "sentiment_compound", terms)
    )
    train_df = tokenized_df.filter(~F.col("held_out"))

    has_pretrained = pretrained is not None and not pretrained.isEmpty()
    vectors = (
        _aggregate_pretrained_vectors(train_df, pretrained)
        if has_pretrained
        else _train_skip_gram_vectors(train_df, seed)
    )
    model_table = VersionedTable(spark, f"{folder}/model").publish(
        fine_tune(train_df, vectors, seed)
    )
    score = neural_score(F.col("terms"), model_table.read())

    scored_df = tokenized_df.withColumn(
        "neural_score", F.when(F.array_size("terms") > 0, score)
    ).drop("terms")
    predictions = (
        VersionedTable(spark, f"{folder}/predictions").publish(scored_df).read()
    )
    publish_quality_metrics(
        predictions,
        folder,
        {"model": "neural_score", "stored_score": "sentiment_compound"},
    )
    label = score_to_label(F.col("neural_score")).alias("neural_label")
    return predictions.select(
        "review_id", "held_out", "voted_up", "neural_score", label
    )


def fine_tune(train_df: DataFrame, vectors: DataFrame, seed: int) -> DataFrame:
    """Train on reviews that have a vote. Return one ``vector`` per parameter ``row``, omitting all-zero term rows."""
    # Randomize the order within each partition, since stored reviews are sorted by label and game.
    randomized_df = train_df.filter(all_not_null("voted_up")).sortWithinPartitions(
        F.xxhash64("review_id")
    )
    examples = checkpoint(
        randomized_df.select(_term_ids(F.col("terms")).alias("term_ids"), "voted_up")
    )
    parameters = initialize_parameters(
        TERM_HASH_BUCKETS, *_collect_embeddings(vectors), seed
    )
    for _ in range(EPOCHS):
        parameters = train_epoch(examples, parameters)
    used_ids = np.append(
        np.flatnonzero(parameters[:TERM_HASH_BUCKETS].any(axis=1)),
        [TERM_HASH_BUCKETS, TERM_HASH_BUCKETS + 1],
    )
    return train_df.sparkSession.createDataFrame(
        pa.table({"row": used_ids, "vector": list(parameters[used_ids])})
    )


def neural_score(terms: Column, model: DataFrame) -> Column:
    """Return a saved model's score in [-1, 1] for a non-null array from ``extract_terms_with_char_ngrams``."""
    row_ids, vectors = _collect_embeddings(model)
    parameters = np.zeros((row_ids.max() + 1, vectors.shape[1]), vectors.dtype)
    parameters[row_ids] = vectors
    return 2 * predict_up_vote_probability(_term_ids(terms), parameters) - 1


def _aggregate_pretrained_vectors(
    train_df: DataFrame, pretrained: DataFrame
) -> DataFrame:
    """Average vectors per hash bucket, weighted by term frequency. Pretrained words count once even if unseen."""
    term_counts = (
        train_df.select(F.explode("terms").alias("term"))
        .union(pretrained.select("word"))
        .groupBy("term")
        .count()
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("vector")), F.col("count").cast("double")
    )
    matched_df = term_counts.join(
        pretrained, strip_term_prefix(F.col("term")) == F.col("word")
    )
    return matched_df.groupBy(_hash_term(F.col("term")).alias("row")).agg(
        vector_to_array(weighted_mean).alias("vector")
    )


def _train_skip_gram_vectors(train_df: DataFrame, seed: int) -> DataFrame:
    """Train unsupervised skip-gram embeddings on the hashed terms. No votes are used."""
    spark = train_df.sparkSession
    sentences = train_df.select(
        F.transform("terms", lambda term: _hash_term(term).cast("string")).alias("rows")
    )
    if sentences.filter(F.array_size("rows") > 0).isEmpty():
        return spark.range(1).select(
            F.col("id").alias("row"),
            F.lit([0.0] * SKIP_GRAM_VECTOR_SIZE).alias("vector"),
        )
    skip_gram = Word2Vec(
        vectorSize=SKIP_GRAM_VECTOR_SIZE,
        minCount=1,
        windowSize=2,
        seed=seed,
        inputCol="rows",
    )
    vectors = (
        skip_gram.setNumPartitions(spark.sparkContext.defaultParallelism)
        .fit(sentences)
        .getVectors()
    )
    return vectors.select(
        F.col("word").cast("int").alias("row"),
        vector_to_array(F.col("vector")).alias("vector"),
    )


def _collect_embeddings(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = vectors.toArrow()
    return table["row"].to_numpy(), pc.list_flatten(table["vector"]).to_numpy().reshape(
        len(table), -1
    )


def _hash_term(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(TERM_HASH_BUCKETS))


def _term_ids(terms: Column) -> Column:
    return F.array_distinct(F.transform(terms, _hash_term))
