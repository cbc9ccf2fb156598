"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.bpe import with_token_ids
from playerpulse.llm.language_id import fit_language_identifier, filter_languages
from playerpulse.llm.mixing import cyclic_weights, plan_mix
from playerpulse.llm.near_duplicates import drop_near_duplicates
from playerpulse.llm.quality_classifier import (
    fit_quality_classifier,
    filter_high_quality,
)
from playerpulse.llm.queries import (
    ENCODING_TOKENIZER,
    MIX_SETTINGS,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from playerpulse.llm.vocabularies import resolve_tokenizer_path
from playerpulse.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labels table and drop documents scoring below 0.5. Keep all rows if there are no labels."""
    return filter_high_quality(
        docs, fit_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in a language found in the ``lang`` column.

    Rows with a null ``lang`` are classified like any other. If ``lang`` is null throughout, all rows are dropped.
    """
    return filter_languages(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's smallest id and all texts without words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Null is treated as a separate source, and duplicate rows count once.

    A document appears under its original id once per epoch that samples it. If only some of its blocks are
    sampled, ``text`` and ``n_chars`` cover only the sampled words.
    """
    mixed = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SETTINGS).texts(
        docs
    )
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, language and source with ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded = with_token_ids(
        docs.select("doc_id", "lang", "source", "text"),
        resolve_tokenizer_path(ENCODING_TOKENIZER),
    )
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
