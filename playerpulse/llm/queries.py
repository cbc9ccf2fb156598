"""Queries that run each corpus operator over a full table, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import url_filters
from playerpulse.llm.bpe import with_round_trip
from playerpulse.llm.language_id import fit_language_identifier, with_language
from playerpulse.llm.mixing import MixSettings, cyclic_weights, plan_mix
from playerpulse.llm.near_duplicates import MinHashSettings, near_duplicate_groups
from playerpulse.llm.quality_classifier import fit_quality_classifier, with_quality
from playerpulse.llm.quality_rules import apply_quality_rules
from playerpulse.llm.suffix_tree import fit_suffix_tree, score_with_suffix_tree
from playerpulse.llm.token_counts import with_token_counts
from playerpulse.llm.vocabularies import resolve_tokenizer_path
from playerpulse.sources.dataset import ensure_parallelism, table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)

# (verdict, host, path) for sites that are always allowed or always blocked.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-heavy text processing, repartitioning a small table to use all cores."""
    return ensure_parallelism(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained with 20% of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = with_language(
        docs.select("doc_id", "text"), fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its perplexity and whether it passes the rules and its language's bounds."""
    return apply_quality_rules(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_quality(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using two-word shingles and flag the document to keep in each cluster."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHashSettings(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4,096-token context window."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_token_counts(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the content blocklist patterns."""
    site_rules = url_filters.compile_site_rules(
        url_filters.create_rule_table(spark, SITE_RULES)
    )
    rules = site_rules.unionByName(url_filters.compile_blocklist_rules(spark))
    return url_filters.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of both outputs for comparing tokenization jobs."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_round_trip(docs, resolve_tokenizer_path(ENCODING_TOKENIZER)).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained with 10% of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    scores = score_with_suffix_tree(docs, fit_suffix_tree(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SETTINGS).usage()


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id`` so other tools can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
