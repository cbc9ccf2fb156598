"""Queries that score review text and evaluate the lexicon and the resulting scores."""

from pyspark.sql import DataFrame, SparkSession

from playerpulse.operators import idioms, scoring
from playerpulse.plans.rescore import rescore
from playerpulse.queries._sandbox import create_sandbox_store
from playerpulse.reports import agreement, aspects, texts
from playerpulse.sources.dataset import read_table, read_tables, ensure_parallelism
from playerpulse.sources.default_lexicon import default_lexicon
from playerpulse.sources.landing import read_lexicon, write_lexicon
from playerpulse.workspace import new_folder

_SCORED_COLUMNS = ("arrival_no", "review_id", "sentiment_compound", "sentiment_label")


def flag_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming reviews that cannot be scored because their text is blank."""
    flagged = scoring.flag_blank_text(read_table(spark, data_dir, "incoming_reviews"))
    return flagged.select("arrival_no", "review_id", "is_blank")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming review a score in [-1, 1] and a label. Blank reviews are retained but not scored."""
    deliveries, lexicon = read_tables(spark, data_dir, "incoming_reviews", "lexicon")
    return scoring.score_reviews(
        ensure_parallelism(deliveries), lexicon, "arrival_no"
    ).select(*_SCORED_COLUMNS)


def score_with_idioms_and_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming reviews with additional rules for emoji, idioms, special-case words and uppercase modifiers."""
    deliveries, lexicon = read_tables(spark, data_dir, "incoming_reviews", "lexicon")
    return idioms.score_with_idioms_and_emoji(
        ensure_parallelism(deliveries), lexicon, "arrival_no"
    ).select(*_SCORED_COLUMNS)


def score_informal_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the informal reviews using the idiom and emoji description tables in ``data_dir``."""
    tables = read_tables(
        spark, data_dir, "informal_reviews", "lexicon", "idioms", "emoji_descriptions"
    )
    deliveries, lexicon, *lookup_tables = tables
    return idioms.score_with_idioms_and_emoji(
        ensure_parallelism(deliveries), lexicon, "arrival_no", *lookup_tables
    ).select(*_SCORED_COLUMNS)


def score_without_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each incoming review using the default lexicon, which requires no setup."""
    deliveries = ensure_parallelism(read_table(spark, data_dir, "incoming_reviews"))
    scored = scoring.score_reviews(deliveries, default_lexicon(spark), "arrival_no")
    return scored.select(
        "arrival_no",
        "review_id",
        "language",
        "voted_up",
        "sentiment_compound",
        "sentiment_label",
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per game and aspect: performance, online play, cheating, price, story and controls."""
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "lexicon")
    return aspects.aspect_sentiment(ensure_parallelism(reviews), lexicon)


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a sentiment label from each stored score."""
    return scoring.label_reviews(
        read_table(spark, data_dir, "reviews").select("review_id", "sentiment_compound")
    )


def scoring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scorable and blank incoming reviews per batch and game."""
    return scoring.scoring_counts(read_table(spark, data_dir, "incoming_reviews"))


def rescore_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all stored reviews using a lexicon file, and report the label changes."""
    lexicon_path = new_folder(spark, "lexicon")
    write_lexicon(read_table(spark, data_dir, "lexicon"), lexicon_path)
    return rescore(
        create_sandbox_store(spark, data_dir),
        scoring.lexicon_scorer(read_lexicon(spark, lexicon_path)),
    )


def sentiment_word_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's top ten positive and top ten negative lexicon words by contribution to its sentiment."""
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "lexicon")
    return texts.sentiment_word_drivers(ensure_parallelism(reviews), lexicon)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lexicon's coverage of review text per language."""
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "lexicon")
    return texts.lexicon_coverage(ensure_parallelism(reviews), lexicon)


def agreement_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between score and vote, grouped by score strength."""
    return agreement.agreement_by_band(read_table(spark, data_dir, "reviews"))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate labels and their agreement with the votes across increasingly wide neutral bands."""
    return agreement.label_threshold_sweep(read_table(spark, data_dir, "reviews"))


def score_vote_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the score as a predictor of upvotes versus downvotes, per game and overall."""
    return agreement.score_vote_auc(read_table(spark, data_dir, "reviews"))


def strongest_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose score strongly contradicts their vote, for example because of sarcasm."""
    return agreement.strongest_disagreements(
        *read_tables(spark, data_dir, "reviews", "games")
    )
