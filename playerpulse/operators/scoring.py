"""Lexicon- and rule-based sentiment scoring."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.lookup import build_map_lookup
from playerpulse.functions.scores import score_to_label
from playerpulse.functions.text import is_blank, lowercase_array, tokens
from playerpulse.functions.valence import (
    ENTRY_KINDS,
    ENTRY_TYPE,
    EntryLookup,
    ValenceRules,
    compound_score,
    extract_valence_features,
)
from playerpulse.operators.joins import lookup_join

INLINE_TOKENS_SETTING = "spark.playerpulse.maxInlineLexiconTokens"
DEFAULT_INLINE_TOKENS = 50_000

# Sets the score and label of reviews with unique ids. Load jobs accept any Scorer, so the model is pluggable.
Scorer = Callable[[DataFrame], DataFrame]

_JOINED_ENTRIES_COL = "_entry_by_position"
_PASSAGE_COL = "_passage"


def lexicon_scorer(lexicon: DataFrame) -> Scorer:
    """Return the standard scorer: ``score_reviews`` bound to the given lexicon."""
    return functools.partial(score_reviews, lexicon=lexicon)


def score_reviews(
    reviews: DataFrame,
    lexicon: DataFrame,
    key: str = "review_id",
    rules: ValenceRules = ValenceRules(),
    split: Column | None = None,
) -> DataFrame:
    """Set ``sentiment_compound`` and ``sentiment_label`` from ``review_text``. Blank reviews stay, unscored.

    ``key`` names a column that identifies a row. ``split`` replaces the usual tokens of the text.
    """
    split = tokens(F.col("review_text")) if split is None else split
    df, lookup_entries = attach_lexicon(reviews, lowercase_array(split), lexicon, key)
    with_features = df.withColumn(
        _PASSAGE_COL, extract_valence_features(split, lookup_entries, rules)
    )
    return label_reviews(
        with_features.withColumn("sentiment_compound", _build_score_expr(rules)).drop(
            _JOINED_ENTRIES_COL, _PASSAGE_COL
        )
    )


def attach_lexicon(
    df: DataFrame, lowercase_tokens: Column, lexicon: DataFrame, key: str
) -> tuple[DataFrame, EntryLookup]:
    """Return the DataFrame and a function that maps its ``lowercase_tokens`` array to lexicon entries.

    A lexicon within the inline limit is embedded in the plan as a literal, so scoring needs no shuffle and also
    works on streams. A larger lexicon is joined to the tokens, which adds a column to the DataFrame.
    """
    inline_limit = int(
        df.sparkSession.conf.get(INLINE_TOKENS_SETTING, str(DEFAULT_INLINE_TOKENS))
    )
    lexicon_rows = lexicon.select("token", "kind", "valence").take(inline_limit + 1)
    if len(lexicon_rows) <= inline_limit:
        lookup_token = build_map_lookup(
            {token: {kind: valence} for token, kind, valence in lexicon_rows},
            ENTRY_TYPE,
        )
        return df, lambda array: F.transform(array, lookup_token)

    entry = F.struct(
        *[
            F.when(F.col("kind") == kind, F.col("valence")).alias(kind)
            for kind in ENTRY_KINDS
        ]
    )
    entries_by_position = (
        lookup_join(
            df.select(key, F.posexplode(lowercase_tokens).alias("position", "token")),
            lexicon,
            ["token"],
        )
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", entry))).alias(
                _JOINED_ENTRIES_COL
            )
        )
    )
    joined = df.join(entries_by_position, key, "left").select(
        *df.columns, _JOINED_ENTRIES_COL
    )
    return joined, lambda array: F.transform(
        array, lambda _, position: F.try_element_at(_JOINED_ENTRIES_COL, position)
    )


def label_reviews(reviews: DataFrame) -> DataFrame:
    """Derive ``sentiment_label`` from the compound score."""
    return reviews.withColumn(
        "sentiment_label", score_to_label(F.col("sentiment_compound"))
    )


def flag_blank_text(reviews: DataFrame) -> DataFrame:
    """Add ``is_blank``, true for reviews that have no text to score."""
    return reviews.withColumn("is_blank", is_blank(F.col("review_text")))


def scoring_counts(deliveries: DataFrame) -> DataFrame:
    """Count scorable rows and rows skipped as blank, per batch and game."""
    has_blank_text = F.col("is_blank")
    return (
        flag_blank_text(deliveries)
        .groupBy("batch_id", "appid")
        .agg(
            F.count_if(~has_blank_text).alias("scored"),
            F.count_if(has_blank_text).alias("skipped"),
        )
    )


@functools.cache
def _build_score_expr(rules: ValenceRules) -> Column:
    """Build the scoring expression. Cached because it is slow to build and streams need it for every micro-batch."""
    return compound_score(F.col("review_text"), F.col(_PASSAGE_COL), rules)
