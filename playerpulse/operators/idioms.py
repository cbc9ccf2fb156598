"""Sentiment scoring with support for emoji, idioms, special-case words and all-caps modifiers.

All but the last are handled through the vocabulary: phrases and emoji become single tokens with their own lexicon
entries, and the standard scoring rules then apply.
"""

import re
import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.lookup import build_map_lookup
from playerpulse.functions.text import WHITE_SPACE, tokens
from playerpulse.functions.valence import ValenceRules
from playerpulse.operators.joins import union_by_name
from playerpulse.operators.ordering import first_per_key
from playerpulse.operators.scoring import score_reviews

# Phrases whose valence differs from that of their words. Zero marks one that only looks like sentiment or negation.
IDIOMS = {
    "at least": 0.0,
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "no doubt": 0.0,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "very least": 0.0,
    "without a doubt": 0.0,
    "without doubt": 0.0,
    "yeah right": -2.0,
}

# Phrases that weaken the next word.
HEDGES = dict.fromkeys(("just enough", "kind of", "sort of"), -0.293)

# Valence multipliers for the following words: negators flip the polarity, while "never so good" is strong praise.
EXTRA_NEGATORS = {
    **dict.fromkeys(
        (
            "cannot",
            "least",
            "neither",
            "no",
            "none",
            "nor",
            "nothing",
            "rarely",
            "without",
        ),
        -0.74,
    ),
    **dict.fromkeys(("never so", "never this"), 1.25),
}

# Negation scope in tokens, limited so that phrases such as "nothing but good" stay positive.
NEGATION_SCOPE_OVERRIDES = {"least": 1, "no": 2, "none": 1, "nothing": 1}

# Verb stems that take the suffix "n't", which players also write without the apostrophe.
CONTRACTED_VERBS = (
    "ai are ca could did do does had has have is should was were wo would".split()
)
CONTRACTIONS = {
    verb + suffix: -0.74 for verb in CONTRACTED_VERBS for suffix in ("n't", "nt")
}

# Common modifiers and negators, for lexicons that contain only sentiment words.
INTENSIFIERS = "absolutely completely especially extremely highly incredibly really so totally truly utterly very"
DAMPENERS = (
    "almost barely hardly kinda less marginally partly scarcely slightly somewhat sorta"
)
MODIFIERS = {
    **dict.fromkeys(INTENSIFIERS.split(), 0.293),
    **dict.fromkeys(DAMPENERS.split(), -0.293),
}
NEGATORS = {"never": -0.74, "not": -0.74, **CONTRACTIONS}

# Unicode pictograph blocks, and code points that only affect rendering (variation selectors, joiner, skin tones).
EMOJI_BLOCKS = ((0x2600, 0x27BF), (0x2B00, 0x2BFF), (0x1F300, 0x1FAFF))
EMOJI_STYLING = r"[\x{FE0E}\x{FE0F}\x{200D}\x{1F3FB}-\x{1F3FF}]"

# Idiom and emoji lists are capped because they are embedded in a regular expression.
MAX_LIST_ENTRIES = 10_000

_ORIGINAL_TEXT_COL = "_written_text"


def score_with_idioms_and_emoji(
    reviews: DataFrame,
    lexicon: DataFrame,
    key: str = "review_id",
    idioms: DataFrame | None = None,
    emoji_descriptions: DataFrame | None = None,
) -> DataFrame:
    """Compute the sentiment score and label of each review using the full rule set.

    ``idioms`` extends the built-in idioms with a ``valence`` per ``phrase``. When phrases overlap, the leftmost match
    wins, then the longest. Each ``emoji`` in ``emoji_descriptions`` is replaced with its ``description`` for scoring.
    """
    idiom_valences = IDIOMS | _collect_as_dict(idioms, "phrase", "valence")
    phrases = [
        phrase
        for phrase in (*idiom_valences, *HEDGES, *EXTRA_NEGATORS)
        if " " in phrase
    ]
    rules = ValenceRules(
        capitals_boost_modifiers=True,
        short_negators=tuple(NEGATION_SCOPE_OVERRIDES.items()),
    )
    text = F.col("review_text")
    expanded_text = _replace_emoji(
        text, _collect_as_dict(emoji_descriptions, "emoji", "description")
    )
    preprocessed = reviews.withColumns(
        {_ORIGINAL_TEXT_COL: text, "review_text": expanded_text}
    )
    scored = score_reviews(
        preprocessed,
        extend_lexicon(lexicon, idiom_valences),
        key,
        rules,
        tokens(_normalize_text(text), phrases),
    )
    return scored.withColumn("review_text", F.col(_ORIGINAL_TEXT_COL)).drop(
        _ORIGINAL_TEXT_COL
    )


def extend_lexicon(
    lexicon: DataFrame, idioms: Mapping[str, float] = IDIOMS
) -> DataFrame:
    """Add phrases, special-case words and emoji to the lexicon.

    Special-case words override existing entries. Emoji already in the lexicon keep their valence; the rest get
    the summed valence of the words in their Unicode name.
    """
    overrides = _create_lexicon_df(
        lexicon.sparkSession,
        word=idioms,
        modifier=HEDGES,
        negator=EXTRA_NEGATORS | CONTRACTIONS,
    )
    cleaned_lexicon = lexicon.withColumn(
        "token", F.regexp_replace("token", EMOJI_STYLING, "")
    )
    return _merge_by_precedence(
        overrides, cleaned_lexicon, _score_emoji_by_name(lexicon)
    )


def with_function_words(lexicon: DataFrame) -> DataFrame:
    """Add the common English modifiers and negators to a lexicon of sentiment words."""
    return _merge_by_precedence(
        _create_lexicon_df(lexicon.sparkSession, modifier=MODIFIERS, negator=NEGATORS),
        lexicon,
    )


def _collect_as_dict(df: DataFrame | None, key: str, value: str) -> dict:
    rows = [] if df is None else df.select(key, value).take(MAX_LIST_ENTRIES + 1)
    if len(rows) > MAX_LIST_ENTRIES:
        raise ValueError(f"A list may have at most {MAX_LIST_ENTRIES} values of {key}.")
    return dict(rows)


def _replace_emoji(text: Column, descriptions: Mapping[str, str]) -> Column:
    """Replace emoji with their descriptions, matching the longest sequence first."""
    if not descriptions:
        return text
    emoji_pattern = "|".join(
        map(re.escape, sorted(descriptions, key=len, reverse=True))
    )
    leading_chars = "".join(
        rf"\x{{{code_point:X}}}"
        for code_point in sorted({ord(emoji[0]) for emoji in descriptions})
    )
    segments = F.regexp_extract_all(
        text, F.lit(f"[^{leading_chars}]+|{emoji_pattern}|(?s:.)"), 0
    )
    get_description = build_map_lookup(
        {emoji: f" {description} " for emoji, description in descriptions.items()},
        "string",
    )
    return F.array_join(
        F.transform(
            segments, lambda segment: F.coalesce(get_description(segment), segment)
        ),
        "",
    )


def _merge_by_precedence(*lexicons: DataFrame) -> DataFrame:
    ranked = union_by_name(
        lexicon.withColumn("precedence", F.lit(index))
        for index, lexicon in enumerate(lexicons)
    )
    return first_per_key(ranked, ["token"], ["precedence", "valence"]).drop(
        "precedence"
    )


def _create_lexicon_df(
    spark: SparkSession, **valences_by_kind: Mapping[str, float]
) -> DataFrame:
    rows = [
        {"token": token, "kind": kind, "valence": valence}
        for kind, valences in valences_by_kind.items()
        for token, valence in valences.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _score_emoji_by_name(lexicon: DataFrame) -> DataFrame:
    characters = [
        chr(code_point)
        for first, last in EMOJI_BLOCKS
        for code_point in range(first, last + 1)
    ]
    names = [unicodedata.name(character, "").lower() for character in characters]
    return (
        lexicon.sparkSession.createDataFrame(
            pa.table({"emoji": characters, "name": names})
        )
        .select("emoji", F.explode(F.split("name", " ")).alias("token"))
        .join(lexicon.filter(F.col("kind") == "word"), "token")
        .groupBy(F.col("emoji").alias("token"), "kind")
        .agg(F.sum("valence").alias("valence"))
    )


def _normalize_text(text: Column) -> Column:
    """Convert curly apostrophes to ASCII, pad emoji with spaces and collapse whitespace."""
    emoji_ranges = "".join(
        rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in EMOJI_BLOCKS
    )
    cleaned = F.replace(text, F.lit("\N{RIGHT SINGLE QUOTATION MARK}"), F.lit("'"))
    padded = F.regexp_replace(cleaned, f"([{emoji_ranges}]){EMOJI_STYLING}*", " $1 ")
    return F.regexp_replace(padded, f"[{WHITE_SPACE}]+", " ")
