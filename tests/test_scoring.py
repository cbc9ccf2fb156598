"""Tests for tokenization, scoring rules, sentiment labels and lexicon files."""

import functools
import math
import random
import string
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playerpulse import schemas
from playerpulse.functions.scores import score_to_label
from playerpulse.functions.text import is_blank, tokens, words
from playerpulse.operators.idioms import (
    score_with_idioms_and_emoji,
    with_function_words,
)
from playerpulse.operators.scoring import INLINE_TOKENS_SETTING, score_reviews
from playerpulse.queries import scoring as queries
from playerpulse.session import temporary_defaults
from playerpulse.sources.default_lexicon import default_lexicon
from playerpulse.sources.landing import read_lexicon, read_word_ratings, write_lexicon
from tests import awkward_data
from tests.awkward_data import MODIFIERS, NEGATORS, WORDS
from tests.support import get_data_dir, make_df, collect_sorted_tuples

WORKED_EXAMPLES = {
    "Amazing game!": 0.6476,
    "Total garbage.": -0.5423,
    "good": 0.4588,
    ":)": 0.4588,
    "very good": 0.5095,
    "slightly good": 0.4033,
    "not good": -0.357,
    "not very good": -0.4013,
    "GOOD game": 0.5766,
    "GOOD GAME": 0.4588,
    "Good but boring.": -0.3071,
    "good!!!!!!": 0.6331,
    "Why so terrible??": -0.6313,
    "ha": 0.0258,
    "ha ha": 0.0516,
    "the game!!!": 0.0,
    "ha ha ha meh !!!": 0.0,
    "\u200b": 0.0,
    "": None,
    " \t\n\xa0\u3000\x1f": None,
    None: None,
}


def make_text_df(spark, texts):
    return make_df(spark, "review_id BIGINT, review_text STRING", enumerate(texts))


def score_texts(spark, lexicon, texts, scorer=score_reviews) -> dict:
    return dict(
        collect_sorted_tuples(
            scorer(make_text_df(spark, texts), lexicon),
            "review_text",
            "sentiment_compound",
        )
    )


def normalise_score(raw_score: float) -> float:
    return round(raw_score / math.sqrt(raw_score**2 + 15), 4)


def reference_tokenize(text: str) -> list[str]:
    return [
        stripped if len(stripped := token.strip(string.punctuation)) >= 3 else token
        for token in text.split()
    ]


def reference_score(text: str | None) -> float | None:
    """Compute the expected score by applying the scoring rules token by token in exact arithmetic."""

    def apply_boost(valence: Fraction, boost: Fraction) -> Fraction:
        return valence + boost * ((valence > 0) - (valence < 0))

    raw_tokens = reference_tokenize(text or "")
    lower_tokens = [token.lower() for token in raw_tokens]
    raw_score = Fraction(0)
    for index, token in enumerate(lower_tokens):
        valence = Fraction(str(WORDS.get(token, 0)))
        if raw_tokens[index].isupper() and not all(map(str.isupper, raw_tokens)):
            valence = apply_boost(valence, Fraction("0.733"))
        for previous_token, distance_weight in zip(
            reversed(lower_tokens[:index]), ("1", "0.95", "0.9")
        ):
            valence = apply_boost(
                valence,
                Fraction(str(MODIFIERS.get(previous_token, 0)))
                * Fraction(distance_weight),
            )
            valence *= Fraction(str(NEGATORS.get(previous_token, 1)))
        if "but" in lower_tokens:
            valence *= Fraction("0.5" if index < lower_tokens.index("but") else "1.5")
        raw_score += valence
    if not raw_tokens:
        return None
    question_boost = {0: "0", 1: "0", 2: "0.36", 3: "0.54"}.get(text.count("?"), "0.96")
    return normalise_score(
        apply_boost(
            raw_score,
            Fraction("0.292") * min(text.count("!"), 4) + Fraction(question_boost),
        )
    )


def test_worked_examples(spark, lexicon):
    assert score_texts(spark, lexicon, WORKED_EXAMPLES) == WORKED_EXAMPLES


@pytest.mark.parametrize(
    "inline_limit", ["50000", "0"], ids=["lexicon in the plan", "lexicon joined"]
)
def test_scores_match_reference_implementation(spark, lexicon, inline_limit):
    rng = random.Random(5)
    texts = [awkward_data.text(rng) for _ in range(3_000)]
    with temporary_defaults(spark, {INLINE_TOKENS_SETTING: inline_limit}):
        assert score_texts(spark, lexicon, texts) == {
            text: reference_score(text) for text in texts
        }


def test_long_text_is_scored_without_truncation(spark, lexicon):
    text = "GAME " * 100_000 + "NOT BAD"
    assert score_texts(spark, lexicon, [text]) == {text: normalise_score(2.5 * 0.74)}


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("aB é😀.!:)'\t\u2028", max_size=14), min_size=60, max_size=60))
def test_tokens_are_split_and_stripped(spark, texts):
    tokens_df = make_text_df(spark, texts).select(
        "review_text", tokens(F.col("review_text"))
    )
    assert dict(tokens_df.collect()) == {
        text: reference_tokenize(text) for text in texts
    }


def test_is_blank_matches_python_isspace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + ["\ufeff"]
    blank_df = make_text_df(spark, characters).where(is_blank(F.col("review_text")))
    assert collect_sorted_tuples(blank_df, "review_text") == [
        (character,) for character in characters if character.isspace()
    ]


def test_words_are_extracted_before_lowercasing(spark):
    actual = (
        make_text_df(spark, ["İyi, don't ΟΔΟΣ 4x"])
        .select(words(F.col("review_text")))
        .first()[0]
    )
    assert actual == ["İyi".lower(), "don", "t", "οδος", "x"]


def test_label_thresholds_are_inclusive(spark):
    expected = {
        0.05: "positive",
        0.0499: "neutral",
        0.0: "neutral",
        -0.0499: "neutral",
        -0.05: "negative",
        None: None,
    }
    labelled_df = make_df(spark, "score DOUBLE", zip(expected)).select(
        "score", score_to_label(F.col("score"))
    )
    assert dict(labelled_df.collect()) == expected


def test_scores_idioms_emoji_and_special_case_words(spark, lexicon):
    raw_scores = {
        "This is THE BOMB.": 3.733,
        "(to  die\tfor)": 3.0,
        "the bomber": 0.0,
        "bad ass": 1.5,
        "not the bomb": 3.0 * -0.74,
        "kind of good": 1.707,
        "VERY good": 3.026,
        "no fun": -1.48,
        "no real fun": -1.48,
        "no ads here, fun": 2.0,
        "nothing good": -1.48,
        "nothing but good": 3.0,
        "least fun": -1.48,
        "at least fun": 2.0,
        "without doubt good": 2.0,
        "never so good": 2.5,
        "isn’t good": -1.48,
        "doesnt love": 3.0 * -0.74,
        "game😠😠": -4.6,
        "👍🏽": 3.4,
        "❤ ❤️": 7.2,
        "🎮": 0.0,
    }
    expected = {
        text: normalise_score(raw_score) for text, raw_score in raw_scores.items()
    } | WORKED_EXAMPLES
    assert (
        score_texts(spark, lexicon, expected, score_with_idioms_and_emoji) == expected
    )


def test_supports_custom_idioms_and_emoji_descriptions(spark, lexicon):
    idioms_df = make_df(
        spark,
        schemas.IDIOMS,
        [("hot mess", -3.0), ("hot mess express", 1.0), ("the bomb", -1.0)],
    )
    emoji_df = make_df(
        spark,
        schemas.EMOJI_DESCRIPTIONS,
        [("👍", "good"), ("👍🏽", "very good!"), ("*\u20e3", "hot mess")],
    )
    raw_scores = {
        "Hot\nmess.": -3.0,
        "hot mess express": 1.0,
        "the bomb": -1.0,
        "a👍b": 2.0,
        "👍🏽": 2.585,
        "**\u20e3": -3.0,
    }
    expected = {
        text: normalise_score(raw_score) for text, raw_score in raw_scores.items()
    } | {" ": None, "": None, None: None}
    scorer = functools.partial(
        score_with_idioms_and_emoji, idioms=idioms_df, emoji_descriptions=emoji_df
    )
    assert score_texts(spark, lexicon, expected, scorer) == expected


def test_default_lexicon_needs_no_setup_and_agrees_with_votes(spark):
    lexicon = default_lexicon(spark)
    scores = score_texts(
        spark,
        lexicon,
        ["Amazing game!", "Total garbage.", "not good", "very good", "good"],
    )
    assert (
        min(scores["Amazing game!"], -scores["Total garbage."], -scores["not good"])
        >= 0.05
    )
    assert (
        scores["very good"] > scores["good"]
        and lexicon.where("kind = 'word'").count() > 2_000
    )

    scored_df = queries.score_without_setup(spark, get_data_dir("sf0.01")).where(
        "language = 'english'"
    )
    scored_pdf = scored_df.select("voted_up", "sentiment_compound").dropna().toPandas()
    is_upvote = scored_pdf.voted_up
    assert (
        scored_pdf.sentiment_compound.rank()[is_upvote].mean()
        - (is_upvote.sum() + 1) / 2
    ) / (~is_upvote).sum() >= 0.65


def test_both_scorers_leave_the_same_deliveries_unscored(spark):
    def collect_unscored_flags(query):
        return collect_sorted_tuples(
            query(spark, get_data_dir("sf0.01")).select(
                "arrival_no", F.isnull("sentiment_label")
            )
        )

    assert collect_unscored_flags(
        queries.score_with_idioms_and_emoji
    ) == collect_unscored_flags(queries.score_sentiment)


def test_lexicon_round_trips_through_text_file(spark, lexicon, tmp_path):
    write_lexicon(lexicon, str(tmp_path / "lexicon"))
    assert collect_sorted_tuples(
        read_lexicon(spark, str(tmp_path / "lexicon"))
    ) == collect_sorted_tuples(lexicon)


def test_builds_lexicon_from_word_ratings(spark, tmp_path):
    (tmp_path / "ratings.txt").write_text("Neat\t2.0\t0.4\t[2, 2]\ndull\t-1.7\n")
    imported_lexicon = with_function_words(
        read_word_ratings(spark, str(tmp_path / "ratings.txt"))
    )
    expected = {
        "very neat": normalise_score(2.293),
        "not dull": normalise_score(1.7 * 0.74),
    }
    assert score_texts(spark, imported_lexicon, expected) == expected
