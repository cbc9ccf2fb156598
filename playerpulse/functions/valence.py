"""Rules that combine the lexicon entries of a text's tokens into a compound sentiment score.

They follow Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text"
(ICWSM 2014): capitalisation, modifiers, negation, a contrastive "but" and punctuation all adjust a word's valence.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerpulse.functions.conditions import any_of
from playerpulse.functions.lookup import evaluate_once
from playerpulse.functions.text import is_upper_case, lowercase_array, occurrences

# A lexicon entry stores a token's valence in the struct field named after its kind.
ENTRY_KINDS = ("word", "modifier", "negator")
ENTRY_TYPE = "struct<word:double,modifier:double,negator:double>"

# Maps an array of lowercase tokens to an array of lexicon entries, with null for unknown tokens.
EntryLookup = Callable[[Column], Column]

# Valences are fixed-point multiples of 1e-12, so opposite valences sum to exactly zero with no signed residual.
_SCALE = 1e12


@dataclass(frozen=True)
class ValenceRules:
    """Scoring rule parameters, defaulting to the published values."""

    capitals_boost: float = 0.733
    capitals_boost_modifiers: bool = False
    reach: tuple[float, ...] = (1.0, 0.95, 0.9)
    # (negator, window size in tokens) pairs for negators with a shorter scope than the default.
    short_negators: tuple[tuple[str, int], ...] = ()
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    per_exclamation: float = 0.292
    max_exclamations: int = 4
    per_question: float = 0.18
    max_questions: int = 3
    many_questions: float = 0.96
    normaliser: float = 15.0


def extract_valence_features(
    tokens: Column, lookup_entries: EntryLookup, rules: ValenceRules
) -> Column:
    """Build the feature struct used by the scoring rules: three per-token arrays and two text-level fields."""

    def build_features(raw_tokens: Column, lowercase_tokens: Column) -> Column:
        return F.struct(
            raw_tokens.alias("tokens"),
            lowercase_tokens.alias("lowered"),
            lookup_entries(lowercase_tokens).alias("entries"),
            F.exists(raw_tokens, lambda token: ~is_upper_case(token)).alias(
                "mixed_case"
            ),
            (F.array_position(lowercase_tokens, rules.contrast_word) - 1).alias(
                "contrast_at"
            ),
        )

    return evaluate_once(
        tokens,
        lambda raw_tokens: evaluate_once(
            lowercase_array(raw_tokens),
            lambda lowercase_tokens: build_features(raw_tokens, lowercase_tokens),
        ),
    )


def compound_score(text: Column, features: Column, rules: ValenceRules) -> Column:
    """Compute the score in [-1, 1] to four decimal places: 0 if no token is a known word, null if there are no tokens."""
    total = evaluate_once(
        features,
        lambda x: F.when(F.array_size(x.tokens) > 0, _sum_word_valences(x, rules)),
    )
    emphasised = evaluate_once(
        total,
        lambda value: value + F.signum(value) * _punctuation_emphasis(text, rules),
    )
    return F.round(
        evaluate_once(
            emphasised, lambda value: value / F.sqrt(value * value + rules.normaliser)
        ),
        4,
    )


def _sum_word_valences(features: Column, rules: ValenceRules) -> Column:
    def get_caps_boost(position: Column) -> Column:
        token = F.get(features.tokens, position)
        has_uppercase = token != F.get(features.lowered, position)
        return F.when(
            has_uppercase & features.mixed_case & is_upper_case(token),
            rules.capitals_boost,
        ).otherwise(0.0)

    def apply_preceding_token(
        value: Column, position: Column, offset: Column
    ) -> Column:
        entry = F.get(features.entries, position)
        weight = F.get(F.lit(list(rules.reach)), offset)
        boost = entry["modifier"]
        if rules.capitals_boost_modifiers:
            boost = boost + get_caps_boost(position)
        adjusted = F.coalesce(
            _boost_magnitude(value, boost * weight),
            F.rint(value * entry["negator"]),
            value,
        )
        out_of_scope = [
            (offset >= window_size) & (F.get(features.lowered, position) == negator)
            for negator, window_size in rules.short_negators
        ]
        return F.when(any_of([entry.isNull(), *out_of_scope]), value).otherwise(
            adjusted
        )

    def compute_valence(entry: Column, position: Column) -> Column:
        base_valence = _boost_magnitude(
            F.rint(entry["word"] * _SCALE), get_caps_boost(position)
        )
        adjusted_valence = F.aggregate(
            F.lit(list(range(len(rules.reach)))),
            base_valence,
            lambda acc, offset: apply_preceding_token(
                acc, position - offset - 1, offset
            ),
        )
        weighted_valence = F.rint(
            adjusted_valence * _contrast_weight(position, features.contrast_at, rules)
        )
        return F.when(entry["word"].isNotNull(), weighted_valence).otherwise(0.0)

    valences = F.transform(features.entries, compute_valence)
    return F.aggregate(valences, F.lit(0.0), lambda acc, x: acc + x) / _SCALE


def _boost_magnitude(scaled_valence: Column, boost: Column) -> Column:
    return scaled_valence + F.rint(boost * _SCALE) * F.signum(scaled_valence)


def _contrast_weight(
    position: Column, contrast_position: Column, rules: ValenceRules
) -> Column:
    return (
        F.when((contrast_position < 0) | (position == contrast_position), 1.0)
        .when(position < contrast_position, rules.before_contrast)
        .otherwise(rules.after_contrast)
    )


def _punctuation_emphasis(text: Column, rules: ValenceRules) -> Column:
    def get_question_boost(count: Column) -> Column:
        return (
            F.when(count > rules.max_questions, rules.many_questions)
            .when(count > 1, count * rules.per_question)
            .otherwise(0.0)
        )

    exclamation_count = F.least(occurrences(text, "!"), F.lit(rules.max_exclamations))
    return exclamation_count * rules.per_exclamation + evaluate_once(
        occurrences(text, "?"), get_question_boost
    )
