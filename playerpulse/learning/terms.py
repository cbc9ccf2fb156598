"""Text feature extraction for the learned models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerpulse.functions.conditions import any_of
from playerpulse.functions.lookup import evaluate_once
from playerpulse.functions.text import build_bigrams, lowercase_array, tokens

# English negation words, in addition to those that end in "n't".
NEGATORS = ("cannot", "hardly", "never", "no", "not")

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)


def extract_english_terms(text: Column) -> Column:
    """Return lowercase tokens, prefixed ``not:`` up to two after a negator and ``but:`` up to three before "but".

    Context changes the meaning of "good" in "not good" and "good but short", so each variant gets its own weight.
    """

    def is_negator(token: Column) -> Column:
        return (
            token.isin(*NEGATORS)
            | token.endswith("n't")
            | token.endswith("n\N{RIGHT SINGLE QUOTATION MARK}t")
        )

    def prefix_tokens(lower_tokens: Column, negator_flags: Column) -> Column:
        def prefix_token(token: Column, position: Column) -> Column:
            is_negated = any_of(
                F.get(negator_flags, position - offset) for offset in (1, 2)
            )
            precedes_but = any_of(
                F.get(lower_tokens, position + offset) == "but" for offset in (1, 2, 3)
            )
            return F.concat_ws(
                ":", F.when(is_negated, "not"), F.when(precedes_but, "but"), token
            )

        return F.transform(lower_tokens, prefix_token)

    def build_terms(lower_tokens: Column) -> Column:
        return evaluate_once(
            F.transform(lower_tokens, is_negator),
            lambda flags: prefix_tokens(lower_tokens, flags),
        )

    return evaluate_once(lowercase_array(tokens(text)), build_terms)


def extract_terms_with_char_ngrams(text: Column) -> Column:
    """Combine ``extract_english_terms`` with character 1-, 2- and 3-grams for scripts written without spaces."""
    char_ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?=([{_UNSPACED_SCRIPTS}]{{{length}}}))"), 1)
        for length in (1, 2, 3)
    ]
    combined_terms = F.concat(
        extract_english_terms(F.regexp_replace(text, f"[{_UNSPACED_SCRIPTS}]+", " ")),
        *char_ngrams,
    )
    return F.when(text.rlike(f"[{_UNSPACED_SCRIPTS}]"), combined_terms).otherwise(
        extract_english_terms(text)
    )


def strip_term_prefix(term: Column) -> Column:
    """Remove the context prefixes added by ``extract_english_terms``."""
    return F.regexp_replace(term, "^(not:)?(but:)?", "")


def extract_multilingual_terms(text: Column) -> Column:
    """Extract words, symbols and their bigrams. In scripts without spaces, each character is treated as a word."""
    token_pattern = (
        rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+|\p{{So}}"
    )
    matches = F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 0)
    return evaluate_once(
        matches, lambda unigrams: F.concat(unigrams, build_bigrams(unigrams))
    )
