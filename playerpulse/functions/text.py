"""Column expressions for blank checks, tokenisation and other text processing."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the four information separators, as the body of a regex character class.
WHITE_SPACE = r"\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85"

_NON_SPACE_PATTERN = f"[^{WHITE_SPACE}]"
_WORD_CHAR_PATTERN = rf"[^{WHITE_SPACE}\p{{Punct}}]"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or whitespace-only. Never returns null."""
    return ~F.coalesce(text.rlike(_NON_SPACE_PATTERN), F.lit(False))


def tokens(text: Column, phrases: Iterable[str] = ()) -> Column:
    """Split on whitespace and strip ASCII punctuation from both ends of each token, in one pass.

    To preserve emoticons, a token keeps its punctuation if fewer than three characters would remain. Each of
    ``phrases`` is matched case-insensitively as a single token when its words are separated by single spaces.
    """
    token_patterns = [
        f"{_WORD_CHAR_PATTERN}{_NON_SPACE_PATTERN}+{_WORD_CHAR_PATTERN}",
        f"{_NON_SPACE_PATTERN}+",
    ]
    strippable_pattern = f"{_NON_SPACE_PATTERN}{{2,}}{_WORD_CHAR_PATTERN}"
    if phrase_alternation := "|".join(
        map(re.escape, sorted(phrases, key=len, reverse=True))
    ):
        phrase_pattern = (
            rf"(?i:{phrase_alternation})(?=\p{{Punct}}*+(?!{_NON_SPACE_PATTERN}))"
        )
        token_patterns.insert(0, phrase_pattern)
        strippable_pattern += f"|{phrase_pattern}"
    pattern = rf"(?:\p{{Punct}}++(?={strippable_pattern}))?({'|'.join(token_patterns)})\p{{Punct}}* *"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def lowercase_array(strings: Column) -> Column:
    """Lowercase every element of an array."""
    return F.transform(strings, lambda string: F.lower(string))


def words(text: Column) -> Column:
    """Extract the maximal runs of Unicode letters, lowercased and in order."""
    return lowercase_array(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))


def split_sentences(text: Column) -> Column:
    """Split on line feeds and on whitespace directly after a full stop, exclamation mark or question mark."""
    return F.split(text, rf"\n|(?<=[.!?])[{WHITE_SPACE}]")


def build_bigrams(strings: Column, separator: str = " ") -> Column:
    """Concatenate each pair of adjacent array elements with ``separator``."""
    shifted = F.slice(strings, 2, F.array_size(strings))
    bigrams = F.zip_with(
        strings, shifted, lambda left, right: F.concat(left, F.lit(separator), right)
    )
    return F.array_compact(bigrams)


def is_upper_case(token: Column) -> Column:
    """Return whether a token has uppercase letters and no lowercase or titlecase letters."""
    return ~token.rlike(r"[\p{IsLowercase}\p{IsTitlecase}]") & token.rlike(
        r"\p{IsUppercase}"
    )


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of a character in the text."""
    return F.array_size(F.split(text, re.escape(character))) - 1


def digest(text: Column) -> Column:
    """Return a SHA-256 digest, which replaces the text in shuffles and state when only equality matters."""
    return F.unhex(F.sha2(text, 256))


def snippet(text: Column, length: int = 70) -> Column:
    """Truncate the text to ``length`` characters for display in a list."""
    return F.substring(text, 1, length)
