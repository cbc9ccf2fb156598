"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "12 345 !!! #$%",
    "  spaces   around and\tbetween\n\nlines \n",
    "no\u00a0break\u2028line\x1cseparator\x85next \x1f x",
    "İstanbul ΟΔΟΣ Straße e\u0301 ﬁn 𝔘 😀👍🏽 日本語のテキスト \x00",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41> ▁ ▁▁x</w>",
    "it's we'LL 'd ''s",
    "la " * 40,
    "same line\nsame line\n \n \nsame line \nsame line",
    "a" * 301,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split((text or "").translate(_LOWER))


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ten ur sa vo ne dri pa"
) -> str:
    """Generate random sentences in a synthetic language built from the given syllables."""
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0] for word in words
    ).strip()


def generate_long_text() -> str:
    """Generate a text several times larger than a batch."""
    return generate_text(random.Random(0), 150_000) * 9


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0. Pass other columns as lists with one value per text."""
    rows = [
        {
            "doc_id": i,
            "text": text,
            **{name: values[i] for name, values in columns.items()},
        }
        for i, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*names, "row", "count", "a.b c")}
    )


def collect_sorted_by_key(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
