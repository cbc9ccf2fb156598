"""Test the quality rules and the Kneser-Ney model against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playerpulse.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    fit_kneser_ney,
    score_perplexity,
)
from playerpulse.llm.quality_rules import apply_quality_rules
from playerpulse.llm.text_statistics import COUNT_COLUMNS, text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    generate_long_text,
    generate_text,
    split,
    add_conflicting_columns,
)


def plain_counts(text: str | None) -> list[int]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def extract_ngrams(text: str | None, order: int) -> list[tuple[int, ...]]:
    symbols = [START] * (order - 1) + list((text or "").encode()) + [END]
    return [
        tuple(symbols[start : start + order])
        for start in range(len(symbols) - order + 1)
    ]


class ReferenceKneserNey:
    """Textbook recursive implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = [
                0,
                *(self._discount(Counter(counts.values()), k) for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def _discount(count_freqs: Counter, k: int) -> float:
        if count_freqs[k] and count_freqs[1] + count_freqs[2]:
            estimate = (
                k
                - (k + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[k + 1]
                / count_freqs[k]
            )
            if 0 < estimate <= k:
                return estimate
        return FALLBACK_DISCOUNTS[k - 1]

    def probability(self, ngram: tuple[int, ...]) -> float:
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text: str | None) -> float:
        ngrams = extract_ngrams(text, self.order)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a ", "b\n", "é#", " ", "\x85"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_counts_match_reference(texts):
    for batch in (texts, [*texts, *texts, *EDGE_CASE_TEXTS[1:]]):
        counts = text_counts(pa.array(["skipped", *batch]).slice(1))
        assert [list(row) for row in zip(*map(counts.get, COUNT_COLUMNS))] == list(
            map(plain_counts, batch)
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_text(random.Random(0), 200)], 3)
    for context in (b"ka", b"zz", b"zk"):
        assert sum(
            model.probability((*context, byte)) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_entries"), [(4, 10**6), (3, 150), (1, 0)])
def test_perplexities_match_reference_across_broadcast_limits(
    spark, order, broadcast_entries
):
    rng = random.Random(order)
    train_texts_by_lang = {
        "aa": [generate_text(rng, 80) for _ in range(6)],
        None: EDGE_CASE_TEXTS,
        "unseen": [],
    }
    train_rows = [
        (text, lang) for lang, texts in train_texts_by_lang.items() for text in texts
    ]
    held_out_rows = [
        (generate_text(rng, 30, "ka zu qo"), lang) for lang in train_texts_by_lang
    ]

    def make_docs_df(rows):
        return documents(
            spark, [text for text, _ in rows], lang=[lang for _, lang in rows]
        )

    scored_df = score_perplexity(
        make_docs_df(train_rows + held_out_rows),
        fit_kneser_ney(make_docs_df(train_rows), order, broadcast_entries),
    )
    reference_models = {
        lang: ReferenceKneserNey(texts, order)
        for lang, texts in train_texts_by_lang.items()
    }
    expected = [
        reference_models[lang].perplexity(text)
        for text, lang in train_rows + held_out_rows
    ]
    assert [
        row["perplexity"] for row in collect_sorted_by_key(scored_df)
    ] == pytest.approx(expected)


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rng = random.Random(3)
    letters = " ".join("abcdefghijklmnopqrstuvwxyz")
    typical_texts = [generate_text(rng, 300) for _ in range(60)]
    gibberish_text = generate_text(rng, 300, letters)
    repetitive_text = " ".join(f"{'dri' * 9}{generate_text(rng, 1)}" for _ in range(60))
    high_entropy_texts = [generate_text(rng, 300, letters) for _ in range(30)]
    docs_df = documents(
        spark,
        [gibberish_text, repetitive_text, *typical_texts, *high_entropy_texts],
        lang=["aa"] * 62 + [None] * 30,
    )
    high_outlier, low_outlier, *inliers = collect_sorted_by_key(
        apply_quality_rules(docs_df)
    )
    assert (
        high_outlier["perplexity"] > high_outlier["max_perplexity"]
        and low_outlier["perplexity"] < low_outlier["min_perplexity"]
    )
    assert [
        (row["base_failed"], row["kept"]) for row in (high_outlier, low_outlier)
    ] == [(False, False)] * 2
    assert all(row["kept"] for row in inliers)


def test_evaluates_edge_case_duplicate_and_very_long_rows(spark):
    unique_words = [f"w{i}" for i in range(40)]
    at_limit, over_limit = (
        " ".join([*"abcde", *middle, *"abcde"])
        for middle in (unique_words, unique_words[1:])
    )
    texts = [
        " ".join(unique_words[:9]),
        " ".join(unique_words[:10]),
        at_limit,
        over_limit,
        generate_long_text(),
        *EDGE_CASE_TEXTS,
        "x",
        "x",
    ]
    ids = [*range(len(texts) - 2), None, None]
    rows = collect_sorted_by_key(
        apply_quality_rules(
            add_conflicting_columns(
                documents(spark, texts, doc_id=ids), "kept", "n_words", "language"
            )
        )
    )
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(plain_counts, texts)
    )
    assert [row["base_failed"] for row in rows[:7]] == [
        True,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert not any(row["kept"] for row in rows if row["base_failed"])


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
