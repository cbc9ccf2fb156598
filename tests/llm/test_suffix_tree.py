"""Test suffix-tree scores against a dict-based reference that finds the longest matching state for each token."""

import functools
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from playerpulse.llm import queries
from playerpulse.llm.suffix_tree import fit_suffix_tree, score_with_suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    split_lowercase_words,
    add_conflicting_columns,
)
from tests.support import (
    get_data_dir,
    measure_peak_shuffle_bytes,
    collect_sorted_tuples,
)

END, UNSEEN = " end", " unseen"


class ReferenceSuffixTree:
    def __init__(
        self, texts, max_depth: int, min_probability: float, min_divergence: float
    ):
        self.followers = defaultdict(Counter)
        for text in texts:
            tokens = [*split_lowercase_words(text), END]
            for pos, token in enumerate(tokens):
                for depth in range(min(pos, max_depth) + 1):
                    self.followers[tuple(tokens[pos - depth : pos])][token] += 1
        self.max_depth, self.root = max_depth, self.followers[()]
        self.probability = functools.cache(self._probability)
        min_count = max(2, min_probability * self.root.total())
        self.examined = [
            context
            for context, counts in self.followers.items()
            if context and counts.total() >= min_count
        ]
        selected_contexts = [
            context
            for context in self.examined
            if self.divergence(context) >= min_divergence
        ]
        self.states = {
            (),
            *(
                context[start:]
                for context in selected_contexts
                for start in range(len(context))
            ),
        }

    def _probability(self, context: tuple, token: str) -> float:
        counts = self.followers[context]
        if not context:
            return (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        return (
            max(counts[token] - 1, 0)
            + len(counts) * self.probability(context[1:], token)
        ) / counts.total()

    def divergence(self, context: tuple) -> float:
        prob_pairs = [
            (self.probability(context, t), self.probability(context[1:], t))
            for t in (*self.root, UNSEEN)
        ]
        assert sum(prob for prob, _ in prob_pairs) == pytest.approx(1)
        return sum(
            prob * math.log(prob / parent_prob) for prob, parent_prob in prob_pairs
        )

    def row(self, text: str | None) -> list[float]:
        tokens = [*split_lowercase_words(text), END]
        base_score = 0.0
        score = 0.0
        for pos, token in enumerate(tokens):
            suffixes = (
                tuple(tokens[start:pos])
                for start in range(max(0, pos - self.max_depth), pos + 1)
            )
            base_score += math.log10(self.probability((), token))
            score += math.log10(
                self.probability(
                    next(filter(self.states.__contains__, suffixes)), token
                )
            )
        return [
            len(tokens),
            sum(token in self.root for token in tokens),
            self.root.total(),
            base_score,
            score,
        ]


def generate_phrase_text(rng: random.Random, n_phrases: int) -> str:
    """Generate text that mixes single words with phrases whose last word depends on their first."""
    phrases = ["a b c d", "x b c y", "A b", "b c", *"abcdexyz"]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(300)}"]) for _ in range(n_phrases)
    )


@pytest.mark.parametrize("broadcast_entries", [10**6, 20])
def test_scores_match_reference_across_broadcast_limits(spark, broadcast_entries):
    rng = random.Random(10)
    train_texts = [
        *(generate_phrase_text(rng, 80) for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts,
        generate_phrase_text(rng, 50) + " never seen",
        generate_phrase_text(rng, 60_000),
        "a b",
        "a b",
    ]
    reference = ReferenceSuffixTree(train_texts, 3, 0.002, 0.2)
    assert {len(state) for state in reference.states} == {0, 1, 2, 3} and len(
        reference.states
    ) < 0.8 * len(reference.examined)

    train_df = add_conflicting_columns(
        documents(spark, train_texts), "word", "state"
    ).repartition(3)
    tree = fit_suffix_tree(
        train_df, 3, math.ceil(0.002 * reference.root.total()), 0.2, broadcast_entries
    )
    eval_df = add_conflicting_columns(
        documents(spark, texts, doc_id=[*range(len(texts) - 2), None, None]),
        "score",
        "words",
    )
    for row, text in zip(
        collect_sorted_by_key(score_with_suffix_tree(eval_df, tree)), texts, strict=True
    ):
        assert list(row.values())[1:] == pytest.approx(reference.row(text))


@pytest.mark.parametrize("broadcast_entries", [10**6, 5])
def test_context_seen_twice_is_candidate_regardless_of_corpus_size(
    spark, broadcast_entries
):
    rng = random.Random(14)
    train_texts = [
        *["p q r s", "t q r u"] * 2,
        *(generate_phrase_text(rng, 40) for _ in range(10)),
        "la " * 100_000,
    ]
    texts = [*train_texts, "p q r u", generate_phrase_text(rng, 200)]
    reference = ReferenceSuffixTree(train_texts, 3, 0, 0.05)
    assert ("p", "q", "r") in reference.states

    tree = fit_suffix_tree(
        documents(spark, train_texts), max_broadcast_entries=broadcast_entries
    )
    for row, text in zip(
        collect_sorted_by_key(score_with_suffix_tree(documents(spark, texts), tree)),
        texts,
        strict=True,
    ):
        assert list(row.values())[1:] == pytest.approx(reference.row(text))
    assert tree.states.count() == len(reference.states - {()})


@pytest.mark.parametrize(
    ("max_depth", "broadcast_entries"), [(0, 10**6), (1, 0), (3, 10**6), (4, 6)]
)
def test_skewed_words_split_across_tasks_are_fully_counted_and_scored(
    spark, max_depth, broadcast_entries
):
    rng = random.Random(21)
    train_texts = [
        *(generate_phrase_text(rng, 80) for _ in range(40)),
        "la " * 2_000,
        *["a", "b c", "", None] * 3,
    ]
    texts = [*train_texts, generate_phrase_text(rng, 300), "la la b c never"]
    reference = ReferenceSuffixTree(train_texts, max_depth, 0, 0.05)
    assert reference.root["b"] > 1_000

    train_df = documents(spark, train_texts).repartition(3)
    tree = fit_suffix_tree(
        train_df,
        max_depth,
        max_broadcast_entries=broadcast_entries,
        tokens_per_task=400,
    )
    for row, text in zip(
        collect_sorted_by_key(score_with_suffix_tree(documents(spark, texts), tree)),
        texts,
        strict=True,
    ):
        assert list(row.values())[1:] == pytest.approx(reference.row(text), rel=1e-8)
    states = tree.states.collect()
    expected = sorted(map(reference.divergence, reference.states - {()}))
    assert sorted(state.divergence for state in states) == pytest.approx(expected)
    assert {state.parent for state in states} <= {0, *(state.state for state in states)}


def test_peak_shuffle_bytes_per_token_are_bounded(spark):
    rng = random.Random(22)
    texts = [
        " ".join(f"w{rng.randrange(2_000)}" for _ in range(1_000)) for _ in range(400)
    ]
    docs_df = documents(spark, [*texts, *texts[:40]])
    peak_bytes, scores = measure_peak_shuffle_bytes(
        spark,
        lambda: collect_sorted_by_key(
            score_with_suffix_tree(docs_df, fit_suffix_tree(docs_df))
        ),
    )
    assert 0 < peak_bytes < 8 * sum(row["n_tokens"] for row in scores)
    assert [row["score"] for row in scores[:40]] == [
        row["score"] for row in scores[400:]
    ]


def test_weights_are_stored_in_packed_form(spark):
    rng = random.Random(23)
    texts = [
        " ".join(f"w{rng.randrange(20_000)}" for _ in range(1_000)) for _ in range(200)
    ]
    tree = fit_suffix_tree(documents(spark, texts * 2))
    file_metadata = [pq.read_metadata(path) for path in tree.ngrams.inputFiles()]
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    n_stored_values = sum(
        max(group.column(i).num_values for i in range(group.num_columns))
        for group in row_groups
    )
    assert 0 < n_stored_values < tree.states.count()


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = (
        queries.language_model_scores(spark, get_data_dir("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0
    assert held_out.n_known.sum() < held_out.n_tokens.sum()


def test_tree_fitted_on_empty_corpus_scores_zero(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert collect_sorted_tuples(
        score_with_suffix_tree(documents(spark, ["a b"]), tree)
    ) == [(0, 3, 0, 0, 0.0, 0.0)]
    assert score_with_suffix_tree(documents(spark, []), tree).isEmpty()
