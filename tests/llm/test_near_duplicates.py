"""Check near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from playerpulse.llm import near_duplicates
from playerpulse.llm.components import connected_components
from playerpulse.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from playerpulse.llm.shingles import compute_half_keys
from playerpulse.operators.joins import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    split_lowercase_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts, shingle_words: int) -> list[tuple]:
    def build_shingles(words):
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingles = [build_shingles(split_lowercase_words(text)) for text in texts]
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (i, len(shingles[i]), min_id, i == min_id)
        for i, min_id in find_connected_components(range(len(shingles)), edges).items()
    ]


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-threshold duplicates with and without their original, chained edits, and texts sharing a passage."""
    rng = random.Random(5)
    original, omitted_original, passage = (generate_text(rng, 120) for _ in range(3))
    texts = [
        original,
        original.upper(),
        *[edited(rng, original, rng.randint(0, 9)) for _ in range(60)],
    ]
    texts += [edited(rng, omitted_original, rng.randint(1, 6)) for _ in range(60)]
    texts += itertools.accumulate(
        range(40), lambda text, _: edited(rng, text, 2), initial=generate_text(rng, 120)
    )
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 50)) for _ in range(40)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("shingle_words", "broadcast_rows"), [(2, "1000000"), (5, "0")]
)
def test_groups_match_brute_force(spark, shingle_words, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    texts = generate_near_duplicate_texts()
    docs = add_conflicting_columns(
        documents(session, texts), "digest", "component", "kept"
    ).repartition(3)
    assert collect_sorted_tuples(
        near_duplicate_groups(docs, MinHashSettings(shingle_words))
    ) == brute_force_duplicate_groups(texts, shingle_words)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    groups_df = near_duplicate_groups(
        documents(
            spark,
            [
                make_text("a", 100),
                make_text("a", 80),
                make_text("b", 100),
                make_text("b", 79),
            ],
        )
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each call that verifies pairs by comparing their texts."""
    counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return counts


def test_cluster_just_below_threshold_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(15)
    template = generate_text(rng, 200)
    texts = [edited(rng, template, 4) for _ in range(900)]
    expected = brute_force_duplicate_groups(texts, 5)
    assert (
        collect_sorted_tuples(near_duplicate_groups(documents(spark, texts)))
        == expected
    )
    assert sum(compared) < 8 * len(texts) and 1 < len(
        {row[2] for row in expected}
    ) < len(texts)


def test_comparison_count_is_linear_for_large_group_and_shared_passage(spark, compared):
    rng = random.Random(6)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 150)
    texts = [
        *(edited(rng, original, rng.randint(1, 4)) for _ in range(1_000)),
        *[original] * 500,
    ]
    texts += [f"{passage} {generate_text(rng, 45)}" for _ in range(500)]
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert collect_sorted_tuples(groups_df, "component_id") == [(0,)] * 1_500 + [
        (doc_id,) for doc_id in range(1_500, 2_000)
    ]
    assert sum(compared) < 2 * len(texts)


def test_half_key_lsh_miss_rate_matches_miss_probability():
    settings = MinHashSettings(collections=14)
    rng = np.random.default_rng(0)
    unions = rng.integers(-(2**63), 2**63, (20_000, 50))
    left, right = (
        compute_half_keys(list(subsets), 14, 4, seed=0)
        for subsets in (unions[:, :45], unions[:, 5:])
    )
    assert ((left == right).sum(axis=1) < 2).mean() == pytest.approx(
        settings.miss_probability(), rel=0.3
    )
    assert MinHashSettings().miss_probability() < 1e-4
    with pytest.raises(ValueError, match="miss"):
        MinHashSettings(min_percent=50)


def test_deduplication_handles_long_texts_duplicate_ids_and_null_ids(spark):
    long_text = generate_long_text()
    texts = [
        long_text,
        f"{long_text} and a new end",
        "twice",
        "twice",
        "twice",
        "twice",
        None,
        None,
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, doc_id=[1, 2, 3, 3, 4, None, 5, 6]), "kept", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (3,),
        (5,),
        (6,),
    ]


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_handles_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(7).sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *((900, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    component_ids = find_connected_components(set(itertools.chain(*edges)), edges)
    actual_df = connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    assert collect_sorted_tuples(actual_df) == sorted(
        (node, min_id) for node, min_id in component_ids.items() if node != min_id
    )
