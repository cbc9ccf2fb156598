"""Tests for source mixing: per-source targets, blocks, sampling and permutations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerpulse.llm.mixing import MixSettings, cyclic_weights, permute_index, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    generate_text,
    split,
    add_conflicting_columns,
)
from tests.support import (
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"
SETTINGS = MixSettings(budget=1.5, block_words=16, shard_blocks=50)
SOURCE_WEIGHTS = {"B": 5, "a": 2, "hot": 1, "\uffff": 5, "😀": 2, None: 1}


def allocate_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (budget - sum(capped.values())) * w / sum(uncapped_weights.values())
            for source, w in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(300)),
    ]
    sources = ["😀"] * 3 + rng.choices(
        ["B", "a", "hot", "\uffff", None], [1, 6, 9, 6, 6], k=len(texts) - 3
    )
    return add_conflicting_columns(
        documents(spark, texts, source=sources),
        "size",
        "doc_key",
        "taken",
        "pieces",
        "words",
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), SETTINGS)


@pytest.fixture(scope="module")
def usage(mix):
    return collect_sorted_by_key(mix.usage())


@pytest.fixture(scope="module")
def spans(mix):
    return mix.spans.toPandas().fillna({"source": "none"})


def test_sources_meet_targets_with_at_most_two_epochs_per_document(docs, usage):
    assert [row["size"] for row in usage] == [
        len(split(row["text"])) for row in collect_sorted_by_key(docs)
    ]
    sizes, sampled_counts = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_counts[row["source"]] += row["taken"]
    targets = allocate_budget(sizes, SOURCE_WEIGHTS, 1.5 * sizes.total())
    assert (
        1
        < sum(target == 2 * sizes[source] for source, target in targets.items())
        < len(targets)
    )
    for row in usage:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_counts[source] - targets[source]) <= 0.5
        full_epochs = sampled_counts[source] // max(sizes[source], 1)
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 2) * row["size"]
        )


def test_mix_is_independent_of_duplicate_rows_and_partitioning(docs, usage):
    duplicated_df = docs.union(docs.limit(40)).repartition(7)
    assert (
        collect_sorted_by_key(
            plan_mix(
                duplicated_df, cyclic_weights(duplicated_df, (5, 2, 1)), SETTINGS
            ).usage()
        )
        == usage
    )


def test_blocks_are_full_and_match_their_spans(docs, mix, spans):
    words = [split(row["text"]) for row in collect_sorted_by_key(docs)]
    expected = [
        [
            word
            for span in slot_spans.itertuples()
            for word in words[span.doc_id][span.first_word :][: span.n_words]
        ]
        for _, slot_spans in spans.sort_values("offset").groupby(["source", "slot"])
    ]
    assert sorted(row["words"] for row in collect_dicts(mix.blocks(docs))) == sorted(
        expected
    )
    assert sum(len(block) != SETTINGS.block_words for block in expected) <= 2 * len(
        SOURCE_WEIGHTS
    )
    assert spans.groupby(["source", "epoch", "block"]).slot.nunique().max() == 1


def test_texts_contain_exactly_the_sampled_words(docs, mix, spans):
    originals = [row["text"] for row in collect_sorted_by_key(docs)]
    expected = []
    for (doc_id, _), doc_spans in spans.sort_values("first_word").groupby(
        ["doc_id", "epoch"]
    ):
        words = split(originals[doc_id])
        expected.append(
            (
                doc_id,
                [
                    w
                    for span in doc_spans.itertuples()
                    for w in words[span.first_word :][: span.n_words]
                ],
            )
        )

    mixed_df = mix.texts(docs.union(docs))
    rows = collect_dicts(mixed_df)
    assert mixed_df.columns == docs.columns
    assert sorted((row["doc_id"], split(row["text"])) for row in rows) == sorted(
        expected
    )
    fully_sampled = [
        row for row in rows if split(row["text"]) == split(originals[row["doc_id"]])
    ]
    assert fully_sampled and all(
        row["text"] == originals[row["doc_id"]] for row in fully_sampled
    )


def test_source_counts_per_shard_follow_multinomial_distribution(spark):
    docs = documents(spark, ["w " * 30_000] * 2, source=["a", "b"])
    settings = MixSettings(budget=0.5, block_words=1, shard_blocks=100)
    mix = plan_mix(
        docs, make_df(spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0)]), settings
    )
    counts = (
        mix.spans.where("shard < 280")
        .groupBy("shard")
        .pivot("source", ["a", "b"])
        .count()
        .toPandas()
    )
    assert (counts.a + counts.b == 100).all()
    assert (counts.a.mean(), counts.a.var()) == (
        pytest.approx(75, abs=1),
        pytest.approx(100 * 0.75 * 0.25, rel=0.25),
    )


def test_permute_index_yields_keyed_permutation_for_any_size(spark):
    cases_df = make_df(
        spark,
        "size BIGINT, key BIGINT",
        [(size, key) for size in (1, 2, 7, 64, 1_000) for key in (0, 1)],
    )
    permutation_col = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda n: permute_index(n, F.col("size"), F.col("key")),
    )
    permutations = {
        (size, key): indexes
        for size, key, indexes in cases_df.select("*", permutation_col).collect()
    }
    assert all(
        sorted(indexes) == list(range(size))
        for (size, _), indexes in permutations.items()
    )
    assert (
        np.abs(
            np.corrcoef([range(1_000), permutations[1_000, 0], permutations[1_000, 1]])
            - np.eye(3)
        ).max()
        < 0.1
    )


def test_caps_oversized_budget_and_skips_unweighted_sources(spark):
    docs = documents(
        spark,
        ["a b", "c", "d", "e"],
        source=["x", "x", "y", "z"],
        doc_id=[None, None, 1, 2],
    )
    mix = plan_mix(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [("x", 1.0), ("x", 2.0), ("y", None)]),
        MixSettings(budget=9),
    )
    assert collect_sorted_tuples(mix.usage(), "source", "target", "taken") == [
        ("x", 6, 2),
        ("x", 6, 4),
        ("y", 0, 0),
        ("z", 0, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    mix = plan_mix(docs, cyclic_weights(docs, (1,)))
    assert (
        collect_sorted_tuples(mix.usage(), "target", "taken") == [(0, 0)] * len(texts)
        and mix.texts(docs).isEmpty()
    )


def test_plan_has_no_python_udfs_and_only_equi_joins(docs, mix):
    plan = get_physical_plan(mix.texts(docs))
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
