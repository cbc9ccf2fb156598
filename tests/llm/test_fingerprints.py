"""Check prefix hashes and fingerprints against direct string comparison."""

import os
import random

import numpy as np
import pyarrow as pa

from playerpulse.llm.fingerprints import (
    with_common_extension,
    with_fingerprint,
    with_fingerprint_similarity,
    with_text_similarity,
)
from playerpulse.llm.prefix_hashes import MODULI_AND_BASES, PrefixHashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    generate_long_text,
    add_conflicting_columns,
)
from tests.support import make_df

PAIRS_SCHEMA = "doc_id BIGINT, a STRING, b STRING, a_start BIGINT, b_start BIGINT"


def common_prefix_length(left: str, right: str) -> int:
    return len(os.path.commonprefix([left, right]))


def test_span_hash_matches_polynomial_hash_at_any_offset():
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("ab\x00é😀", k=size)) for size in (0, 70_000, 3, 140_000)
    ]
    joined = "".join(texts)
    starts = np.array(
        [65_530, len(joined), *(rng.randrange(len(joined) - 40) for _ in range(200))]
    )
    lengths = np.array([12, 0, *(rng.randrange(40) for _ in range(200))])

    def compute_polynomial_hash(span: str) -> int:
        high, low = (
            sum((ord(c) + 1) * base**n for n, c in enumerate(span)) % mod
            for mod, base in MODULI_AND_BASES
        )
        return high << 31 | low

    expected = [
        compute_polynomial_hash(joined[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    assert (
        PrefixHashes(pa.array(texts)).span_hashes(starts, lengths).tolist() == expected
    )


def test_common_extensions_are_exact(spark):
    rng = random.Random(12)
    long_text = generate_long_text()

    def make_text() -> str:
        return "".join(rng.choices("a😀", [9, 1], k=rng.randrange(30)))

    valid_pairs = [
        (make_text(), make_text(), rng.randrange(9), rng.randrange(9))
        for _ in range(300)
    ]
    valid_pairs += [(long_text + "x", "yy" + long_text + "z", 0, 2)]
    invalid_pairs = [
        (None, "a", 0, 0),
        ("a", "a", None, 0),
        ("a", "a", -1, 0),
        ("a", "a", 0, 5),
    ]
    pairs_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [(doc_id, *pair) for doc_id, pair in enumerate(valid_pairs + invalid_pairs)],
    )
    actual = collect_sorted_by_key(
        with_common_extension(pairs_df, "a", "b", "a_start", "b_start").drop("a", "b")
    )
    expected = [common_prefix_length(a[i:], b[j:]) for a, b, i, j in valid_pairs] + [
        0
    ] * len(invalid_pairs)
    assert [row["common_extension"] for row in actual] == expected


def test_fingerprints_match_iff_texts_are_equal(spark):
    long_text = generate_long_text()
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        f"{long_text}a{long_text}",
        f"{long_text}b{long_text}",
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(documents(spark, texts), "fingerprint").repartition(
        3
    )
    fingerprints = [
        row["fingerprint"]
        for row in collect_sorted_by_key(with_fingerprint(docs).drop("text"))
    ]
    normalized_texts = [text or "" for text in texts]
    assert list(map(fingerprints.index, fingerprints)) == list(
        map(normalized_texts.index, normalized_texts)
    )
    assert (
        max(map(len, fingerprints)) < 1_000
        and with_fingerprint(documents(spark, [])).isEmpty()
    )


def test_fingerprint_similarity_is_close_lower_bound_on_prefix_suffix_overlap(spark):
    rng = random.Random(13)

    def make_text(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 90, 700])))

    pairs = [(None, ""), ("a", "aa"), ("aaaa", "aaaaa")]
    for _ in range(200):
        prefix, suffix = make_text("ab"), make_text("ab")
        pairs.append(
            (prefix + make_text("xy") + suffix, prefix + make_text("vw") + suffix)
        )
    pairs_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [(doc_id, a, b, 0, 0) for doc_id, (a, b) in enumerate(pairs)],
    )
    similarity_df = with_fingerprint_similarity(
        with_fingerprint(with_fingerprint(pairs_df, "a", "of_a"), "b", "of_b"),
        "of_a",
        "of_b",
    )
    for row in collect_sorted_by_key(similarity_df):
        a, b = row["a"] or "", row["b"]
        overlap_ratio = min(
            common_prefix_length(a, b) + common_prefix_length(a[::-1], b[::-1]),
            len(a),
            len(b),
        ) / max(len(a), len(b), 1)
        assert (
            row["likeness"] == 1
            if a == b
            else 2 / 3 * overlap_ratio <= row["likeness"] <= overlap_ratio < 1
        )


def test_text_similarity_equals_prefix_suffix_overlap(spark):
    rng = random.Random(14)

    def make_text(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 90, 700])))

    pairs = [(None, ""), (None, "a"), ("a", "aa"), ("aaaa", "aaaaa"), ("xaay", "vaaw")]
    for _ in range(200):
        prefix = make_text("a😀")
        suffix = make_text("a😀")
        pairs.append(
            (prefix + make_text("ax") + suffix, prefix + make_text("av") + suffix)
        )
    pairs_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [(doc_id, a, b, 0, 0) for doc_id, (a, b) in enumerate(pairs)],
    )
    for row in collect_sorted_by_key(with_text_similarity(pairs_df, "a", "b")):
        a, b = row["a"] or "", row["b"]
        overlap_length = min(
            common_prefix_length(a, b) + common_prefix_length(a[::-1], b[::-1]),
            len(a),
            len(b),
        )
        assert row["likeness"] == (
            1 if a == b else overlap_length / max(len(a), len(b))
        )


def test_similarity_is_null_for_null_fingerprint(spark):
    pairs_df = with_fingerprint(
        make_df(spark, PAIRS_SCHEMA, [(0, "a", None, 0, 0)]), "a", "a"
    )
    assert with_fingerprint_similarity(pairs_df, "a", "b").first().likeness is None
