"""Test word hashing against regex-based tokenization."""

import random
import re

import pyarrow as pa
import pytest

from playerpulse.llm.ngram_counts import END_TOKEN
from playerpulse.llm.texts import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS


def hashes_by_text(texts: pa.Array) -> list[list[int]]:
    hashes, offsets = hash_words(texts)
    return pa.LargeListArray.from_arrays(offsets, hashes).to_pylist()


def test_hashes_match_only_for_byte_identical_words():
    rng = random.Random(24)
    # Synthetic inputs: control characters, and words that differ by one byte, by length or by byte order.
    random_texts = [
        "".join(rng.choices("aab\x00\x08\x0e\x1f\x85\xa0é😀 \t\n\x0b\x0c\r", k=200))
        for _ in range(50)
    ]
    one_byte_variants = [
        "a" * pos + "b" + "a" * (length - pos)
        for length in range(40)
        for pos in range(length + 1)
    ]
    char_runs = [
        letter * length
        for letter in "a\x00"
        for length in (*range(40), 100_000, 100_001)
    ]
    reordered = [
        "".join(letter * 8 for letter in order)
        for order in ("xyz", "xzy", "yxz", "zyx")
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *random_texts,
        *one_byte_variants,
        *char_runs,
        *reordered,
        "\t".join(one_byte_variants + char_runs),
    ]

    word_hash_pairs = set()
    for text, hashes in zip(texts, hashes_by_text(pa.array(texts)), strict=True):
        word_hash_pairs.update(
            zip(re.findall(r"[^\x20\x09-\x0D]+", text), hashes, strict=True)
        )
    words, hashes = map(set, zip(*word_hash_pairs, strict=True))
    assert len(words) == len(hashes) == len(word_hash_pairs) and END_TOKEN not in hashes


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_hashes_are_independent_of_batch_boundaries(text_type):
    texts = pa.array(
        ["", "one", "two considerably longer ", " ", "\nthree", ""], text_type
    )
    full_batch_hashes = hashes_by_text(texts)
    assert list(map(len, full_batch_hashes)) == [0, 1, 3, 0, 1, 0]
    for start in range(len(texts)):
        for end in range(start, len(texts) + 1):
            assert hashes_by_text(texts[start:end]) == full_batch_hashes[start:end]
