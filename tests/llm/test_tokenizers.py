"""Test token counting, encoding and decoding against SentencePiece and Hugging Face Tokenizers."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playerpulse.llm import queries
from playerpulse.llm.bpe import PrefixEncoder, with_decoded_text, with_token_ids
from playerpulse.llm.token_counts import count_after_merges, with_token_counts
from playerpulse.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_data_dir, get_physical_plan, collect_sorted_tuples

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    fragments = [
        *"aetS1.'<|>é\u0301中😀▁ \n\t\u00a0\u3000\x1c",
        "  ",
        " the",
        "ing",
        "'s",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    code_point_ranges = [
        range(0x20, 0x7F),
        range(0xC0, 0x180),
        range(0x400),
        range(0xD800),
        range(0xE000, 0x20000),
    ] * 100
    unicode_texts = [
        " ".join("".join(map(chr, rng.choices(code_points, k=3))) for _ in range(20))
        for code_points in code_point_ranges
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *unicode_texts,
        generate_text(rng, 100_000),
        "ab" * 50_000,
        " " * 5_000,
    ]


@st.composite
def merge_lists(draw) -> list[tuple[str, str]]:
    """Generate BPE merge rules over a two-letter alphabet, including rules that are unreachable for any input."""
    tokens, merges = ["a", "b"], []
    for _ in range(draw(st.integers(0, 14))):
        pair = draw(st.sampled_from(tokens)), draw(st.sampled_from(tokens))
        if "".join(pair) not in tokens:
            tokens = [*tokens, "".join(pair)]
            merges.append(pair)
    return merges


@settings(max_examples=500, deadline=None, database=None)
@given(merge_lists(), st.text("ab", max_size=30))
def test_prefix_encoder_and_token_count_match_naive_bpe(merges, word):
    symbols = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", *map("".join, merges)])
    }
    assert PrefixEncoder(vocab, merges).encode(word) == [
        vocab[symbol] for symbol in symbols
    ]
    assert count_after_merges(
        list(word), {" ".join(pair): rank for rank, pair in enumerate(merges)}, " "
    ) == len(symbols)


@pytest.mark.parametrize("name", [PIECE_BPE, WORD_BPE, BYTE_BPE])
def test_token_counts_match_reference(spark, texts, name):
    docs_df = add_conflicting_columns(documents(spark, texts), "n_tokens", "n_bytes")
    rows = collect_sorted_by_key(
        with_token_counts(docs_df, get_tokenizer_path(name), max_tokens=7)
    )
    expected = [len(ids) for ids in encode_with_reference_tokenizer(name, texts)]
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (count, count > 7) for count in expected
    ]
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_token_ids_and_decoded_texts_match_reference(spark, texts, name):
    docs_df = add_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded_text"
    )
    rows = collect_sorted_by_key(
        with_decoded_text(
            with_token_ids(docs_df, get_tokenizer_path(name)), get_tokenizer_path(name)
        )
    )
    expected = encode_with_reference_tokenizer(name, texts)
    assert [row["token_ids"] for row in rows] == expected
    decoded = [row["decoded_text"] for row in rows]
    assert decoded == Tokenizer.from_file(get_tokenizer_path(name)).decode_batch(
        expected, skip_special_tokens=False
    )
    assert name != BYTE_BPE or decoded == [text or "" for text in texts]


def test_checksums_match_reference(spark):
    data_dir = get_data_dir("sf0.001")
    expected_ids = encode_with_reference_tokenizer(
        WORD_BPE,
        [
            row["text"]
            for row in collect_sorted_by_key(queries.read_corpus_table(spark, data_dir))
        ],
    )
    decoded = Tokenizer.from_file(get_tokenizer_path(WORD_BPE)).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    for row, ids, text in zip(
        collect_sorted_by_key(queries.encoding_digests(spark, data_dir)),
        expected_ids,
        decoded,
        strict=True,
    ):
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_decoding_skips_null_and_unknown_ids(spark):
    token_id_lists = [None, [], [64, None, -1, 10**6, 65]]
    tokens_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    assert [
        row["decoded_text"]
        for row in collect_sorted_by_key(
            with_decoded_text(tokens_df, get_tokenizer_path(WORD_BPE))
        )
    ] == ["", "", "a b"]


def test_tokenization_handles_empty_input_and_does_not_shuffle(spark):
    def tokenize(docs_df):
        return with_token_counts(
            with_token_ids(docs_df, get_tokenizer_path(WORD_BPE)),
            get_tokenizer_path(PIECE_BPE),
        )

    assert collect_sorted_tuples(tokenize(documents(spark, []))) == []
    assert "Exchange" not in get_physical_plan(tokenize(documents(spark, ["a"])))


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_BPE)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        with_token_ids(documents(spark, []), str(tmp_path / "random.json"))


def test_word_cache_size_is_bounded():
    cache = WordCache(len, generation_size=10)
    words = [*map(str, range(100)), "x" * 1_000]
    assert [cache[word] for word in words] == list(map(len, words))
    assert len(cache) <= 10 and words[-1] not in cache
