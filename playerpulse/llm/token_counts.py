"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without generating token IDs."""

import functools
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playerpulse.llm.batches import add_columns, sanitize_text
from playerpulse.llm.texts import Words, sum_by_text, utf8_bytes
from playerpulse.llm.vocabularies import (
    MergeVocabulary,
    Word,
    WordCache,
    read_tokenizer_file,
)

_WORD_CACHE_SIZE = 340_000

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"

_TokenCounter = Callable[[pa.Array], np.ndarray]


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size), ``n_tokens`` and ``over_limit`` (more than ``max_tokens`` tokens) columns.

    The tokenizer must be a SentencePiece BPE ``.model`` with byte fallback or a byte-level BPE ``.json``. Counts
    match the tokenizer library's encoding of the whole text, excluding BOS and EOS tokens. Null and empty texts have
    0 tokens. When pairs tie on rank, the leftmost merges first. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    build_counter = (
        _build_json_counter
        if str(tokenizer_path).endswith(".json")
        else _build_sentencepiece_counter
    )
    content = read_tokenizer_file(spark, tokenizer_path)
    # Fail fast on the driver if the file is unsupported, rather than in every task.
    build_counter(content)
    counter_bc = spark.sparkContext.broadcast(_LazyTokenCounter(build_counter, content))

    sized_df = docs.withColumn("n_bytes", F.octet_length(sanitize_text()).cast("long"))
    counts_df = add_columns(
        sized_df,
        "n_tokens long",
        lambda texts: {"n_tokens": counter_bc.value.count(texts)},
        sanitize_text(),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def count_after_merges(
    symbols: list[str | None], ranks: Mapping[str, float], separator: str = ""
) -> int:
    """Return the number of symbols left after BPE merging. Pair ranks are keyed by ``left + separator + right``.

    ``symbols`` is modified in place: each merge extends the left symbol and unlinks the right one. Stale heap
    entries are skipped when popped.
    """
    size, get_rank = len(symbols), ranks.get
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    heap = [
        (rank, left, pair)
        for left in range(size - 1)
        if (rank := get_rank(pair := f"{symbols[left]}{separator}{symbols[left + 1]}"))
        is not None
    ]
    heapify(heap)

    n_merges = 0
    while heap:
        _, left, pair = heappop(heap)
        right = next_links[left]
        if (
            symbols[left] is None
            or right == size
            or f"{symbols[left]}{separator}{symbols[right]}" != pair
        ):
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        n_merges += 1
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (
            prev_idx >= 0
            and (rank := get_rank(pair := f"{symbols[prev_idx]}{separator}{merged}"))
            is not None
        ):
            heappush(heap, (rank, prev_idx, pair))
        if (
            next_idx < size
            and (rank := get_rank(pair := f"{merged}{separator}{symbols[next_idx]}"))
            is not None
        ):
            heappush(heap, (rank, left, pair))
    return size - n_merges


class _LazyTokenCounter:
    """Token counter serialized as the tokenizer's bytes. Each worker builds it once and reuses its cache across tasks."""

    def __init__(
        self, build_counter: Callable[[bytes], _TokenCounter], content: bytes
    ) -> None:
        self._build = build_counter
        self._content = content

    @functools.cached_property
    def count(self) -> _TokenCounter:
        return self._build(self._content)


def _build_json_counter(content: bytes) -> _TokenCounter:
    vocabulary = MergeVocabulary(content)
    ranks = {
        f"{left} {right}": rank for rank, (left, right) in enumerate(vocabulary.merges)
    }

    def count_word_tokens(word: Word) -> int:
        return (
            count_after_merges(list(vocabulary.symbols(word)), ranks, " ")
            if isinstance(word, str)
            else 1
        )

    cache = WordCache(count_word_tokens, _WORD_CACHE_SIZE)

    def count_tokens(texts: pa.Array) -> np.ndarray:
        segments, words, word_offsets = vocabulary.split(texts)
        tokens_per_segment = sum_by_text(
            np.fromiter(map(cache.__getitem__, words), np.int64), word_offsets
        )
        return sum_by_text(tokens_per_segment[segments.codes], segments.offsets)

    return count_tokens


def _build_sentencepiece_counter(content: bytes) -> _TokenCounter:
    model = SentencePieceProcessor(model_proto=content)
    ranks = {
        model.id_to_piece(piece).replace(_SPACE_MARKER, " "): -model.get_score(piece)
        for piece in range(model.get_piece_size())
        if not (
            model.is_control(piece)
            or model.is_unknown(piece)
            or model.is_byte(piece)
            or model.is_unused(piece)
        )
    }
    alphabet = frozenset(piece for piece in ranks if len(piece) == 1)
    # Split words between characters whose boundary bytes are never adjacent in a piece, as no merge can span them.
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in ranks for pair in pairwise(piece.encode())}:
        can_split[pair] = False

    def count_word_tokens(word: str) -> int:
        # Out-of-vocabulary characters never merge and fall back to one token per byte.
        n_extra = (
            0
            if alphabet.issuperset(word)
            else sum(len(char.encode()) - 1 for char in word if char not in alphabet)
        )
        return n_extra + count_after_merges(list(word), ranks)

    cache = WordCache(count_word_tokens, _WORD_CACHE_SIZE)

    def count_tokens(texts: pa.Array) -> np.ndarray:
        normalized = [
            model.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = utf8_bytes(pa.array(normalized, pa.large_string()))
        words = Words.cut(data, offsets, can_split[np.roll(data, 1), data])
        tokens_per_word = np.fromiter(
            map(cache.__getitem__, words.distinct.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return sum_by_text(tokens_per_word[words.codes], words.offsets)

    # SentencePiece does not expose the model type, so verify it by comparing counts on a text built from its pieces.
    probe = "".join([*list(ranks)[:100], *list(ranks)[::50], "\U0010fffd\U0010fffd"])
    if count_tokens(pa.array([probe]))[0] != len(model.encode(probe)):
        raise ValueError(
            "Only SentencePiece BPE models with byte fallback are supported."
        )
    return count_tokens
