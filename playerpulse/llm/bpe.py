"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is the encoding of its own
concatenation. Each prefix of a word therefore has exactly one possible last token: of the tokens that end there, the
one that is compatible with the last token of the preceding prefix.
"""

import functools
import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playerpulse.llm.batches import add_columns, to_list_array, sanitize_text
from playerpulse.llm.texts import lengths_to_offsets
from playerpulse.llm.vocabularies import (
    MergeVocabulary,
    Word,
    WordCache,
    read_tokenizer_file,
)

_WORD_CACHE_SIZE = 170_000
_PAIR_CACHE_SIZE = 2**17


def with_token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` with a byte-level BPE ``.json``, matching the tokenizers library.

    No tokens are inserted, truncated or padded, and a special token's string in a text is encoded as that token. Null
    and empty texts yield no ids. Ties between equal pairs merge leftmost first. Duplicate rows are preserved.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": codec.value.encode(texts)}

    return add_columns(docs, "token_ids array<int>", encode_batch, sanitize_text())


def with_decoded_text(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens, as the tokenizers library does.

    A null list yields an empty string. Null and unknown ids are skipped. If the tokenizer file has no decoder,
    tokens are joined with spaces.
    """
    codec = _broadcast_codec(df.sparkSession, tokenizer_path)
    token_ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return add_columns(
        df,
        "decoded_text string",
        lambda ids: {"decoded_text": codec.value.decode(ids)},
        token_ids,
    )


def with_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one step to show what a tokenizer preserves of each text.

    Adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers (the training shard format), and their
    ``decoded_text``. Follows the same rules as ``with_token_ids`` and ``with_decoded_text``.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> dict[str, list | pa.Array]:
        token_ids = codec.value.encode(texts)
        ids_per_doc = np.split(
            token_ids.flatten().to_numpy().astype("<u4"),
            token_ids.offsets.to_numpy()[1:-1],
        )
        return {
            "packed_ids": [ids.tobytes() for ids in ids_per_doc],
            "decoded_text": codec.value.decode(token_ids),
        }

    return add_columns(
        docs,
        "packed_ids binary, decoded_text string",
        round_trip_batch,
        sanitize_text(),
    )


class MergeHistory:
    """Records the merge that produces each token, to determine whether two tokens can be adjacent."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._origin = {
            token_id: (-1, token_id, token_id)
            for token, token_id in ids.items()
            if len(token) == 1
        }
        last_merge_rank = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        for rank, (left, right) in enumerate(merges):
            if (
                max(last_merge_rank.get(left, -1), last_merge_rank.get(right, -1))
                > rank
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} ranks before one that makes a part of it."
                )
            pair = ids[left], ids[right]
            if all(map(self.is_reachable, pair)) and self.compatible(*pair, until=rank):
                self._origin[ids[left + right]] = (rank, *pair)

    def is_reachable(self, token_id: int) -> bool:
        """Return whether the token is the encoding of its own text. Other tokens never occur in any encoding."""
        return token_id in self._origin

    def compatible(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two reachable tokens.

        Their merges are undone in reverse order. At each step, the two subtokens at the boundary must not have been
        able to merge before either was consumed by another merge.
        """
        left_rank_limit = right_rank_limit = until
        while True:
            rank = self._ranks.get((left, right))
            if rank is not None and rank < left_rank_limit and rank <= right_rank_limit:
                return False
            left_rank, _, left_edge = self._origin[left]
            right_rank, right_edge, _ = self._origin[right]
            if left_rank > right_rank:
                left, left_rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                right, right_rank_limit = right_edge, right_rank
            else:
                return True


class PrefixEncoder:
    """Encodes a word in one pass, with an Aho-Corasick automaton that lists the tokens ending at each symbol."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]) -> None:
        history = MergeHistory(ids, merges)
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(history.compatible)
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in ids.items():
            if history.is_reachable(token_id):
                self._suffixes.add_word(token, (token_id, len(token)))
        self._suffixes.make_automaton()

    def encode(self, word: str) -> list[int]:
        is_compatible = self._compatible
        last_token: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self._suffixes.iter(word):
            if last_token[end] is None:
                token_id, length = match
                if length > end or is_compatible(last_token[end - length][0], token_id):
                    last_token[end] = match

        token_ids, end = [], len(word) - 1
        while end >= 0:
            token_id, length = last_token[end]
            token_ids.append(token_id)
            end -= length
        return token_ids[::-1]


class _Codec:
    """A codec serialized as the tokenizer file's bytes. Workers initialize it lazily and reuse caches across tasks."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, words, word_offsets = self._vocabulary.split(texts)
        packed_ids = list(map(self._packed_ids.__getitem__, words))
        id_offsets = lengths_to_offsets(list(map(len, packed_ids))) // 4
        ids_per_segment = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.intc), id_offsets[word_offsets]
        ).take(segments.codes)
        return to_list_array(
            ids_per_segment.flatten(),
            ids_per_segment.offsets.to_numpy()[segments.offsets],
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array | list[str]:
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        valid_tokens = to_list_array(
            tokens.drop_null(),
            lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ],
        )
        if self._library.decoder is None:
            return pc.binary_join(valid_tokens, " ")
        return list(map(self._library.decoder.decode, valid_tokens.to_pylist()))

    @functools.cached_property
    def _vocabulary(self) -> MergeVocabulary:
        return MergeVocabulary(self._content)

    @functools.cached_property
    def _packed_ids(self) -> WordCache:
        vocabulary = self._vocabulary
        encoder = PrefixEncoder(vocabulary.ids, vocabulary.merges)

        def encode_word(word: Word) -> bytes:
            return array(
                "i",
                (
                    encoder.encode(vocabulary.symbols(word))
                    if isinstance(word, str)
                    else word
                ),
            ).tobytes()

        return WordCache(encode_word, _WORD_CACHE_SIZE)

    @functools.cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._content)

    @functools.cached_property
    def _tokens(self) -> pa.Array:
        max_id = max(self._library.get_vocab().values())
        return pa.array(
            [self._library.id_to_token(token_id) for token_id in range(max_id + 1)],
            pa.string(),
        )


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Broadcast[_Codec]:
    content = read_tokenizer_file(spark, tokenizer_path)
    # Validate on the driver so an unsupported file fails fast instead of in every task.
    MergeVocabulary(content)
    return spark.sparkContext.broadcast(_Codec(content))
