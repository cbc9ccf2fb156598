"""Utilities for text batches stored as flat byte or word arrays. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE, _TAB, _RETURN = b" \t\r"
_CHUNK_BYTES = 8


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch, in order, where ``codes`` index into the ``distinct`` words."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens_by_text = pc.ascii_split_whitespace(texts)
        tokens = tokens_by_text.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()[is_word].astype(np.int64)
        return cls(
            codes,
            encoded.dictionary,
            lengths_to_offsets(is_word)[tokens_by_text.offsets.to_numpy()],
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "Words":
        """Split ``utf8_bytes`` output at the start of each text and before each flagged byte, keeping all bytes."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
            np.searchsorted(bounds, offsets),
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across batches."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        ).view(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all whole words, in order, and the text offsets, without creating or comparing strings."""
    data, offsets = utf8_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    data = np.append(data, np.full(_CHUNK_BYTES, _SPACE, np.uint8))
    is_whitespace = (data == _SPACE) | ((data >= _TAB) & (data <= _RETURN))
    bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = bounds[::2] + 1
    lengths = bounds[1::2] - bounds[::2]
    # The XOR maps only spaces to 0, so a zero-padded short chunk cannot collide with a different chunk.
    chunks = np.ndarray(len(data) - _CHUNK_BYTES, "<i8", data ^ _SPACE, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return splitmix64_hash(
            chunks[positions] << 8 * np.maximum(_CHUNK_BYTES - bytes_left, 0)
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > _CHUNK_BYTES)
    tail_offsets = lengths_to_offsets((lengths[long_word_idx] - 1) // _CHUNK_BYTES)
    group_idx = offsets_to_text_indices(tail_offsets)
    word_idx = long_word_idx[group_idx]
    byte_offsets = _CHUNK_BYTES * (
        1 + np.arange(len(group_idx)) - tail_offsets[group_idx]
    )
    tail_hashes = hash_chunks(
        starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
    )
    hashes[long_word_idx] += sum_by_text(
        splitmix64_hash(tail_hashes + byte_offsets), tail_offsets
    )
    return hashes, np.searchsorted(starts, offsets)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, along with their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's values independently of the rest of the batch. Texts with no elements sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the codes and the distinct values they index into."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed ^ (mixed >> 31)).view(np.int64)
