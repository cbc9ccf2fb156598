"""Document fingerprints and span comparisons based on polynomial prefix hashes.

A fingerprint has the format ``length:hash:checkpoints``. The hash covers the full text. The checkpoints are short
hashes of the first and last 1, 2, 3, 4, 6, 8, 11, ... characters, so common prefix and suffix lengths can be
estimated from two fingerprints alone. Lengths and positions are in code points, and positions are zero-based.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.batches import add_columns, sanitize_text
from playerpulse.llm.prefix_hashes import PrefixHashes, binary_search_last_true
from playerpulse.llm.texts import lengths_to_offsets, offsets_to_text_indices

# Prefix and suffix lengths to hash: zero, then two checkpoints per doubling.
_CHECKPOINT_LENGTHS = np.unique([0, *[round(2 ** (step / 2)) for step in range(63)]])
_HEX_CHARS_PER_CHECKPOINT = 16


def with_fingerprint(
    df: DataFrame, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of the full text. Equal texts have equal fingerprints, and null text is treated as empty."""
    return add_columns(
        df,
        f"`{output}` string",
        lambda texts: {output: _compute_fingerprints(texts)},
        sanitize_text(text),
    )


def with_fingerprint_similarity(
    df: DataFrame, left: str, right: str, output: str = "likeness"
) -> DataFrame:
    """Add a similarity score estimated from two fingerprint columns.

    The score is a lower bound on the fraction of the longer text covered by the common prefix and suffix. It is 1
    for equal texts (including empty ones), below 1 otherwise, and null if either fingerprint is null. Checkpoints
    detect at least two thirds of a common prefix or suffix; use ``with_text_similarity`` on the texts for an exact
    score.
    """
    return add_columns(
        df,
        f"`{output}` double",
        lambda a, b: {output: _fingerprint_similarity(a, b)},
        left,
        right,
    )


def with_text_similarity(
    df: DataFrame, left: str, right: str, output: str = "likeness"
) -> DataFrame:
    """Add the exact fraction of the longer text covered by the common prefix and suffix of two text columns.

    The score is 1 for equal texts and below 1 otherwise. Null text is treated as empty. The prefix and suffix never
    overlap, and matching characters between the first and last difference are not counted.
    """
    texts = sanitize_text(left), sanitize_text(right)
    return add_columns(
        df, f"`{output}` double", lambda a, b: {output: _text_similarity(a, b)}, *texts
    )


def with_common_extension(
    df: DataFrame,
    left: str,
    right: str,
    left_start: str | None = None,
    right_start: str | None = None,
    output: str = "common_extension",
) -> DataFrame:
    """Add the exact length of the longest common extension of two text columns.

    Matching begins at the positions in the ``left_start`` and ``right_start`` columns, or at 0 by default. Two spans
    of the same length are equal if the extension from their starts is at least that long. Null text is treated as
    empty, and a null or out-of-range start gives 0.
    """

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, *starts: pa.Array
    ) -> dict[str, np.ndarray]:
        hashes = PrefixHashes(pa.concat_arrays([left_texts, right_texts]))
        positions = pa.concat_arrays(starts).fill_null(-1).to_numpy()
        positions = np.where(
            (positions < 0) | (positions > hashes.lengths), hashes.lengths, positions
        )
        limits = (hashes.lengths - positions).reshape(2, -1).min(axis=0)
        return {
            output: hashes.common_extensions(
                *(hashes.starts + positions).reshape(2, -1), limits
            )
        }

    starts = [
        (F.col(name) if name else F.lit(0)).cast("long")
        for name in (left_start, right_start)
    ]
    return add_columns(
        df,
        f"`{output}` long",
        compute_extensions,
        sanitize_text(left),
        sanitize_text(right),
        *starts,
    )


def _count_checkpoints(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(_CHECKPOINT_LENGTHS, lengths, side="right") - 1


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    hashes = PrefixHashes(texts)
    offsets = lengths_to_offsets(_count_checkpoints(hashes.lengths))
    text_indices = offsets_to_text_indices(offsets)
    sizes = _CHECKPOINT_LENGTHS[
        1 + np.arange(len(text_indices)) - offsets[text_indices]
    ]
    starts = hashes.starts[text_indices]
    ends = (hashes.starts + hashes.lengths)[text_indices]
    checkpoints = np.column_stack(
        [hashes.span_hashes(starts, sizes), hashes.span_hashes(ends - sizes, sizes)]
    )
    checkpoints_hex = checkpoints.astype(">u4").tobytes().hex()
    bounds = (offsets * _HEX_CHARS_PER_CHECKPOINT).tolist()
    digests = hashes.span_hashes(hashes.starts, hashes.lengths).tolist()
    return [
        f"{length}:{digest:016x}:{checkpoints_hex[start:end]}"
        for length, digest, start, end in zip(
            hashes.lengths.tolist(), digests, bounds[:-1], bounds[1:], strict=True
        )
    ]


def _fingerprint_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    combined = pa.concat_arrays([left, right])
    lengths, digests, checkpoints_hex = zip(
        *[value.split(":") for value in combined.fill_null("0::").to_pylist()],
        strict=True,
    )
    lengths = np.array(lengths, np.int64)
    digests = np.array(digests).reshape(2, -1)
    # Prepend a dummy checkpoint so that a one-based checkpoint index can be added directly to a text's offset.
    checkpoints = np.frombuffer(
        bytes.fromhex("0" * _HEX_CHARS_PER_CHECKPOINT + "".join(checkpoints_hex)), ">u4"
    ).reshape(-1, 2)
    left_offset, right_offset = lengths_to_offsets(_count_checkpoints(lengths))[
        :-1
    ].reshape(2, -1)
    min_len, max_len = np.sort(lengths.reshape(2, -1), axis=0)

    def match_length(hashes: np.ndarray) -> np.ndarray:
        return _CHECKPOINT_LENGTHS[
            binary_search_last_true(
                _count_checkpoints(min_len),
                lambda n: hashes[left_offset + n] == hashes[right_offset + n],
            )
        ]

    common_len = np.minimum(
        match_length(checkpoints[:, 0]) + match_length(checkpoints[:, 1]),
        np.minimum(min_len, max_len - 1),
    )
    is_equal = (min_len == max_len) & (digests[0] == digests[1])
    null_mask = (
        combined.is_null().to_numpy(zero_copy_only=False).reshape(2, -1).any(axis=0)
    )
    return pa.array(
        np.where(is_equal, 1.0, common_len / np.maximum(max_len, 1)), mask=null_mask
    )


def _text_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    hashes = PrefixHashes(pa.concat_arrays([left, right]))
    starts = hashes.starts.reshape(2, -1)
    lengths = hashes.lengths.reshape(2, -1)
    min_len, max_len = np.sort(lengths, axis=0)
    prefix_len = hashes.common_extensions(*starts, min_len)
    suffix_len = binary_search_last_true(
        min_len - prefix_len, lambda n: hashes.spans_equal(*(starts + lengths - n), n)
    )
    return np.where(
        max_len == 0, 1.0, (prefix_len + suffix_len) / np.maximum(max_len, 1)
    )
