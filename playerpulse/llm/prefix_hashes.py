"""Polynomial hashes of all prefixes of a batch of texts (Karp and Rabin, 1987).

``sums[i]`` is the sum of ``(code point + 1) * base^position`` over all positions before ``i``. A span's hash is the
difference of two prefix sums divided by ``base^start``. The bases are fixed so that hashes are comparable across jobs,
which means they offer no protection against adversarial collisions.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playerpulse.llm.texts import lengths_to_offsets

# Two prime moduli below 2^31, each with its base. A span's hash packs both residues into 62 bits.
MODULI_AND_BASES = ((2_147_483_647, 1_583_458_089), (2_147_483_579, 972_663_749))

_BLOCK_SIZE = 2**16


class PrefixHashes:
    """Prefix sums over the concatenated code points of a batch of texts. Text ``i`` starts at ``starts[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self._sums = [
            _prefix_sums(code_points, modulus, base)
            for modulus, base in MODULI_AND_BASES
        ]

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span in constant time. The hash depends only on the span's characters, not its position."""
        hashes = np.zeros(len(starts), np.int64)
        block_indices, offsets = np.divmod(starts, _BLOCK_SIZE)
        for sums, (modulus, base) in zip(self._sums, MODULI_AND_BASES, strict=True):
            span_sums = (
                sums[starts + lengths].astype(np.int64) - sums[starts]
            ) % modulus
            span_sums = (
                span_sums
                * _modular_powers(pow(base, -_BLOCK_SIZE, modulus), modulus)[
                    block_indices
                ]
                % modulus
            )
            hashes = (
                hashes << 31
                | span_sums
                * _modular_powers(pow(base, -1, modulus), modulus)[offsets]
                % modulus
            )
        return hashes

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check by hash whether the spans of the given lengths starting at ``left`` and ``right`` are equal."""
        return self.span_hashes(left, lengths) == self.span_hashes(right, lengths)

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of start positions, capped at ``limits``."""
        return binary_search_last_true(
            limits, lambda lengths: self.spans_equal(left, right, lengths)
        )


def binary_search_last_true(
    limits: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run a vectorized binary search for the largest value up to each row's limit that satisfies ``predicate``.

    The predicate must be monotonic (true, then false). Rows where it never holds return 0.
    """
    low, high = np.zeros_like(limits), limits
    while (low < high).any():
        mid = (low + high + 1) // 2
        passed = predicate(mid) | (mid == low)
        low = np.where(passed, mid, low)
        high = np.where(passed, high, mid - 1)
    return low


def _prefix_sums(code_points: np.ndarray, modulus: int, base: int) -> np.ndarray:
    """Compute modular prefix sums in blocks to avoid overflow and keep the power table at a fixed size."""

    def fast_mod(values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // modulus * modulus

    sums = np.zeros(len(code_points) + 1, np.int32)
    for start in range(0, len(code_points), _BLOCK_SIZE):
        block = code_points[start : start + _BLOCK_SIZE]
        block_sums = fast_mod(
            fast_mod(
                (block + 1) * _modular_powers(base, modulus)[: len(block)]
            ).cumsum()
        )
        sums[start + 1 : start + 1 + len(block)] = fast_mod(
            block_sums * pow(base, start, modulus) + int(sums[start])
        )
    return sums


@functools.cache
def _modular_powers(base: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < _BLOCK_SIZE:
        powers = np.concatenate(
            (powers, powers * pow(base, len(powers), modulus) % modulus)
        )
    return powers
