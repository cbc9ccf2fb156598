"""Binary segmentation of a game's daily scores. Uses NumPy because SQL cannot recurse to arbitrary depth."""

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from playerpulse.functions.scores import UNITS_PER_SCORE

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEAR_TIE_FACTOR = 1 - 1e-9


def assign_segments(
    counts: Column, sums: Column, min_reviews: int, min_gain: float
) -> Column:
    """Return each day's 1-based segment id, given arrays of daily review counts and score sums."""

    @F.pandas_udf("array<int>")
    def segment_udf(counts_batch: pd.Series, sums_batch: pd.Series) -> pd.Series:
        return pd.Series(
            [
                split_series(*game_series, min_reviews, min_gain)
                for game_series in zip(counts_batch, sums_batch)
            ]
        )

    return segment_udf(counts, sums)


def split_series(
    counts: np.ndarray, sums: np.ndarray, min_reviews: int, min_gain: float
) -> np.ndarray:
    """Recursively split at the point that most reduces squared error, while the gain exceeds ``min_gain``."""
    start_flags = np.zeros(len(counts), dtype=np.int32)
    stack = [(0, len(counts))]
    while stack:
        start, end = stack.pop()
        start_flags[start] = 1
        if split_offset := _find_best_split(
            counts[start:end],
            sums[start:end],
            min_reviews,
            min_gain * UNITS_PER_SCORE**2,
        ):
            stack += [(start, start + split_offset), (start + split_offset, end)]
    return start_flags.cumsum(dtype=np.int32)


def _find_best_split(
    counts: np.ndarray, sums: np.ndarray, min_reviews: int, min_gain: float
) -> int | None:
    """Return the offset of the earliest best split, or None. Shortlist with floats, then compare exact fractions."""
    total_count = int(counts.sum())
    total_sum = int(sums.sum())
    left_count = counts.cumsum()[:-1]
    left_sum = sums.cumsum()[:-1]
    right_count = total_count - left_count
    gains = (
        left_count
        / total_count
        * right_count
        * (left_sum / left_count - (total_sum - left_sum) / right_count) ** 2
    )
    gains[np.minimum(left_count, right_count) < min_reviews] = -1

    def compute_exact_gain(index: int) -> Fraction:
        n_left = int(left_count[index])
        imbalance = int(left_sum[index]) * total_count - total_sum * n_left
        return Fraction(imbalance**2, n_left * (total_count - n_left) * total_count)

    candidates = np.flatnonzero(gains >= gains.max(initial=min_gain) * _NEAR_TIE_FACTOR)
    best_index = max(candidates, key=compute_exact_gain, default=None)
    return (
        int(best_index) + 1
        if best_index is not None and compute_exact_gain(best_index) > min_gain
        else None
    )
