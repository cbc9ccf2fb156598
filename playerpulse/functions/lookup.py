"""Helpers for use inside higher-order array functions, where joins and intermediate columns are unavailable."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEYS_PER_BUCKET = 3


def build_map_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string key in ``mapping`` and returns null if it is missing.

    Spark scans a map literal linearly, so the keys are hash-bucketed into many small maps by CRC32.
    """
    buckets = [{} for _ in range(len(mapping) // _KEYS_PER_BUCKET + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = F.from_json(
        F.lit(json.dumps(buckets)),
        f"array<map<string,{value_type}>>",
        {"mode": "FAILFAST"},
    )

    def lookup(key: Column) -> Column:
        bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
        return F.try_element_at(F.get(bucket_maps, bucket_index), key)

    return lookup


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, which may reference it repeatedly in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]
