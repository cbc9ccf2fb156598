"""A byte n-gram model per language, with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Bytes need no tokenization, so the model supports any script, and each task's counts aggregate to a few rows.

Each observed context stores its log backoff weight, and each observed n-gram stores its log gain over backing off.
The log probability of a byte is then the sum of its matching entries, regardless of lookup order.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.batches import add_columns, map_batches, sanitize_text
from playerpulse.llm.texts import (
    factorize,
    offsets_to_text_indices,
    splitmix64_hash,
    sum_by_text,
    utf8_bytes,
)
from playerpulse.llm.weights import (
    MAX_BROADCAST_ENTRIES,
    SortedHashes,
    WeightTable,
    add_tail_weights,
    group_keys_by_text,
)
from playerpulse.operators.joins import lookup_join, union_by_name, stage_lookup
from playerpulse.workspace import stage

MAX_ORDER = 5

# Start-of-text and end-of-text markers. These bytes never occur in valid UTF-8.
START, END = 0xFE, 0xFF
ALPHABET_SIZE = 256

# Discounts for counts of 1, 2 and 3 or more, used when a language has too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_GRAM_BITS = 8 * MAX_ORDER


@dataclass(frozen=True)
class KneserNeyModel:
    order: int
    weights: WeightTable


def fit_kneser_ney(
    docs: DataFrame, order: int = 4, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
) -> KneserNeyModel:
    """Fit a model per ``lang`` on all n-grams in ``text``.

    A null language forms its own group, and null text is treated as empty. No entries are pruned:
    ``max_broadcast_entries`` only controls how many are broadcast rather than joined.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")

    def count_ngrams(texts: pa.Array, languages: pa.Array) -> dict[str, np.ndarray]:
        ngrams = _Grams.of(texts, languages, order)
        return {
            "language": ngrams.languages,
            "gram": ngrams.distinct,
            "count": np.bincount(ngrams.codes),
        }

    partial_counts = map_batches(
        docs,
        "language long, gram long, count long",
        count_ngrams,
        sanitize_text(),
        _hash_language(),
    )
    ngram_counts = stage(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    entries = _build_weight_entries(
        _apply_discounts(_adjusted_counts(ngram_counts, order)), order
    )

    def compute_keys(
        languages: pa.Array, kinds: pa.Array, ngrams: pa.Array
    ) -> dict[str, np.ndarray]:
        return {
            "key": _encode_keys(
                languages.to_numpy(),
                kinds.to_numpy().astype(np.int64),
                ngrams.to_numpy(),
            )
        }

    keyed = add_columns(
        entries, "key long", compute_keys, "language", "kind", "gram"
    ).select("key", "weight", "uses")
    return KneserNeyModel(order, WeightTable.of(stage(keyed), max_broadcast_entries))


def score_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    passthrough_cols: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_bytes`` and the per-byte ``perplexity`` of each text and its end marker.

    Null text is treated as empty. Languages not seen in training are scored with a uniform byte distribution.
    """
    broadcast_weights = model.weights.head
    order = model.order
    has_tail = model.weights.tail is not None

    def score_batch(
        texts: pa.Array, languages: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        return _sum_broadcast_weights(
            _Grams.of(texts, languages, order), broadcast_weights.value, order, has_tail
        )

    inputs = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        sanitize_text().alias("text"),
        _hash_language().alias("language"),
    )
    scored = add_columns(
        inputs, "weight double, rare array<long>", score_batch, "text", "language"
    )
    projected = scored.select(
        "carried",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "weight",
        "rare",
    )
    mean_gain = (F.col("weight") + F.col("rare.weight")) / (F.col("n_bytes") + 1)
    perplexity = F.pow(10.0, math.log10(ALPHABET_SIZE) - mean_gain).alias("perplexity")
    return add_tail_weights(projected, {"rare": model.weights}).select(
        "carried.*", "n_bytes", perplexity
    )


@dataclass(frozen=True)
class _Grams:
    """Dictionary-encoded n-grams of a batch, one ending at each byte and end marker.

    ``codes`` indexes into ``distinct`` and ``languages``. Each n-gram is packed into an integer, with its last byte
    in the least significant position.
    """

    codes: np.ndarray
    distinct: np.ndarray
    languages: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, languages: pa.Array, order: int) -> "_Grams":
        data, offsets = utf8_bytes(texts)
        symbols = np.insert(data, offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        language_codes, distinct_languages = factorize(languages.to_numpy())

        ngrams = np.repeat(language_codes << _GRAM_BITS, np.diff(offsets)).astype(
            "<i8", copy=False
        )
        for lag in range(order):
            ngrams.view(np.uint8)[lag::8] = symbols
            symbols = np.roll(symbols, 1)
            symbols[offsets[:-1]] = START
        codes, distinct = factorize(ngrams)
        return cls(
            codes,
            distinct % 2**_GRAM_BITS,
            distinct_languages[distinct >> _GRAM_BITS],
            offsets,
        )


def _hash_language() -> Column:
    return F.xxhash64(F.col("lang").cast("string"))


def _encode_keys(
    languages: np.ndarray, kinds: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    """Hash entries into lookup keys. The kind is ``n`` for an n-gram and ``-n`` for its context."""
    return splitmix64_hash((kinds << _GRAM_BITS) | ngrams) ^ languages


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    top_order = counts.select(
        "language",
        F.lit(order).alias("length"),
        "gram",
        "count",
        F.col("count").alias("uses"),
    )
    lengths = F.explode(F.lit(list(range(1, order))).cast("array<int>")).alias("length")
    lower_orders = (
        counts.select("*", lengths)
        .withColumn("before", F.expr("shiftright(gram, 8 * length) & 255"))
        .groupBy(
            "language",
            "length",
            F.expr("gram % shiftleft(1L, 8 * length)").alias("gram"),
        )
        .agg(F.count_distinct("before").alias("count"), F.sum("count").alias("uses"))
    )
    return stage(top_order.unionByName(lower_orders))


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` weight."""
    count_of_counts = {
        k: F.count_if(F.col("count") == k).cast("double") for k in (1, 2, 3, 4)
    }
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * ratio * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate <= k), estimate).otherwise(
            FALLBACK_DISCOUNTS[k - 1]
        )

    discounts_by_count = F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    discounts = stage_lookup(
        counts.groupBy("language", "length").agg(discounts_by_count)
    )
    discount = F.col("discounts")[F.least("count", F.lit(3)).cast("int") - 1]
    # Window partitions stay small: a context has at most one row per byte value.
    by_context = Window.partitionBy("language", "length", F.shiftright("gram", 8))
    context_total = F.sum("count").over(by_context)
    discounted = lookup_join(counts, discounts, ["language", "length"]).select(
        "language",
        "length",
        "gram",
        "uses",
        ((F.col("count") - discount) / context_total).alias("own"),
        (F.sum(discount).over(by_context) / context_total).alias("backoff"),
        F.when(
            F.col("gram") == F.min("gram").over(by_context),
            F.sum("uses").over(by_context),
        ).alias("context_uses"),
    )
    return stage(discounted)


def _build_weight_entries(discounted: DataFrame, order: int) -> DataFrame:
    """Interpolate probabilities from the lowest order up and return the n-gram and context weights."""
    gains, lower_order = [], None
    for length in range(1, order + 1):
        ngrams = discounted.filter(F.col("length") == length).withColumn(
            "suffix", F.col("gram") % 256 ** (length - 1)
        )
        if lower_order is None:
            ngrams = ngrams.withColumn("lower", F.lit(1 / ALPHABET_SIZE))
        else:
            ngrams = ngrams.join(lower_order, ["language", "suffix"])
        backoff_prob = F.col("backoff") * F.col("lower")
        gain = F.log10(1 + F.col("own") / backoff_prob).alias("weight")
        ngrams = stage(
            ngrams.select(
                "language",
                "gram",
                "uses",
                gain,
                (F.col("own") + backoff_prob).alias("probability"),
            )
        )
        gains.append(ngrams.drop("probability").withColumn("kind", F.lit(length)))
        lower_order = ngrams.select(
            "language",
            F.col("gram").alias("suffix"),
            F.col("probability").alias("lower"),
        )

    contexts = discounted.dropna(subset="context_uses").select(
        "language",
        F.shiftright("gram", 8).alias("gram"),
        F.col("context_uses").alias("uses"),
        F.log10("backoff").alias("weight"),
        (-F.col("length")).alias("kind"),
    )
    return union_by_name([*gains, contexts])


def _sum_broadcast_weights(
    ngrams: _Grams, broadcast_weights: SortedHashes, order: int, has_tail: bool
) -> dict[str, np.ndarray | pa.Array]:
    weights = np.zeros(len(ngrams.distinct))
    rare_keys = [np.empty(0, np.int64)]
    rare_text_indices = [np.empty(0, np.int64)]
    text_indices = offsets_to_text_indices(ngrams.offsets) if has_tail else None
    for length in range(1, order + 1):
        suffixes = ngrams.distinct % 256**length
        for keys in (
            _encode_keys(ngrams.languages, length, suffixes),
            _encode_keys(ngrams.languages, -length, suffixes >> 8),
        ):
            found, values = broadcast_weights.look_up(keys)
            weights += values
            if has_tail:
                miss_indices = np.flatnonzero(~found[ngrams.codes])
                rare_keys.append(keys[ngrams.codes[miss_indices]])
                rare_text_indices.append(text_indices[miss_indices])
    return {
        "weight": sum_by_text(weights[ngrams.codes], ngrams.offsets),
        "rare": group_keys_by_text(
            np.concatenate(rare_keys),
            np.concatenate(rare_text_indices),
            len(ngrams.offsets) - 1,
        ),
    }
