"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets a few short collections of minhashes. Each collection is hashed to a half key, and every pair of
half keys forms the key of one hash table. The number of tables therefore grows quadratically with the hashing cost:
96 minhashes fill 276 tables, for which standard banding would need 2,208. Documents that share a bucket are candidate
pairs, which are verified against their full shingle sets.

Buckets are never expanded into all pairs or truncated:

1. Documents with identical shingle sets are deduplicated before the search.
2. Each document is compared with its pivots, the most central members of its buckets. This connects nearly all of a
   cluster, however large, with a number of comparisons that is linear in its size.
3. Buckets that still span several components are resolved exactly with prefix filtering (Xiao et al., 2008), which
   pairs documents from different components only if their rarest shingles allow a match.

To handle skew, counts are partially aggregated before the shuffle, and joins that fan out texts or comparisons are
salted. The other joins on hot keys carry only ids and read staged tables, so Spark can split skewed partitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.batches import add_columns, map_batches, from_matrix, sanitize_text
from playerpulse.llm.components import connected_components
from playerpulse.llm.shingles import (
    PARITY_WORDS,
    compute_half_keys,
    compute_overlap_sizes,
    compute_parity_bitmaps,
    build_shingle_sets,
)
from playerpulse.operators.joins import broadcast_if_small
from playerpulse.operators.ordering import first_per_key, top_k_per_group
from playerpulse.workspace import shuffle_cleanup, stage, stage_narrow

_INITIAL_PIVOT_COUNT = 2
_ROWS_PER_BLOCK = 500


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Documents match if their shingle sets' Jaccard similarity is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    collections: int = 24
    hashes_per_collection: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.hashes_per_collection) < 1
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and shingles and collections cannot be empty"
            )
        if self.miss_probability() > 0.01:
            raise ValueError(
                "These settings miss over 1% of the weakest links; use more or shorter collections"
            )

    def miss_probability(self) -> float:
        """Return the probability that a pair exactly at the threshold shares no bucket (0.00006 by default)."""
        p_collision = (self.min_percent / 100) ** self.hashes_per_collection
        return (1 - p_collision) ** (self.collections - 1) * (
            1 - p_collision + self.collections * p_collision
        )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document.

    Null texts and texts without words have no shingles and never match. The similarity threshold is inclusive. Rows
    with the same id are treated as one document; if their texts differ, the text with the lowest hash is used. Rows
    with a null id are dropped.
    """
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .dropna()
        .withColumn("text_hash", F.xxhash64("text"))
    )
    with shuffle_cleanup(docs.sparkSession):
        sketches = stage_narrow(
            first_per_key(_compute_sketches(texts, settings), ["doc_id"], ["text_hash"])
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        distinct_sets = stage_narrow(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        components = _find_duplicate_components(
            sketches.join(distinct_sets, "doc_id", "left_semi"), texts, settings
        )

    component_id = F.coalesce("component", "doc_id")
    return sketches.join(
        _with_component(distinct_sets, components).drop("doc_id"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the original rows of the smallest id in each cluster. Rows with a null id or no words are always kept."""
    duplicate_ids = stage_narrow(
        near_duplicate_groups(docs, settings).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the ``connected_components`` of near-duplicates among documents with distinct shingle sets."""
    candidates = _with_shared_half_keys(sketches)
    lookup_keys = broadcast_if_small(candidates.select("doc_id", "text_hash"))
    candidate_texts = stage(
        texts.join(lookup_keys, ["doc_id", "text_hash"], "left_semi")
        .drop("text_hash")
        .distinct()
    )

    components = connected_components(
        _confirmed(_pivot_candidate_pairs(candidates), candidate_texts, settings)
    )
    unresolved = _filter_cross_component_docs(
        _with_component(candidates, components)
    ).join(candidate_texts, "doc_id")
    extra_edges = stage_narrow(
        _confirmed(
            _prefix_candidate_pairs(unresolved, settings), candidate_texts, settings
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict[str, list | pa.Array]:
        shingle_sets = build_shingle_sets(batch, settings.shingle_words)
        half_keys = compute_half_keys(
            shingle_sets,
            settings.collections,
            settings.hashes_per_collection,
            settings.seed,
        )
        return {
            "n_shingles": list(map(len, shingle_sets)),
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            "halves": from_matrix(half_keys),
        }

    return add_columns(
        texts,
        "n_shingles long, digest binary, halves array<long>",
        sketch_batch,
        "text",
    ).drop("text")


def _with_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Return the documents that can share a bucket, keeping only half keys that also occur in another document.

    Most half keys are unique, so most bucket keys are never generated. ``centrality`` is the total frequency of a
    document's shared half keys, with a hash as tiebreaker. In a cluster of edited copies, the original scores highest.
    """
    half_keys = stage_narrow(
        sketches.select("doc_id", "text_hash", "halves")
    ).withColumn("half", F.explode("halves"))
    shared_keys = stage_narrow(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count") + F.xxhash64("doc_id") / 2.0**65
    return stage_narrow(
        half_keys.drop("halves")
        .join(shared_keys, "half")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list("half").alias("halves"), centrality.alias("centrality"))
        .filter(F.size("halves") > 1)
    )


def _assign_lsh_buckets(candidates: DataFrame) -> DataFrame:
    """Explode each document into one ``bucket`` row per pair of half keys."""
    return (
        candidates.withColumn("first", F.explode("halves"))
        .withColumn("second", F.explode("halves"))
        .filter(F.col("first") < F.col("second"))
        .withColumn("bucket", F.xxhash64("first", "second"))
        .drop("halves", "first", "second")
    )


def _pivot_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each document with the pivots it shares the most buckets with."""
    buckets = _assign_lsh_buckets(candidates)
    stats = buckets.groupBy("bucket").agg(
        F.max_by("doc_id", "centrality").alias("pivot"), F.count("*").alias("size")
    )
    pivots = stage_narrow(stats.filter(F.col("size") > 1).drop("size"))
    non_pivots = buckets.join(pivots, "bucket").filter(
        F.col("doc_id") != F.col("pivot")
    )
    collision_counts = non_pivots.groupBy("doc_id", "pivot").count()
    top_pairs = top_k_per_group(
        collision_counts,
        ["doc_id"],
        [F.desc("count"), "pivot"],
        _INITIAL_PIVOT_COUNT,
        "place",
    )
    return top_pairs.select("doc_id", "pivot")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the id pairs whose exact Jaccard similarity meets the threshold.

    The join on the right id is salted, so the text of a document in many pairs is shuffled once per block of pairs
    and only fans out after that.
    """

    def verify(
        left: pa.Array, right: pa.Array, left_texts: pa.Array, right_texts: pa.Array
    ) -> dict[str, pa.Array]:
        intersection_sizes, union_sizes = compute_overlap_sizes(
            left_texts, right_texts, settings.shingle_words
        )
        is_match = 100 * intersection_sizes >= settings.min_percent * union_sizes
        return {"left": left.filter(is_match), "right": right.filter(is_match)}

    pairs = stage_narrow(pairs.toDF("left", "right"))
    salt_counts = _count_salts_per_key(pairs, "right")
    pairs_with_texts = (
        _assign_salt(pairs.join(salt_counts, "right"), "left")
        .join(
            _replicate_across_salts(
                texts.toDF("right", "right_text").join(salt_counts, "right")
            ),
            ["right", "block"],
        )
        .join(texts.toDF("left", "left_text"), "left")
    )
    id_cols = [F.col(name).cast("long") for name in ("left", "right")]
    return map_batches(
        pairs_with_texts,
        "left long, right long",
        verify,
        *id_cols,
        "left_text",
        "right_text",
    )


def _count_salts_per_key(df: DataFrame, key: str) -> DataFrame:
    return stage_narrow(
        df.groupBy(key).agg(F.ceil(F.count("*") / _ROWS_PER_BLOCK).alias("blocks"))
    )


def _assign_salt(df: DataFrame, hash_col: str) -> DataFrame:
    return df.withColumn("block", F.pmod(F.xxhash64(hash_col), F.col("blocks"))).drop(
        "blocks"
    )


def _replicate_across_salts(df: DataFrame) -> DataFrame:
    """Replicate each row once per salt. The merge hint prevents a broadcast based on the pre-explode size estimate."""
    return (
        df.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .drop("blocks")
        .hint("merge")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _filter_cross_component_docs(candidates: DataFrame) -> DataFrame:
    """Return the id and component of each document that shares a bucket with another component."""
    buckets = _assign_lsh_buckets(stage_narrow(candidates))
    bucket_flags = buckets.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_buckets = stage_narrow(bucket_flags.filter("mixed").select("bucket"))
    return (
        buckets.join(mixed_buckets, "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _prefix_candidate_pairs(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return all cross-component pairs that pass both the positional filter and the bitmap filter.

    With shingles ordered from rare to common, ``reach`` is the length of the document's suffix starting at a shingle.
    The overlap of two documents is bounded above by the reach of their first shared shingle and by their parity
    bitmaps (see ``compute_parity_bitmaps``). Both filters are part of the join, which is salted for hot shingles.
    """

    def compute_parity(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "parity": from_matrix(
                compute_parity_bitmaps(
                    build_shingle_sets(texts, settings.shingle_words)
                )
            )
        }

    docs = stage(add_columns(docs, "parity array<long>", compute_parity, "text"))
    prefixes = stage_narrow(
        _filter_candidate_prefixes(
            stage_narrow(_build_prefix_index(docs, settings)), settings
        )
    )
    salt_counts = _count_salts_per_key(prefixes.filter("asks"), "shingle")
    postings = prefixes.join(salt_counts, "shingle").join(
        docs.select("doc_id", "parity"), "doc_id"
    )

    total_size = F.col("a.size") + F.col("b.size")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(a.parity[{n}] ^ b.parity[{n}])" for n in range(PARITY_WORDS)
        )
    )
    overlap_bound = F.least(
        "a.reach", "b.reach", F.shiftright(total_size - hamming_distance, 1)
    )
    return (
        _assign_salt(postings.filter("asks"), "doc_id")
        .alias("a")
        .join(_replicate_across_salts(postings).alias("b"), ["shingle", "block"])
        .filter(
            (F.col("a.component") != F.col("b.component"))
            & _meets_jaccard_threshold(overlap_bound, total_size, settings)
        )
        .select(F.least("a.doc_id", "b.doc_id"), F.greatest("a.doc_id", "b.doc_id"))
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, settings: MinHashSettings
) -> Column:
    return (100 + settings.min_percent) * overlap >= settings.min_percent * total_size


def _filter_candidate_prefixes(
    prefixes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep the prefix rows that could produce a match with another component.

    ``asks`` marks the probe side of the self-join. It is false for each shingle's largest component, so that
    component is never compared with itself.
    """
    cross_component_shingles = stage_narrow(
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max_by("component", "members").alias("largest"),
            F.min("smallest").alias("smallest"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    return (
        prefixes.join(cross_component_shingles, "shingle")
        .filter(
            _meets_jaccard_threshold(
                F.col("reach"), F.col("size") + F.col("smallest"), settings
            )
        )
        .select(
            *prefixes.columns, (F.col("component") != F.col("largest")).alias("asks")
        )
    )


def _build_prefix_index(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Index each document's shingles that occur in another document and have enough ``reach`` to meet the threshold."""

    def explode_shingles(ids: pa.Array, texts: pa.Array) -> dict[str, np.ndarray]:
        sets = build_shingle_sets(texts, settings.shingle_words)
        sizes = np.array(list(map(len, sets)))
        return {
            "doc_id": ids.to_numpy().repeat(sizes),
            "size": sizes.repeat(sizes),
            "shingle": np.concatenate(sets),
        }

    shingles = map_batches(
        docs, "doc_id long, size long, shingle long", explode_shingles, "doc_id", "text"
    )
    doc_frequencies = stage_narrow(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    suffix_length = F.expr(
        "row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, shingle)"
    ).cast("long")
    return (
        shingles.join(doc_frequencies, "shingle")
        .select("doc_id", "size", "shingle", suffix_length.alias("reach"))
        .filter(100 * F.col("reach") >= settings.min_percent * F.col("size"))
        .join(docs.select("doc_id", "component"), "doc_id")
    )
