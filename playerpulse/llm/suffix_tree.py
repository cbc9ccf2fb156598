"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each state represents a context of the last few words. Its parent is the same context without the oldest word, and
the root is the empty context. The root uses additive smoothing with ``ROOT_PSEUDO_COUNT``. All other states use
absolute discounting: each count is reduced by one and the discounted mass backs off to the parent's distribution.

A state stores its distribution as a delta from its parent's: a log back-off weight, plus a gain for each successor
seen more than once. Summing the deltas from the root to the longest matching state gives its log probability.

An n-gram is both a (state, successor) pair and the context of the next token, so a single weight combines its gain
and back-off weight. All ancestors of a retained state are retained, so a text's score is a sum over its n-grams.

Fitting counts repeated n-grams and groups them into subtrees by the most recent word of their context. Weights are
sharded. Scoring routes each token's window to the single shard that holds all n-grams ending at that token.
"""

import itertools
import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import blocks
from playerpulse.llm.batches import (
    Columns,
    add_columns,
    map_batches,
    map_partitions,
    sanitize_text,
)
from playerpulse.llm.ngram_counts import (
    END_TOKEN,
    Counts,
    count_repeated_ngrams,
    extend_keys,
    group_keys,
    ngram_keys,
    gather_rows,
    sliding_windows,
)
from playerpulse.llm.texts import offsets_to_text_indices, sum_by_text, hash_words
from playerpulse.llm.weights import (
    MAX_BROADCAST_ENTRIES,
    SortedHashes,
    WeightTable,
    add_tail_weights,
    group_keys_by_text,
)
from playerpulse.operators.joins import union_by_name
from playerpulse.session import temporary_defaults
from playerpulse.workspace import shuffle_cleanup, stage, temporary_stage

ROOT_PSEUDO_COUNT = 0.1

# Tokens per counting task. Tree-building tasks handle the n-grams of 4x as many tokens, and scoring tasks 8x.
TOKENS_PER_TASK = 500_000

_FITTING_PASSES = 3
_SCORING_PASSES = 6

# N-grams ending in one of the top N most frequent words are sharded by their last two words.
_SPLIT_WORDS = 1024
_SHARD_HASH_MULTIPLIERS = (0x2545F4914F6CDD1D, 0x61C8864680B583EB)

# Multiples of this unit sum without rounding error, so scores do not depend on the order of shard results.
_WEIGHT_UNIT = 2.0**-36

# Gains and back-off weights are stored as binary arrays. A state's own shard also stores its metadata.
_STATE_DTYPES = {
    "parent": np.int64,
    "total": np.int64,
    "backoff": np.float64,
    "divergence": np.float64,
}
_STATES_SCHEMA = (
    "state long, parent long, total long, backoff double, divergence double"
)
_WEIGHTS_SCHEMA = "shard int, key binary, weight binary, parent binary, total binary, backoff binary, divergence binary"
_WEIGHTS_KIND, _WINDOWS_KIND = 0, 1


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model: the retained non-root states, the root weights of all words, and the n-gram weights.

    ``ngrams`` holds binary keys and weights for the shards in ``slices``. ``ranks`` holds the ranks of the broadcast
    words. Within an n-gram, a word is encoded as its rank if it has one, and otherwise as its 64-bit hash.
    """

    states: DataFrame
    words: WeightTable
    ngrams: DataFrame
    slices: list[blocks.ShardRange]
    ranks: Broadcast[np.ndarray]
    max_depth: int
    train_tokens: int
    unseen_probability: float


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 2,
    min_divergence: float = 0.05,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    tokens_per_task: int = TOKENS_PER_TASK,
) -> SuffixTree:
    """Fit a suffix tree on all tokens in the ``text`` column.

    Tokens are ASCII-lowercased words plus one end token per text; a null text has only the end token. A context is
    a candidate if it occurs at least ``min_count`` times and has a repeated successor. The default is lossless, as
    a context with no repeated successor has the same distribution as its parent. A candidate is retained if its
    smoothed distribution, or that of a descendant, diverges from its parent's by at least ``min_divergence`` nats.
    The vocabulary, states and successors are never truncated, so their tables grow with the corpus.
    ``max_broadcast_entries`` only controls how many words are looked up without a join, and ``tokens_per_task``
    only controls task size.
    """
    spark = docs.sparkSession
    with _reduce_disk_usage(spark), ExitStack() as stack:
        vocabulary = stage(_count_words(docs))
        vocab_size, total_tokens = vocabulary.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        root_mass = total_tokens + ROOT_PSEUDO_COUNT * (vocab_size + 1)
        weighted_vocab = vocabulary.select(
            "word", F.log10(1 + F.col("count") / ROOT_PSEUDO_COUNT), "count"
        )
        word_weights = WeightTable.of(
            weighted_vocab.toDF("key", "weight", "uses"), max_broadcast_entries
        )
        head = word_weights.head
        ranks, frequent_counts = _rank_words(
            vocabulary, head.value, tokens_per_task // 2
        )

        def encode(texts: pa.Array) -> Columns:
            return _Tokens.of(texts).packed(head.value, ranks.value)

        count_ranges = blocks.plan_shard_ranges(
            spark, total_tokens, tokens_per_task, _FITTING_PASSES
        )
        build_ranges = blocks.plan_shard_ranges(
            spark, total_tokens, 4 * tokens_per_task, _FITTING_PASSES
        )
        score_ranges = blocks.plan_shard_ranges(
            spark, total_tokens, 8 * tokens_per_task, _SCORING_PASSES
        )
        with temporary_stage(
            map_batches(docs, blocks.PACKED_SCHEMA, encode, sanitize_text())
        ) as encoded_df:
            count_dfs = [
                count_repeated_ngrams(encoded_df, max_depth + 1, frequent_counts, r)
                for r in count_ranges
            ]
            counts_df = stack.enter_context(temporary_stage(*count_dfs))
        piece_counts = 1 + frequent_counts // tokens_per_task
        builder = _TreeBuilder(
            max_depth,
            min_count,
            min_divergence,
            root_mass,
            piece_counts,
            score_ranges[0],
        )
        first_shard = F.col("shard") - F.col("shard") % score_ranges[0].size
        weight_dfs = [
            builder.weights(counts_df, r).withColumn("first_shard", first_shard)
            for r in build_ranges
        ]
        ngrams = union_by_name(
            [stage(df, partition_by="first_shard") for df in weight_dfs]
        )

    states = ngrams.where(F.col("total").isNotNull()).select("key", *_STATE_DTYPES)
    return SuffixTree(
        states=map_partitions(states, _STATES_SCHEMA, _unpack_states),
        words=word_weights,
        ngrams=ngrams.select("first_shard", "shard", "key", "weight"),
        slices=score_ranges,
        ranks=ranks,
        max_depth=max_depth,
        train_tokens=total_tokens,
        unseen_probability=ROOT_PSEUDO_COUNT / root_mass,
    )


def score_with_suffix_tree(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and two scores per row.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses only the root, and ``score`` uses the
    longest retained state before each token. Null and empty texts count as one end token. Duplicate rows are
    preserved. A tree fitted on an empty corpus has only the unseen token, so every score is 0.
    """
    head = tree.words.head
    ranks = tree.ranks
    has_tail = tree.words.tail is not None

    def encode_and_score_root(texts: pa.Array) -> Columns:
        tokens = _Tokens.of(texts)
        return {
            **_sum_root_weights(tokens, head.value, has_tail),
            **tokens.packed(head.value, ranks.value),
        }

    schema = f"n_tokens long, known long, root double, words array<long>, {blocks.PACKED_SCHEMA}"
    tokenized_df = add_columns(
        docs.select("doc_id", "text"), schema, encode_and_score_root, sanitize_text()
    ).drop("text")
    indexed_df = tokenized_df.withColumn("text_number", F.monotonically_increasing_id())
    with _reduce_disk_usage(docs.sparkSession), temporary_stage(
        indexed_df
    ) as encoded_df:
        ngram_scores = _sum_partial_scores(
            union_by_name(
                [
                    stage(
                        _sum_partial_scores(
                            _compute_partial_scores(encoded_df, tree, r)
                        )
                    )
                    for r in tree.slices
                ]
            )
        )
        root_scores = add_tail_weights(
            encoded_df.drop(*blocks.PACKED_COLUMNS), {"words": tree.words}
        )
    base_score = (
        F.col("n_tokens") * math.log10(tree.unseen_probability)
        + F.col("root")
        + F.col("words.weight")
    )
    return root_scores.join(ngram_scores, "text_number", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("words.found")).alias("n_known"),
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.zeroifnull("steps")).alias("score"),
    )


@contextmanager
def _reduce_disk_usage(spark: SparkSession) -> Iterator[None]:
    with shuffle_cleanup(spark), temporary_defaults(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        yield


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens of a batch, where ``codes`` index into the ``distinct`` token hashes."""

    codes: np.ndarray
    distinct: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        hashes, offsets = hash_words(pc.ascii_lower(texts))
        return cls(
            *pd.factorize(np.insert(hashes, offsets[1:], END_TOKEN)),
            offsets + np.arange(len(texts) + 1),
        )

    def packed(self, head: SortedHashes, ranks: np.ndarray) -> Columns:
        """Pack each text using word codes that are consistent across batches."""
        has_rank, rank = SortedHashes(head.keys, ranks).look_up(self.distinct)
        return blocks.pack(
            np.where(has_rank, rank, self.distinct)[self.codes], self.offsets
        )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch(texts: pa.Array) -> Columns:
        tokens = _Tokens.of(texts)
        return {"word": tokens.distinct, "count": np.bincount(tokens.codes)}

    partial_counts = map_batches(
        docs, "word long, count long", count_batch, sanitize_text()
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _rank_words(
    vocabulary: DataFrame, head: SortedHashes, count_threshold: int
) -> tuple[Broadcast, np.ndarray]:
    """Return broadcast word ranks (end token first, then by descending count) and frequent word counts by rank."""
    order = np.argsort(-head.values, kind="stable")
    order = order[head.keys[order] != END_TOKEN]
    ranks = np.full(len(head.keys), END_TOKEN, np.int32)
    ranks[order] = 1 + np.arange(len(order))
    ranked_words = np.append(END_TOKEN, head.keys[order])
    frequent = vocabulary.where(
        (F.col("count") > count_threshold) | (F.col("word") == END_TOKEN)
    ).toArrow()
    counts = SortedHashes.of(frequent["word"].to_numpy(), frequent["count"].to_numpy())
    return (
        vocabulary.sparkSession.sparkContext.broadcast(ranks),
        counts.look_up(ranked_words[: len(frequent)])[1],
    )


@dataclass(frozen=True)
class _TreeLevel:
    """Candidate states at one depth (rows of ``contexts``) and their repeated successors (rows of ``ngrams``)."""

    contexts: np.ndarray
    total: np.ndarray
    backoff: np.ndarray
    divergence: np.ndarray
    parent_of: np.ndarray
    retained: np.ndarray
    ngrams: np.ndarray
    keys: pd.Index
    state_of: np.ndarray
    probability: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class _TreeBuilder:
    """Computes weights from counts. Below depth 1, a frequent word's subtree is read sequentially in ``pieces``."""

    max_depth: int
    min_count: int
    min_divergence: float
    root_mass: float
    pieces: np.ndarray
    scoring: blocks.ShardRange

    def weights(
        self, counts_df: DataFrame, shard_range: blocks.ShardRange
    ) -> DataFrame:
        """Compute the subtree weights for the words in one shard range."""
        blocks_df = map_partitions(
            counts_df,
            blocks.BLOCK_SCHEMA,
            lambda batches: self._scatter(batches, shard_range),
        )
        return blocks.map_shards(blocks_df, shard_range, _WEIGHTS_SCHEMA, self._grow)

    def _scatter(
        self, batches: Iterator[pa.RecordBatch], shard_range: blocks.ShardRange
    ) -> Iterator[Columns]:
        """Emit each n-gram as a successor (kind = its state's depth) and as a context (kind = its negated depth)."""

        def route_to_subtrees(
            rows: np.ndarray, contexts: np.ndarray, kind: int
        ) -> Columns:
            indices, shards = shard_range.select(ngram_keys(contexts[:, :1]))
            if abs(kind) == 1:
                return blocks.to_blocks(rows.take(indices, axis=0), shards, kind)
            bigrams = gather_rows(contexts[:, :2], indices)
            n_pieces = np.append(self.pieces, 1)[
                np.minimum(bigrams[:, 0].view(np.uint64), len(self.pieces))
            ]
            piece_ids = 1 + ngram_keys(bigrams) % n_pieces
            order = blocks.stable_argsort(piece_ids)
            return blocks.to_blocks(
                rows.take(indices[order], axis=0), shards[order], kind, piece_ids[order]
            )

        for batch in batches:
            counts_by_length = [
                Counts.of(batch, length) for length in range(1, self.max_depth + 2)
            ]
            for depth, (contexts, successors) in enumerate(
                itertools.pairwise(counts_by_length), 1
            ):
                yield route_to_subtrees(
                    contexts.rows[:, : depth + 1], contexts.ngrams, -depth
                )
                yield route_to_subtrees(
                    successors.rows, successors.ngrams[:, 1:], depth
                )

    def _grow(self, runs: Iterator[blocks.BlockRun]) -> Iterator[Columns]:
        """Estimate levels top-down, then mark the parents of retained states as retained, bottom-up."""
        top_level = self._estimate({}, 1, None)
        for piece, piece_runs in itertools.groupby(runs, lambda run: run.piece):
            values_by_kind = blocks.collect_values_by_kind(piece_runs)
            if piece == 0:
                top_level = self._estimate(values_by_kind, 1, None)
                continue
            levels = [top_level]
            for depth in range(2, self.max_depth + 1):
                levels.append(self._estimate(values_by_kind, depth, levels[-1]))
            for level, parent_level in itertools.pairwise(reversed(levels)):
                parent_level.retained[level.parent_of[level.retained]] = True
                yield from self._stored(level)
        yield from self._stored(top_level)

    def _estimate(
        self,
        values_by_kind: dict[int, np.ndarray],
        depth: int,
        parent_level: _TreeLevel | None,
    ) -> _TreeLevel:
        """Compute smoothed successor probabilities at one depth and apply the divergence threshold to each state."""
        context_rows = blocks.pop_rows(values_by_kind, -depth, depth + 1)
        rows = blocks.pop_rows(values_by_kind, depth, Counts.width(depth + 1))
        context_idx = pd.Index(ngram_keys(context_rows[:, :depth])).get_indexer(
            ngram_keys(rows[:, 1 : depth + 1])
        )
        candidate_idx = np.flatnonzero(
            context_rows[context_idx, depth] >= self.min_count
        )
        successors = Counts(rows.take(candidate_idx, axis=0), depth + 1)
        context_idx = context_idx[candidate_idx]
        state_idx, member_idx = group_keys(context_idx)
        total = context_rows[context_idx[member_idx], depth]
        backoff = 1 - np.bincount(state_idx, successors.counts - 1) / total

        suffixes = ngram_keys(successors.ngrams[:, :depth])
        if parent_level is None:
            parent_prob = (successors.word_counts + ROOT_PSEUDO_COUNT) / self.root_mass
            parent_idx = np.zeros_like(member_idx)
        else:
            suffix_idx = parent_level.keys.get_indexer(suffixes)
            parent_prob = parent_level.probability[suffix_idx]
            parent_idx = parent_level.state_of[suffix_idx[member_idx]]
        discounted_prob = (successors.counts - 1) / total[state_idx]
        backoff_prob = backoff[state_idx] * parent_prob
        probability = discounted_prob + backoff_prob
        gain = np.log10(1 + discounted_prob / backoff_prob)
        # The KL divergence is the expected log-probability delta: the log back-off weight plus the expected gain.
        divergence = np.log(backoff) + np.bincount(
            state_idx, probability * gain
        ) * math.log(10)
        return _TreeLevel(
            contexts=successors.ngrams[member_idx, 1:],
            total=total,
            backoff=backoff,
            divergence=divergence,
            parent_of=parent_idx,
            retained=divergence >= self.min_divergence,
            ngrams=successors.ngrams,
            keys=pd.Index(extend_keys(suffixes, successors.ngrams[:, depth])),
            state_of=state_idx,
            probability=probability,
            gain=gain,
        )

    def _stored(self, level: _TreeLevel) -> Iterator[Columns]:
        """Yield ``_WEIGHTS_SCHEMA`` batches for a level's retained states and their successors."""
        indices = np.flatnonzero(level.retained[level.state_of])
        shards = self.scoring.shards_of(
            _scoring_shard_keys(gather_rows(level.ngrams[:, :2], indices))
        )
        yield _pack_by_shard(
            indices,
            shards,
            {"key": level.keys.to_numpy(), "weight": _quantize_weights(level.gain)},
        )

        indices = np.flatnonzero(level.retained)
        shards = self.scoring.shards_of(
            _scoring_shard_keys(gather_rows(level.contexts[:, :2], indices))
        )
        parents = ngram_keys(level.contexts[:, :-1])
        metadata = dict(
            zip(
                _STATE_DTYPES,
                (parents, level.total, level.backoff, level.divergence),
                strict=True,
            )
        )
        weights = {
            "key": extend_keys(parents, level.contexts[:, -1]),
            "weight": _quantize_weights(np.log10(level.backoff)),
        }
        yield _pack_by_shard(indices, shards, weights | metadata)
        if level.contexts.shape[1] == 1:
            # Windows ending in a split word can land on any shard, so replicate its unigram weight to all shards.
            is_split = _is_split_word(level.contexts[indices, 0])
            replica_idx, replica_shards = np.nonzero(
                shards[is_split, None] != np.arange(self.scoring.n_shards)
            )
            yield _pack_by_shard(
                indices[is_split][replica_idx], replica_shards, weights
            )


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT


def _pack_by_shard(
    indices: np.ndarray, shards: np.ndarray, columns: dict[str, np.ndarray]
) -> Columns:
    order = blocks.stable_argsort(shards)
    indices, shards = indices[order], shards[order]
    offsets = blocks.run_offsets(shards)
    packed = {
        name: blocks.to_binary(values[indices], offsets)
        for name, values in columns.items()
    }
    return {
        "shard": shards[offsets[:-1]],
        **dict.fromkeys(_STATE_DTYPES, [None] * (len(offsets) - 1)),
        **packed,
    }


def _unpack_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        metadata = {
            name: blocks.from_binary(batch[name], dtype)
            for name, dtype in _STATE_DTYPES.items()
        }
        yield {"state": blocks.from_binary(batch["key"], np.int64), **metadata}


def _is_split_word(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint64) < _SPLIT_WORDS


def _scoring_shard_keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram's most recent word into a shard key, including the preceding word for split words."""
    keys = (
        ngrams[:, 1] * _SHARD_HASH_MULTIPLIERS[0]
        if ngrams.shape[1] > 1
        else np.zeros(len(ngrams), np.int64)
    )
    keys *= _is_split_word(ngrams[:, 0])
    keys += ngrams[:, 0]
    keys *= _SHARD_HASH_MULTIPLIERS[1]
    return keys


def _sum_root_weights(tokens: _Tokens, head: SortedHashes, has_tail: bool) -> Columns:
    found, gains = head.look_up(tokens.distinct)
    is_known = found[tokens.codes]
    is_rare = ~is_known & has_tail
    n_texts = len(tokens.offsets) - 1
    return {
        "n_tokens": np.diff(tokens.offsets),
        "known": sum_by_text(is_known, tokens.offsets),
        "root": sum_by_text(gains[tokens.codes], tokens.offsets),
        "words": group_keys_by_text(
            tokens.distinct[tokens.codes[is_rare]],
            offsets_to_text_indices(tokens.offsets)[is_rare],
            n_texts,
        ),
    }


def _compute_partial_scores(
    encoded_df: DataFrame, tree: SuffixTree, shard_range: blocks.ShardRange
) -> DataFrame:
    """Sum n-gram weights per text and shard within one shard range."""
    window_size = tree.max_depth + 1

    def route_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codes, offsets = blocks.unpack(batch)
            windows = sliding_windows(codes, window_size)
            indices, shards = shard_range.select(_scoring_shard_keys(windows))
            # Delta-encode the text IDs, starting each block with an absolute ID.
            text_ids = np.repeat(batch["text_number"].to_numpy(), np.diff(offsets))[
                indices
            ]
            deltas = np.diff(text_ids, prepend=0)
            starts = blocks.run_offsets(shards)[:-1]
            deltas[starts] = text_ids[starts]
            yield blocks.to_blocks(
                gather_rows(windows, indices, deltas), shards, _WINDOWS_KIND
            )

    windows_df = map_partitions(
        encoded_df.select("text_number", *blocks.PACKED_COLUMNS),
        blocks.BLOCK_SCHEMA,
        route_windows,
    )
    weights_df = tree.ngrams.where(F.col("first_shard") == shard_range.first).drop(
        "first_shard"
    )
    combined_df = union_by_name(
        [
            windows_df,
            weights_df.withColumns({"piece": F.lit(0), "kind": F.lit(_WEIGHTS_KIND)}),
        ]
    )
    return blocks.map_shards(
        combined_df,
        shard_range,
        "text_number long, steps double",
        lambda runs: _score_shard(runs, window_size),
    )


def _score_shard(
    runs: Iterator[blocks.BlockRun], window_size: int
) -> Iterator[Columns]:
    """Load a shard's weights, which arrive first, into memory, then stream and score its windows."""
    ngram_index = pd.Index([], np.int64)
    weights = np.empty(0)
    for kind, kind_runs in itertools.groupby(runs, lambda run: run.kind):
        if kind == _WEIGHTS_KIND:
            ngram_index, weights = _merge_weights([run.blocks for run in kind_runs])
            continue
        for run in kind_runs:
            values, offsets = run.unpack()
            rows = values.reshape(-1, window_size + 1)
            offsets = offsets // (window_size + 1)
            prefix_sums = np.cumsum(rows[:, -1])
            text_ids = prefix_sums - np.repeat(
                np.append(0, prefix_sums)[offsets[:-1]], np.diff(offsets)
            )
            text_offsets = blocks.run_offsets(text_ids)
            scores = sum_by_text(
                _score_windows(rows[:, :-1], ngram_index, weights), text_offsets
            )
            yield {"text_number": text_ids[text_offsets[:-1]], "steps": scores}


def _merge_weights(batches: list[pa.RecordBatch]) -> tuple[pd.Index, np.ndarray]:
    """Sum each n-gram's gain (as a successor) and back-off weight (as a state) into a single weight."""
    codes, unique_keys = pd.factorize(
        np.concatenate(
            [blocks.from_binary(batch["key"], np.int64) for batch in batches]
        )
    )
    weights = np.concatenate(
        [blocks.from_binary(batch["weight"], np.float64) for batch in batches]
    )
    return pd.Index(unique_keys), np.bincount(codes, weights)


def _score_windows(
    windows: np.ndarray, ngram_index: pd.Index, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of each window's suffix n-grams, stopping at the first missing one of length 2 or more."""
    scores = np.zeros(len(windows))
    active_idx = np.arange(len(windows))
    keys = 0
    for depth, words in enumerate(windows.T):
        keys = extend_keys(keys, words[active_idx])
        weight_idx = ngram_index.get_indexer(keys)
        found = np.flatnonzero(weight_idx >= 0)
        scores[active_idx[found]] += weights[weight_idx[found]]
        if depth:
            active_idx, keys = active_idx[found], keys[found]
    return scores


def _sum_partial_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.groupBy("text_number").agg(F.sum("steps").alias("steps"))
