"""Mix sources according to target weights, in fixed-size blocks of words. All processing runs in the JVM.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. A source is sampled for each slot of each output shard, so a shard's per-source counts are multinomial. Sources
   are capped at their targets, and a final shard covers any shortfall.
3. A source's n-th slot maps to a block through a pseudorandom permutation that changes every epoch, so blocks are
   sampled without replacement within an epoch.
4. Slots and blocks are joined by index. Only ids and numbers are shuffled until the text is requested.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.operators.joins import join_null_safe, lookup_join
from playerpulse.operators.ordering import with_preceding_sum
from playerpulse.session import configure
from playerpulse.workspace import stage

_WHITESPACE = " \t\n\v\f\r"
_WORD_PATTERN = f"[^{_WHITESPACE}]+"
_WORD_AND_SPACE_PATTERN = f"{_WORD_PATTERN}[{_WHITESPACE}]*"
_SHUFFLE_ROUNDS = 48
_TICKET_CELLS = 2**16
_SHARDS_PER_BLOCK = 4096


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration.

    ``budget`` is the output size as a multiple of the corpus word count. Each source contributes at most
    ``max_epochs`` times its own word count.
    """

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "budget cannot be negative, and epochs, block words and shard blocks start at 1"
            )


@dataclass(frozen=True)
class Mix:
    """A mix plan. Documents are identified by ``doc_id`` and ``doc_key``, a hash of the id, source and text.

    - ``documents``: ``doc_id``, ``doc_key``, ``source``, ``size`` in words, ``source_size`` and the source ``target``.
    - ``spans``: the document spans assigned to each slot. ``shard``, ``source`` and ``slot`` identify the slot, and
      ``epoch`` and ``block`` identify its block. A span covers ``n_words`` words of a document starting at
      ``first_word``, placed at ``offset`` in the block. All indices are zero-based.
    """

    documents: DataFrame
    spans: DataFrame
    settings: MixSettings

    def usage(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target`` and words ``taken`` (including repeats) for each document."""
        word_counts = self.spans.groupBy("doc_id", "doc_key").agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = join_null_safe(
            self.documents, word_counts, ["doc_id", "doc_key"], "left"
        ).fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled document and epoch, with ``text`` reduced to the sampled words.

        Fully sampled documents keep their exact text. Other columns pass through.
        """
        spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
            "pieces"
        )
        doc_spans = self.spans.groupBy("doc_id", "doc_key", "size", "epoch").agg(
            spans, F.sum("n_words").alias("taken")
        )
        joined = self._with_rows(doc_spans, docs)
        excerpt = F.array_join(
            F.flatten(_pieces_with_words(_WORD_AND_SPACE_PATTERN)["words"]), ""
        )
        text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
            F.rtrim(excerpt, F.lit(_WHITESPACE))
        )
        return joined.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return one row per slot with ``shard``, ``order``, ``source``, ``doc_ids`` and ``words``.

        ``order`` is a pseudorandom sort key within the shard. Partial blocks occur only when a source finishes an
        epoch or reaches its target.
        """
        slot_keys = ("shard", "source", "slot")
        spans = F.collect_list(
            F.struct(*slot_keys, "offset", "first_word", "n_words")
        ).alias("pieces")
        doc_spans = self.spans.groupBy("doc_id", "doc_key").agg(spans)
        joined = self._with_rows(doc_spans, docs.select("doc_id", "source", "text"))
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "words"))
        )
        return (
            joined.select("doc_id", F.inline(_pieces_with_words(_WORD_PATTERN)))
            .groupBy(*slot_keys)
            .agg(
                sorted_spans["doc_id"].alias("doc_ids"),
                F.flatten(sorted_spans["words"]).alias("words"),
            )
            .select(
                "shard",
                F.xxhash64(*slot_keys, F.lit(self.settings.seed)).alias("order"),
                "source",
                "doc_ids",
                "words",
            )
        )

    def _with_rows(self, doc_spans: DataFrame, docs: DataFrame) -> DataFrame:
        """Join each document's ``row`` to its spans. Non-null keys let deduplication and the join share a shuffle."""
        id_key = F.xxhash64("doc_id").alias("id_key")
        join_keys = ["id_key", "doc_key"]
        keyed_docs = docs.select(
            id_key, _doc_key(self.settings.seed), F.struct("*").alias("row")
        )
        return keyed_docs.dropDuplicates(join_keys).join(
            doc_spans.select("*", id_key), join_keys
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Assign spans of ``docs`` to output slots. ``weights`` has ``source`` and ``weight`` columns.

    The budget is allocated to sources by weight. Whatever a source cannot supply within ``max_epochs`` is
    redistributed to the others by weight. Each source then contributes its target, rounded to a whole word.

    A null source forms its own group. Sources without a positive weight are not sampled, and multiple weights for
    one source are summed. Null or blank text has size 0 and is never sampled. Documents are deduplicated on id,
    source and text. The result is deterministic for a given input and seed, regardless of partitioning.
    """
    configure(docs.sparkSession)
    size = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = stage(
        docs.select(
            "doc_id", _doc_key(settings.seed), "source", size.alias("size")
        ).distinct()
    )
    sources = _compute_source_targets(doc_sizes, weights, settings)
    documents = lookup_join(
        doc_sizes,
        sources.select("source", "source_size", "target"),
        ["source"],
        null_safe=True,
    )
    # Force a sort-merge join: Spark estimates the slots' size from the few pre-explode rows and would broadcast them.
    spans = (
        join_null_safe(
            _build_slots(sources, settings).hint("merge"),
            _split_documents_by_block(doc_sizes, settings),
            ["source", "block"],
        )
        .withColumn(
            "n_words", F.least("n_words", F.col("words_left") - F.col("offset"))
        )
        .filter(F.col("n_words") > 0)
        .drop("words_left")
    )
    return Mix(documents, spans, settings)


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, null last."""
    sort_key = F.struct(F.col("source").isNull().alias("last"), "source").alias("order")
    sources = stage(docs.select("source").distinct()).select(
        "source", sort_key, F.lit(1).alias("one")
    )
    indexed_sources = _running_total(sources, "one", "place")
    weight = F.lit([float(value) for value in pattern])[
        (F.col("place") % len(pattern)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size without a lookup table.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - position, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _doc_key(seed: int) -> Column:
    # xxhash64 skips nulls, so the isNull flag distinguishes a null source from a null text.
    return F.xxhash64(
        F.lit(seed), "doc_id", "source", F.col("source").isNull(), "text"
    ).alias("doc_key")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def _running_total(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add an exclusive prefix sum of ``column`` by ``order``, range-partitioned to handle any number of sources."""
    partitioned = stage(
        df.repartitionByRange("order").withColumn("range", F.spark_partition_id())
    )
    return stage(
        with_preceding_sum(
            partitioned, [], "order", F.col("range"), {output: column}
        ).drop("order", "range")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` by raising the words per unit of weight until no more sources hit their cap."""
    weight = F.col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < math.inf))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(
        join_null_safe(source_sizes, valid_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )

    max_words = F.col("source_size") * float(settings.max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= scale * weight
        remaining_budget = settings.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        n_capped, next_scale = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or next_scale is None:
            return sources.withColumn("target", F.least(max_words, scale * weight))
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def _allocate_shard_slots(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Return a slot ``count`` per ``shard`` and ``source``. Each source's counts sum to at least its ``n_slots``.

    Sources are sampled as in lottery scheduling: each holds a range of ``n_slots`` tickets, and each shard slot draws
    one ticket. Tickets are grouped into a fixed number of buckets, which turns the range join into an equi-join.
    """
    total_slots = quotas.agg(F.sum("n_slots")).first()[0] or 0
    bucket_size = total_slots // _TICKET_CELLS + 1
    ranges = _running_total(
        quotas.select("source", "n_slots", F.col("source").alias("order")),
        "n_slots",
        "first",
    )
    first = F.col("first")
    last = F.col("first") + F.col("n_slots") - 1
    buckets = ranges.withColumn(
        "cell",
        F.explode(
            F.sequence(
                _integer_divide(first, bucket_size), _integer_divide(last, bucket_size)
            )
        ),
    )

    ticket = F.pmod(F.xxhash64("id", F.lit(settings.seed)), F.lit(max(total_slots, 1)))
    draws = quotas.sparkSession.range(total_slots).select(
        _integer_divide(F.col("id"), settings.shard_blocks).alias("shard"),
        ticket.alias("ticket"),
        _integer_divide(ticket, bucket_size).alias("cell"),
    )
    counts = (
        draws.join(buckets, "cell")
        .filter(F.col("ticket").between(first, last))
        .groupBy("shard", "source")
        .count()
    )
    last_shard = (
        F.lit(math.ceil(total_slots / settings.shard_blocks))
        .cast("long")
        .alias("shard")
    )
    return stage(
        counts.unionByName(
            quotas.select(last_shard, "source", F.col("n_slots").alias("count"))
        )
    )


def _build_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each slot with its ``epoch``, ``block`` and ``words_left``, the source's remaining target at its start.

    A source's partial block always comes last in an epoch, so a slot's word offset can be derived from its index.
    """
    block_size = settings.block_words
    size = F.col("source_size")
    words = F.col("words")
    blocks_per_epoch = _integer_divide(size + block_size - 1, block_size)
    full_blocks = _integer_divide(size, block_size)
    quotas = stage(
        sources.select(
            "source", "source_size", F.round("target").cast("long").alias("words")
        )
        .filter(words > 0)
        .withColumn(
            "n_slots",
            _integer_divide(words, size) * blocks_per_epoch
            + _integer_divide(words % size + block_size - 1, block_size),
        )
    )
    shard_range = _integer_divide(F.col("shard"), _SHARDS_PER_BLOCK)
    slot_ranges = with_preceding_sum(
        _allocate_shard_slots(quotas, settings),
        ["source"],
        "shard",
        shard_range,
        {"first": "count"},
    )
    end = F.least(F.col("first") + F.col("count"), "n_slots")
    within_target = lookup_join(slot_ranges, quotas, ["source"], null_safe=True).filter(
        F.col("first") < end
    )

    epoch = _integer_divide(F.col("slot"), blocks_per_epoch)
    index = F.col("slot") % blocks_per_epoch
    permuted_index = permute_index(
        index, full_blocks, F.xxhash64(F.lit(settings.seed), "source", epoch)
    )
    return (
        within_target.repartition(_shuffle_partitions(sources), "shard", "source")
        .withColumn("slot", F.explode(F.sequence("first", end - 1)))
        .select(
            "shard",
            "source",
            "slot",
            epoch.alias("epoch"),
            F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
            (words - epoch * size - index * block_size).alias("words_left"),
        )
    )


def _split_documents_by_block(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Split documents at their source's block boundaries, returning one span per document and block."""
    # Compute running sums per hash key range to distribute a large source across all tasks.
    range_bits = _shuffle_partitions(doc_sizes).bit_length() + 2
    key_range = F.shiftright("doc_key", 64 - range_bits)
    non_empty_docs = doc_sizes.filter(F.col("size") > 0).withColumn(
        "order", F.struct("doc_key", "doc_id")
    )
    doc_offsets = with_preceding_sum(
        non_empty_docs, ["source"], "order", key_range, {"start": "size"}
    )

    block_size = settings.block_words
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_start = F.col("block") * block_size
    span_start = F.greatest(start, block_start)
    return doc_offsets.withColumn(
        "block",
        F.explode(
            F.sequence(
                _integer_divide(start, block_size), _integer_divide(end - 1, block_size)
            )
        ),
    ).select(
        "source",
        "block",
        (span_start - block_start).alias("offset"),
        "doc_id",
        "doc_key",
        "size",
        (span_start - start).alias("first_word"),
        (F.least(end, block_start + block_size) - span_start).alias("n_words"),
    )


def _pieces_with_words(word_pattern: str) -> Column:
    """Return the ``pieces`` array with each span's ``words`` extracted from ``row.text``."""

    def attach_words(words: Column) -> Column:
        def slice_words(span: Column) -> Column:
            return F.slice(
                words, (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
            )

        return F.transform(
            "pieces", lambda span: span.withField("words", slice_words(span))
        )

    # Wrap the words in a single-element array so the text is tokenized once rather than once per span.
    return F.flatten(
        F.transform(
            F.array(F.regexp_extract_all("row.text", F.lit(word_pattern), 0)),
            attach_words,
        )
    )
