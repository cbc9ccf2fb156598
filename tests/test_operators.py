"""Tests that skew-safe operators match the standard joins and window functions they replace."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playerpulse import workspace
from playerpulse.operators import joins, ordering
from playerpulse.session import temporary_defaults
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with duplicate values and about a third of its rows on key 0."""
    rng = random.Random(3)
    keys = [0] * 4 + [None, 1, 2, 3, 4, 5, 6, 7]
    records = [
        (rng.choice(keys), position, rng.randrange(-20, 20))
        for position in rng.sample(range(10**6), 400)
    ]
    return make_df(spark, "key BIGINT, place BIGINT, value BIGINT", records)


@pytest.mark.parametrize("hot_keys", [3, 12])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_by_hot_keys_above_broadcast_threshold(
    spark, rows, monkeypatch, how, null_safe, hot_keys
):
    lookup_df = make_df(
        spark,
        "key BIGINT, name STRING",
        [(key, str(key)) for key in (None, 0, 1, 2, 3, 99)],
    )
    expected = collect_sorted_tuples(
        joins.lookup_join(rows, lookup_df, ["key"], how, null_safe)
    )
    monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
    with temporary_defaults(
        spark,
        {
            joins.BROADCAST_ROWS_SETTING: "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = joins.lookup_join(rows, lookup_df, ["key"], how, null_safe)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert collect_sorted_tuples(joined_df) == expected


@pytest.mark.parametrize(
    ("words", "most_strays"),
    [(joins.FILTER_WORDS, 0), (128, 5_000)],
    ids=["roomy", "crowded"],
)
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, words, most_strays
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys_df = spark.range(-50_000, 50_000, 100).select(F.col("id").cast("int"))
    filtered_rows = set(
        collect_sorted_tuples(
            joins.prefilter_by_keys(spark.range(-50_000, 50_000), keys_df, ["id"])
        )
    )
    assert (
        filtered_rows >= set(collect_sorted_tuples(keys_df))
        and len(filtered_rows) - keys_df.count() <= most_strays
    )


def test_filter_by_keys_falls_back_to_join_above_pushdown_limit(spark, rows):
    keys_df = spark.range(3, 2 * joins.MAX_PUSHED_KEYS).toDF("key")
    assert collect_sorted_tuples(
        joins.filter_by_keys(rows, keys_df, "key")
    ) == collect_sorted_tuples(rows.filter("key >= 3"))


@pytest.mark.parametrize("k", [3, 2_000], ids=["limited before the shuffle", "salted"])
def test_top_k_per_group_matches_row_number_window(rows, k):
    ranked_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value", "place"))
    )
    assert collect_sorted_tuples(
        ordering.top_k_per_group(rows, ["key"], ["value", "place"], k, "n")
    ) == collect_sorted_tuples(ranked_df.filter(f"n <= {k}"))


def test_preceding_sum_and_max_carry_across_blocks(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    args = (
        rows,
        ["key"],
        "place",
        F.floor(F.col("place") / 50_000),
        {"before": "value"},
    )
    expected_sums = rows.withColumn(
        "before", F.coalesce(F.sum("value").over(preceding_window), F.lit(0))
    )
    assert collect_sorted_tuples(
        ordering.with_preceding_sum(*args)
    ) == collect_sorted_tuples(expected_sums)
    assert collect_sorted_tuples(
        ordering.with_preceding_max(*args)
    ) == collect_sorted_tuples(
        rows.withColumn("before", F.max("value").over(preceding_window))
    )


@pytest.mark.parametrize("step", [None, 7])
def test_ties_share_a_rank(rows, step):
    expected_df = rows.withColumn(
        "n", F.rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted_tuples(
        ordering.with_rank(rows, ["key"], F.col("value"), step, "n")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_rank_does_not_shuffle_tied_rows_into_one_partition(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_ROWS_SETTING, broadcast_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ranked_df = ordering.with_rank(
        session.range(400, numPartitions=4), [], F.least("id", F.lit(50)), 10, "n"
    )
    rank_partitions = collect_sorted_tuples(
        ranked_df.select("n", F.spark_partition_id())
    )
    assert [rank for rank, _ in rank_partitions] == [*range(1, 51), *[51] * 350]
    assert (
        len({partition_id for rank, partition_id in rank_partitions if rank == 51}) == 4
    )


@pytest.mark.parametrize(
    ("column", "step"), [("value", 7), ("place", 1), ("place", 10**5)]
)
def test_exact_median_matches_builtin_median(rows, column, step):
    expected_df = rows.filter("key IS NOT NULL").groupBy("key").agg(F.median(column))
    assert collect_sorted_tuples(
        ordering.exact_median(rows, "key", F.col(column), step)
    ) == collect_sorted_tuples(expected_df)


def test_range_splits_cover_every_row_once_in_order(rows):
    splits = [
        collect_sorted_tuples(split_df, "value", "place")
        for split_df in ordering.split_by_range(rows, "value", 3)
    ]
    assert len(splits) == 3 and sum(splits, []) == collect_sorted_tuples(
        rows, "value", "place"
    )


def test_staging_uses_configured_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(checkpoint_dir in path for path in workspace.stage(rows).inputFiles())
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.playerpulse.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.shared_folder(spark)
