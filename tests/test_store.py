"""Tests for ReviewStore and its underlying tables."""

import math
import random
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from playerpulse import schemas
from playerpulse.plans.compaction import compact
from playerpulse.queries.loads import compact_store
from playerpulse.reports.dashboard import find_reviews
from playerpulse.sources.dataset import read_table
from playerpulse.sources.store import ReviewStore
from playerpulse.sources.tables import Table, VersionedTable, restore_write_order
from tests.support import (
    Interrupted,
    make_deliveries_df,
    make_delivery,
    make_df,
    get_physical_plan,
    inject_failure,
    collect_sorted_tuples,
)


def list_store_paths(store: ReviewStore) -> set[Path]:
    return set(Path(store.root).rglob("*"))


def test_insert_keeps_first_row_per_id_and_never_overwrites(spark, store):
    first_batch_df = make_deliveries_df(
        spark,
        make_delivery(2, 5, review_text="second"),
        make_delivery(1, 5, review_text="first"),
    )
    assert store.insert_reviews(first_batch_df, ["arrival_no"]) == 1
    rows_before = collect_sorted_tuples(store.reviews())

    second_batch_df = make_deliveries_df(
        spark,
        make_delivery(3, 5, review_text="edited", appid=2),
        make_delivery(4, 6, timestamp_created=None),
    )
    assert store.insert_reviews(second_batch_df, ["arrival_no"]) == 1
    assert collect_sorted_tuples(store.reviews(), "review_id", "review_text") == [
        (5, "first"),
        (6, "good"),
    ]
    assert (
        collect_sorted_tuples(
            store.reviews().where("review_id = 5 AND ingested_at IS NOT NULL")
        )
        == rows_before
    )


def test_create_and_insert_are_idempotent(spark, store, catalogue):
    deliveries_df = make_deliveries_df(spark, make_delivery(1, 5))
    store.insert_reviews(deliveries_df, ["arrival_no"])
    paths_before = list_store_paths(store)
    reopened_store = ReviewStore(spark, store.root).create()
    assert (
        reopened_store.insert_games(catalogue),
        reopened_store.insert_reviews(deliveries_df, ["arrival_no"]),
    ) == (0, 0)
    assert list_store_paths(reopened_store) == paths_before


def test_games_are_inserted_once_and_never_renamed(spark, store):
    catalogue_rows = [
        (1, 2, "Renamed", "racing"),
        (3, 9, "Later name", None),
        (2, 9, "Gamma", None),
    ]
    assert store.insert_games(make_df(spark, schemas.CATALOGUE, catalogue_rows)) == 1
    assert collect_sorted_tuples(store.games()) == [
        (1, "Alpha", "puzzle"),
        (2, "Beta", None),
        (9, "Gamma", None),
    ]


def test_invalid_game_fails_entire_insert(spark, store):
    with pytest.raises(ValueError, match="1 new games"):
        store.insert_games(
            make_df(
                spark,
                schemas.CATALOGUE,
                [(1, 8, "Fine", None), (2, 9, "x" * 101, None)],
            )
        )
    assert store.games().count() == 2


def test_reading_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ReviewStore(spark, tmp_path).reviews()


def test_uniqueness_check_raises_on_duplicate_ids(spark, store):
    for _ in range(2):
        store.append_reviews(make_deliveries_df(spark, make_delivery(1, 5)))
    with pytest.raises(RuntimeError, match="Review 5 is stored 2 times"):
        store.check_unique_ids()


def test_drill_down_uses_partition_pruning_and_predicate_pushdown(spark, store):
    rows = [
        {
            "review_id": month,
            "appid": 1,
            "sentiment_label": "negative",
            "timestamp_created": datetime(2024, month, 15),
        }
        for month in range(1, 6)
    ]
    store.append_reviews(make_df(spark, schemas.REVIEWS, rows))
    start = datetime(2024, 2, 15)
    end = datetime(2024, 4, 15)
    result_df = find_reviews(
        store.reviews(), store.games(), "Alpha", start, end, "negative"
    )
    assert collect_sorted_tuples(result_df, "review_id") == [(2,), (3,)]
    plan = get_physical_plan(result_df)
    assert "2024-02-01" in plan.split("PartitionFilters:")[1].splitlines()[0]
    assert "EqualTo(appid,1)" in plan and "EqualTo(sentiment_label,negative)" in plan


def test_create_raises_when_base_data_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        ReviewStore(spark, tmp_path).create(base_games=str(tmp_path / "mistyped"))


def test_files_are_sorted_by_label_and_game(spark, store, scorer):
    rows = [
        make_delivery(n, n, appid=n % 2 + 1, review_text=("good", "bad", "game")[n % 3])
        for n in range(30)
    ]
    store.append_reviews(make_deliveries_df(spark, *rows), scorer)
    (file,) = Path(store.root, "reviews").rglob("*.parquet")
    written_table = pq.ParquetFile(file).read()
    sort_keys = list(
        zip(
            written_table["sentiment_label"].to_pylist(),
            written_table["appid"].to_pylist(),
        )
    )
    assert len(set(sort_keys)) == 6 and sort_keys == sorted(sort_keys)


def test_compaction_preserves_data_and_reduces_file_count(spark, store):
    for review_id in range(3):
        store.append_reviews(
            make_deliveries_df(spark, make_delivery(review_id, review_id))
        )
    before_df = store.reviews()
    compact(store)
    assert collect_sorted_tuples(store.reviews()) == collect_sorted_tuples(before_df)
    assert (len(before_df.inputFiles()), len(store.reviews().inputFiles())) == (3, 1)


def test_compaction_respects_target_size_recovers_from_failure_and_skips_compact_files(
    spark, store
):
    def append_batch(first_id: int, count: int, month: int) -> None:
        created_at = datetime(2024, month, 1)
        ids = range(first_id, first_id + count)
        texts = {n: random.Random(n).randbytes(1_000).hex() for n in ids}
        rows = [
            make_delivery(
                n,
                n,
                appid=1 + (n % 9 == 0),
                review_text=texts[n],
                timestamp_created=created_at,
            )
            for n in ids
        ]
        store.append_reviews(make_deliveries_df(spark, *rows))

    append_batch(0, 60, month=1)
    append_batch(60, 1, month=2)
    already_compact_files = set(store.reviews().inputFiles())
    for first_id in range(100, 220, 15):
        append_batch(first_id, 15, month=1)
    rows_before = collect_sorted_tuples(store.reviews())
    small_files = set(store.reviews().inputFiles()) - already_compact_files
    small_file_bytes = sum(
        Path(urlsplit(file).path).stat().st_size for file in small_files
    )

    with inject_failure(Table, "create"), pytest.raises(Interrupted):
        compact(store, target_bytes=100_000)
    assert collect_sorted_tuples(store.reviews()) == rows_before
    compact(store, target_bytes=100_000)
    active_files = set(store.reviews().inputFiles())
    store_paths = list_store_paths(store)
    assert (
        collect_sorted_tuples(store.reviews()) == rows_before
        and already_compact_files < active_files
    )
    assert (
        1
        < len(active_files - already_compact_files)
        == math.ceil(small_file_bytes / 100_000)
        < 8
    )
    compact(store, target_bytes=100_000)
    assert list_store_paths(store) == store_paths


def test_compacting_daily_loads_preserves_rows(spark, awkward_dir):
    compacted_df = compact_store(spark, awkward_dir)
    assert collect_sorted_tuples(
        compacted_df.drop("file_before", "file_after")
    ) == collect_sorted_tuples(read_table(spark, awkward_dir, "reviews"))
    files_pdf = compacted_df.selectExpr(
        "file_before", "file_after", "date(ingested_at) AS day"
    ).toPandas()
    assert files_pdf.groupby("file_before").day.nunique(dropna=False).max() == 1
    assert 2 * files_pdf.file_after.nunique() <= files_pdf.file_before.nunique()


def test_insert_deduplicates_redelivered_messages(spark, store):
    assert (
        store.insert_reviews(
            make_deliveries_df(spark, make_delivery(1, 5), make_delivery(1, 5)),
            ["arrival_no"],
        )
        == 1
    )
    assert store.reviews().count() == 1


def test_append_ignores_orphaned_task_output_from_killed_job(spark, tmp_path):
    spark.range(5).write.parquet(
        str(tmp_path / "_temporary/0/task_202503010900_0001_m_000000")
    )
    table = Table(spark, tmp_path)
    table.append(spark.range(5))
    assert table.read().count() == 5


def test_only_committed_versions_are_visible(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.publish(spark.range(1))
    with inject_failure(Table, "create"), pytest.raises(Interrupted):
        table.publish(spark.range(2))
    assert table.read().count() == 1
    table.publish(spark.range(3))
    assert table.read().count() == 3


def test_publishing_same_version_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for version in (0, 1, 1):
        table.publish(spark.range(version, version + 1), version)
    assert collect_sorted_tuples(table.read_range()) == [(0,), (1,)]


def test_sorted_table_can_be_read_in_write_order(spark, tmp_path):
    written_df = (
        VersionedTable(spark, tmp_path)
        .publish(spark.range(500, 0, -1, numPartitions=5))
        .read()
    )
    assert [row.id for row in restore_write_order(written_df).collect()] == list(
        range(500, 0, -1)
    )
