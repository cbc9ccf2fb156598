"""Tests for load output and for recovering from an interruption by rerunning the load."""

import re
from datetime import timedelta

import pytest

from playerpulse import schemas
from playerpulse.operators.joins import BROADCAST_ROWS_SETTING
from playerpulse.operators.pages import PagingConfig
from playerpulse.plans import delivery_load, page_load
from playerpulse.plans.rescore import rescore
from playerpulse.plans.watermark_load import extract_after_watermark
from playerpulse.sources.recorded_feed import RecordedFeed
from playerpulse.sources.store import ReviewStore
from playerpulse.sources.tables import Table
from tests.support import (
    NOON,
    Interrupted,
    body,
    make_deliveries_df,
    make_delivery,
    entry,
    make_df,
    page,
    get_physical_plan,
    collect_dicts,
    inject_failure,
    collect_sorted_tuples,
    written_plans,
)

FIRST_RUN = {
    "run_id": 1,
    "total_fetched": 5,
    "total_inserted": 2,
    "games_processed": 1,
    "games_failed": 1,
}
AUDIT_TABLES = (
    page_load.MALFORMED_ENTRIES,
    page_load.HELD_BACK_REVIEWS,
    page_load.FAILURE_CAUSES,
    page_load.RUN_LOG,
    page_load.LOAD_REPORT,
    page_load.RUN_SUMMARY,
)


@pytest.fixture(scope="module")
def feed(spark):
    """Return a recorded feed for two games.

    Game 1 fails on a language value that is too long. Game 2 shares a review ID with game 1
    and contains a duplicate and a malformed entry.
    """
    bodies = {
        1: body([entry(1), entry(2, language="x" * 21)]),
        2: body(
            [entry(1, review="bad"), entry("oops"), entry(3, review=" "), entry(1)]
        ),
    }
    return RecordedFeed(
        make_df(
            spark,
            schemas.FEED_RESPONSES,
            [(appid, "*", 1, 200, payload) for appid, payload in bodies.items()],
        )
    )


def test_daily_load_isolates_failed_game_and_rerun_inserts_nothing(
    spark, feed, catalogue, scorer, tmp_path
):
    store = ReviewStore(spark, tmp_path)
    assert page_load.run_daily_load(store, feed, catalogue, scorer) == FIRST_RUN
    stored_rows = collect_sorted_tuples(store.reviews())
    assert collect_sorted_tuples(
        store.reviews(), "review_id", "appid", "sentiment_label"
    ) == [(1, 2, "negative"), (3, 2, None)]
    assert collect_sorted_tuples(store.table(page_load.MALFORMED_ENTRIES).read()) == [
        (1, 2, 1, 1, "oops", "bad_id")
    ]
    assert collect_sorted_tuples(store.table(page_load.LOAD_REPORT).read()) == [
        (1, 1, "failed", 2, 0, 0),
        (1, 2, "ok", 3, 2, 1),
    ]

    assert page_load.run_daily_load(store, feed, catalogue, scorer) == {
        **FIRST_RUN,
        "run_id": 2,
        "total_inserted": 0,
    }
    assert collect_sorted_tuples(store.reviews()) == stored_rows


def test_daily_load_interrupted_after_insert_resumes_with_correct_counts(
    store, feed, catalogue, scorer
):
    with inject_failure(page_load, "load_report"), pytest.raises(Interrupted):
        page_load.run_daily_load(store, feed, catalogue, scorer)
    assert store.reviews().count() == 2
    assert page_load.run_daily_load(store, feed, catalogue, scorer) == FIRST_RUN
    assert (
        store.reviews().count(),
        store.table(page_load.MALFORMED_ENTRIES).read().count(),
    ) == (2, 1)


def test_run_log_records_failure_causes_and_scored_and_blank_counts_per_run(
    store, feed, catalogue, scorer
):
    for _ in range(2):
        page_load.run_daily_load(store, feed, catalogue, scorer)
    run_log = store.table(page_load.RUN_LOG).read()
    assert collect_sorted_tuples(run_log.drop("logged_at")) == [
        (1, 1, "failed", "language_too_long", 2, 0, 2, 0, 0, 0),
        (1, 2, "ok", None, 3, 1, 2, 1, 2, 1),
        (2, 1, "failed", "language_too_long", 2, 0, 2, 0, 0, 0),
        (2, 2, "ok", None, 3, 1, 2, 1, 0, 3),
    ]
    assert [
        run_id
        for _, run_id in collect_sorted_tuples(
            run_log.select("logged_at", "run_id").distinct()
        )
    ] == [1, 2]


def test_failure_report_distinguishes_fatal_pages_from_out_of_range_values(
    spark, store, catalogue, scorer
):
    entries_with_violations = [
        entry(1),
        entry(2, votes_up=2**31),
        entry(2, votes_up=2**31),
        entry(3, language="x" * 21),
    ]
    pages = [
        page(body(entries_with_violations)),
        page(body([entry(4, votes_up=2**31), None, 7]), appid=2),
        page(body([entry(1)]), run_id=2),
        page("[]", appid=2, run_id=2),
        page('{"reviews": {}}', appid=2, run_id=3),
    ]
    page_load.load_runs(
        store, make_df(spark, schemas.PAGES, pages * 2), catalogue, scorer
    )
    assert collect_sorted_tuples(page_load.failure_impact_report(store)) == [
        (1, 1, "language_too_long", 1, 1, 3, 3, 4, 2),
        (1, 1, "votes_out_of_range", 2, 1, 1, 2, 4, 2),
        (1, 2, "entry_not_object", 2, 1, 1, None, 0, 0),
        (2, 2, "body_not_object", 1, 1, None, None, 0, 0),
        (3, 2, "reviews_not_array", 1, 1, None, None, 0, 0),
    ]
    failed_df = store.table(page_load.RUN_LOG).read().filter("status = 'failed'")
    assert collect_sorted_tuples(failed_df, "appid", "cause") == [
        (1, "language_too_long"),
        *[(2, "fatal_page")] * 3,
    ]
    held_back_df = store.table(page_load.HELD_BACK_REVIEWS).read()
    assert collect_sorted_tuples(held_back_df, "run_id", "review_id") == [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 3),
    ]


def make_pages_with_errors(run_id: int | None) -> list[tuple]:
    """Return pages with synthetic errors that produce a row in every audit table."""
    return [
        page(body([entry(1, language="x" * 21)]), run_id=run_id),
        page(
            body([entry("oops"), entry(2, review=None), entry(2)]),
            appid=2,
            run_id=run_id,
        ),
    ]


def test_audit_writes_for_new_run_do_not_scan_earlier_runs(
    spark, store, catalogue, scorer
):
    page_load.load_runs(
        store,
        make_df(spark, schemas.PAGES, make_pages_with_errors(1)),
        catalogue,
        scorer,
    )
    with written_plans() as plans:
        page_load.load_runs(
            store,
            make_df(spark, schemas.PAGES, make_pages_with_errors(2)),
            catalogue,
            scorer,
        )
    assert [
        name for name in AUDIT_TABLES if name in plans[store.table(name).path]
    ] == []


def test_audit_rows_are_written_once_with_mixed_existing_new_and_null_run_ids(
    spark, store, catalogue, scorer
):
    with inject_failure(page_load, "load_report"), pytest.raises(Interrupted):
        page_load.load_runs(
            store,
            make_df(spark, schemas.PAGES, make_pages_with_errors(1)),
            catalogue,
            scorer,
        )
    for pages in (
        make_pages_with_errors(1)
        + make_pages_with_errors(2)
        + make_pages_with_errors(None),
        [],
    ):
        page_load.load_runs(
            store, make_df(spark, schemas.PAGES, pages), catalogue, scorer
        )
    assert [store.table(name).read().count() for name in AUDIT_TABLES] == [
        2,
        2,
        2,
        4,
        4,
        2,
    ]
    assert collect_sorted_tuples(store.table(page_load.RUN_SUMMARY).read()) == [
        (1, 3, 1, 1, 1),
        (2, 3, 0, 1, 1),
    ]
    assert collect_sorted_tuples(
        store.reviews(), "review_id", "run_id", "review_text"
    ) == [(2, 1, None)]


@pytest.mark.parametrize("broadcast_rows", [100, 2], ids=["few copies", "many copies"])
def test_extract_outputs_scan_duplicate_pages_once_without_shuffle(
    spark, catalogue, broadcast_rows
):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, str(broadcast_rows))
    pages = [*make_pages_with_errors(1), page(body([entry(3)]), page_no=2)]
    extracted = page_load.extract(
        make_df(session, schemas.PAGES, pages * 3), catalogue, PagingConfig()
    )
    for df, expected_count in (
        (extracted.candidates, 2),
        (extracted.held_back, 1),
        (extracted.malformed, 1),
    ):
        plan = get_physical_plan(df)
        assert df.count() == expected_count
        assert (
            len(re.findall(r"ReadSchema: .*\bentries:", plan)) == 1
            and "hashpartitioning" not in plan
        )


def test_extract_deduplicates_pages_with_null_keys_null_text_and_duplicate_ids(
    spark, catalogue
):
    # These edge-case pages are synthetic.
    unique_pages = [page(body([entry(1, review=None), entry(1)]))]
    duplicated_pages = [
        page(body([entry(2), entry(None)]), page_no=2),
        page(None, appid=2),
        page(body([]), run_id=2),
        page(body([entry(3)]), appid=None),
        page(body([entry(4)]), run_id=None),
    ]
    pages = make_df(
        spark, schemas.PAGES, duplicated_pages + unique_pages + duplicated_pages * 2
    )
    extracted = page_load.extract(
        pages, catalogue, PagingConfig(quota=9, max_page_size=2)
    )
    assert collect_sorted_tuples(extracted.candidates, "review_id", "review_text") == [
        (1, None),
        (1, "good"),
        (2, "good"),
    ]
    assert collect_sorted_tuples(extracted.malformed) == [
        (1, 1, 2, 1, "unknown", "bad_id")
    ]
    assert collect_sorted_tuples(
        extracted.outcomes, "run_id", "appid", "status", "fetched"
    ) == [
        (1, 1, "ok", 3),
        (1, 2, "fetch_error", 0),
        (2, 1, "empty", 0),
        (2, 2, "empty", 0),
    ]


def test_failed_group_is_recorded_once_and_does_not_reserve_review_ids(spark, store):
    deliveries = make_deliveries_df(
        spark,
        make_delivery(1, 7, appid=None),
        make_delivery(2, None, appid=None, votes_up=2**31),
        make_delivery(3, 7),
    )
    for _ in range(2):
        delivery_load.load_groups_atomically(store, deliveries)
    violations = ["null_id", "votes_out_of_range"]
    assert collect_sorted_tuples(store.reviews(), "review_id", "arrival_no") == [(7, 3)]
    assert collect_sorted_tuples(
        store.table(delivery_load.FAILED_GROUPS).read(), "appid", "reasons"
    ) == [(None, violations)]
    rejected_df = store.table(delivery_load.REJECTED_ROWS).read()
    assert collect_sorted_tuples(rejected_df, "arrival_no", "reasons") == [
        (1, ["group_failed"]),
        (2, violations),
    ]


def test_backfill_quarantines_undecodable_lines(store, catalogue, scorer, tmp_path):
    # These malformed lines are synthetic.
    malformed_lines = [
        '{"arrival_no": 2, "review_id": 2, "language": "english", "votes_up": "many"}',
        '{"review_id": 3, "language": "english"}',
        "{cut off",
    ]
    valid_line = '{"arrival_no": 1, "batch_id": 1, "review_id": 1, "language": "english", "review_text": "fun"}'
    (tmp_path / "dump.jsonl").write_text("\n".join([valid_line, "", *malformed_lines]))
    delivery_load.bulk_load(store, str(tmp_path / "dump.jsonl"), catalogue, scorer)
    assert collect_sorted_tuples(store.reviews(), "review_id", "sentiment_label") == [
        (1, "positive")
    ]
    assert collect_sorted_tuples(
        store.table(delivery_load.UNDECODABLE_MESSAGES).read()
    ) == list(zip(malformed_lines))


def test_resumed_load_inserts_only_missing_rows(spark, store):
    deliveries = make_deliveries_df(
        spark,
        *[make_delivery(n, n % 9, batch_id=n // 6) for n in range(12)],
        make_delivery(12, None, batch_id=1),
    )
    assert not delivery_load.load_batches(
        store, deliveries, instalments=3, must_stop=iter([False, True]).__next__
    )
    written_rows = collect_sorted_tuples(store.reviews())
    assert (
        0 < len(written_rows) < 9 and not store.table(delivery_load.RECEIPTS).exists()
    )

    for _ in range(2):
        assert delivery_load.load_batches(store, deliveries)
    assert set(written_rows) < set(collect_sorted_tuples(store.reviews()))
    assert collect_sorted_tuples(delivery_load.batch_report(store)) == [
        (0, 6, 0, 6, 0, 6),
        (1, 7, 1, 3, 3, 9),
    ]


def test_late_arriving_row_for_completed_batch_is_stored_and_counted_once(spark, store):
    early_row = make_delivery(1, 1)
    late_row = make_delivery(2, 2)
    for rows in (
        [early_row],
        [late_row, make_delivery(3, None)],
        [early_row, late_row],
    ):
        delivery_load.load_batches(store, make_deliveries_df(spark, *rows))
    assert collect_sorted_tuples(store.reviews(), "review_id") == [(1,), (2,)]
    assert collect_sorted_tuples(delivery_load.batch_report(store)) == [
        (1, 3, 1, 2, 0, 2)
    ]


def test_merge_rewrites_only_files_with_updated_rows(spark, store):
    monthly_deliveries = [
        make_delivery(n, n, timestamp_created=NOON.replace(month=n)) for n in (1, 2, 3)
    ]
    store.append_reviews(
        make_deliveries_df(
            spark, *monthly_deliveries, make_delivery(4, 4, timestamp_created=None)
        )
    )
    for updated_id in (2, 4, 2):
        files_before = dict(
            collect_sorted_tuples(store.reviews_with_files(), "review_id", "file_path")
        )
        delivery_load.merge_latest(
            store,
            make_deliveries_df(
                spark,
                make_delivery(9, updated_id, review_text=files_before[updated_id]),
            ),
        )
        files_after = collect_sorted_tuples(
            store.reviews_with_files(), "review_id", "file_path"
        )
        assert [(n, path != files_before[n]) for n, path in files_after] == [
            (n, n == updated_id) for n in (1, 2, 3, 4)
        ]
    assert store.added_reviews().count() == 4


def test_merge_leaves_unchanged_base_files_in_place(spark, games_file, tmp_path):
    base_dir = tmp_path / "given 100% as is"
    for review_id in (1, 2):
        make_df(spark, schemas.REVIEWS, [{"review_id": review_id}]).write.parquet(
            str(base_dir), mode="append"
        )
    store = ReviewStore(spark, tmp_path / "store").create(games_file, str(base_dir))
    delivery_load.merge_latest(store, make_deliveries_df(spark, make_delivery(1, 1)))
    rows = collect_sorted_tuples(
        store.reviews_with_files(), "review_id", "review_text", "file_path"
    )
    assert [(n, text, "/store/" in path) for n, text, path in rows] == [
        (1, "good", True),
        (2, None, False),
    ]


def test_merge_is_atomic_and_idempotent(spark, store, scorer):
    original_df = make_deliveries_df(spark, *[make_delivery(n, n) for n in (1, 2, 3)])
    store.append_reviews(original_df, scorer)
    original_rows = collect_sorted_tuples(store.reviews())
    updates_df = make_deliveries_df(
        spark,
        make_delivery(4, 1, review_text=None, appid=2),
        make_delivery(5, 2, voted_up=False),
        make_delivery(6, 4),
    )
    with inject_failure(Table, "create"), pytest.raises(Interrupted):
        delivery_load.merge_latest(store, updates_df)
    assert collect_sorted_tuples(store.reviews()) == original_rows

    assert collect_sorted_tuples(delivery_load.merge_latest(store, updates_df)) == [
        (1, "updated"),
        (2, "updated"),
        (4, "inserted"),
    ]
    merged_rows = collect_sorted_tuples(store.reviews())
    assert collect_sorted_tuples(
        store.reviews(),
        "review_id",
        "appid",
        "review_text",
        "voted_up",
        "sentiment_label",
    ) == [
        (1, 1, None, True, None),
        (2, 1, "good", False, "positive"),
        (3, 1, "good", True, "positive"),
        (4, 1, "good", True, None),
    ]
    assert delivery_load.merge_latest(store, updates_df).isEmpty()
    assert collect_sorted_tuples(store.reviews()) == merged_rows


def test_rescoring_changes_only_score_and_label(spark, awkward_dir, scorer, tmp_path):
    store = ReviewStore(spark, tmp_path).create(
        base_reviews=f"{awkward_dir}/reviews.parquet"
    )
    expected = collect_dicts(
        scorer(store.reviews()).drop("review_month").orderBy("review_id")
    )
    rescore(store, scorer)
    assert (
        collect_dicts(store.reviews().drop("review_month").orderBy("review_id"))
        == expected
    )


def test_incremental_extract_resumes_from_saved_watermarks(spark, store, tmp_path):
    hour = timedelta(hours=1)
    extract_after_watermark(
        make_deliveries_df(spark, make_delivery(1, 1)), store.reviews(), str(tmp_path)
    )
    timestamps = {1: NOON, 2: NOON - hour, 3: NOON + hour}
    second_batch = make_deliveries_df(
        spark,
        *[
            make_delivery(n + 1, n, batch_id=2, timestamp_created=timestamp)
            for n, timestamp in timestamps.items()
        ],
    )
    assert collect_sorted_tuples(
        extract_after_watermark(second_batch, store.reviews(), str(tmp_path))
    ) == [(2, 1, NOON, 1, 2, 1, NOON + hour)]
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "staging").read(), "review_id"
    ) == [(1,), (3,)]
