"""Tests that streaming results are unaffected by micro-batch boundaries and mid-batch failures."""

import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from playerpulse import schemas
from playerpulse.operators.scoring import INLINE_TOKENS_SETTING
from playerpulse.plans import delivery_load, page_load
from playerpulse.queries import equivalent_sql
from playerpulse.queries.streams import stream_game_summary
from playerpulse.sources.landing import DropFolder, read_deliveries, read_pages
from playerpulse.sources.store import ReviewStore
from playerpulse.streaming.edits import EditLog
from playerpulse.streaming.loads import load_delivery_stream, load_page_stream
from playerpulse.streaming.monitors import BombAlerts, DailyVotes, GameSummary
from playerpulse.streaming.state import IncrementalTable, running_totals
from tests.support import (
    NOON,
    assert_same_table,
    body,
    make_deliveries_df,
    make_delivery,
    entry,
    make_df,
    page,
    run_sql,
    measure_shuffle_write,
    inject_failure,
    collect_sorted_tuples,
)

OLD_TIMESTAMP = NOON.replace(year=2020)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes deliveries to the landing directory and returns a stream over all its files."""
    landing_dir = DropFolder(spark, tmp_path / "messages")

    def land_deliveries(*rows):
        landing_dir.drop(make_deliveries_df(spark, *rows))
        return read_deliveries(spark, landing_dir.files, streaming=True)

    return land_deliveries


def run_with_failure_after(target, method_name: str, run_stream) -> None:
    with inject_failure(target, method_name, after=True), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        run_stream()


def test_late_review_updates_its_event_day_and_batch_replay_is_idempotent(
    spark, land, tmp_path
):
    votes = DailyVotes(spark, str(tmp_path))
    votes.update(
        land(
            make_delivery(2, 1, voted_up=False),
            make_delivery(1, 1, timestamp_created=OLD_TIMESTAMP),
        )
    )
    stream = land(
        make_delivery(3, 1),
        make_delivery(4, 2, timestamp_created=OLD_TIMESTAMP, voted_up=False),
        make_delivery(5, 3),
    )
    run_with_failure_after(IncrementalTable, "add", lambda: votes.update(stream))

    restarted_votes = DailyVotes(spark, str(tmp_path))
    restarted_votes.update(stream)
    assert collect_sorted_tuples(restarted_votes.read()) == [
        (1, OLD_TIMESTAMP.date(), 2, 1, 1, 2),
        (1, NOON.date(), 1, 1, 0, 0),
    ]


def test_new_file_with_old_modification_time_is_processed(spark, land, tmp_path):
    votes = DailyVotes(spark, str(tmp_path / "votes"))
    votes.update(land(make_delivery(1, 1)))
    processed_files = set(tmp_path.glob("messages/*/*.json"))
    stream = land(make_delivery(2, 2))
    for file in set(tmp_path.glob("messages/*/*.json")) - processed_files:
        os.utime(file, (OLD_TIMESTAMP.timestamp(),) * 2)
    votes.update(stream)
    assert collect_sorted_tuples(votes.read(), "n_reviews") == [(2,)]


def test_processing_time_trigger_keeps_ingesting_new_files(spark, land, tmp_path):
    votes = DailyVotes(spark, str(tmp_path / "votes"))

    def wait_for_review_count(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        while collect_sorted_tuples(votes.read(), "n_reviews") != [(expected_count,)]:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            votes.update, land(make_delivery(1, 1)), every="1 second"
        )
        try:
            wait_for_review_count(1)
            land(make_delivery(2, 2))
            wait_for_review_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_summary_excludes_review_whose_first_delivery_is_not_english(
    spark, land, store, scorer, tmp_path
):
    summary = GameSummary(spark, str(tmp_path))
    assert summary.read().isEmpty()
    summary.update(
        land(make_delivery(1, 1, language="french"), make_delivery(2, 2)),
        store.games(),
        scorer,
    )
    summary.update(
        land(make_delivery(3, 1), make_delivery(4, 3, review_text=" ")),
        store.games(),
        scorer,
    )
    assert collect_sorted_tuples(summary.read()) == [("Alpha", 2, 0.4588, 1, 0, 0)]


def test_summary_does_not_shuffle_unscored_text_or_unaggregated_counts(
    spark, land, store, scorer, tmp_path
):
    # Use synthetic random text so that compression cannot hide it in the shuffle size.
    texts = [random.Random(n).randbytes(1_000).hex() for n in range(200)]
    stream = land(
        *[
            make_delivery(n, n, language="french", review_text=text)
            for n, text in enumerate(texts)
        ]
    )
    summary = GameSummary(spark, str(tmp_path))
    shuffle_records, shuffle_bytes = measure_shuffle_write(
        spark, lambda: summary.update(stream, store.games(), scorer)
    )
    assert shuffle_records == 2 * len(texts)
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_summary_counts_first_delivery_per_review_with_nulls_and_duplicates(
    spark, land, store, scorer, tmp_path
):
    first_batch = [
        make_delivery(1, None),
        make_delivery(2, 1, language=None),
        make_delivery(3, 1),
        make_delivery(4, 2, appid=None),
        make_delivery(6, 3),
        *[make_delivery(5, 3, review_text=None)] * 2,
    ]
    second_batch = [
        make_delivery(7, 1),
        make_delivery(8, 2),
        make_delivery(9, 3),
        make_delivery(10, 4),
        make_delivery(11, 5),
        make_delivery(12, 5),
    ]
    summary = GameSummary(spark, str(tmp_path))
    for rows in (first_batch, [], second_batch):
        summary.update(land(*rows), store.games(), scorer)
    assert collect_sorted_tuples(summary.read()) == [("Alpha", 3, 0.4588, 2, 0, 0)]


def test_summary_matches_sql_when_lexicon_exceeds_inline_limit(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(INLINE_TOKENS_SETTING, "0")
    expected = run_sql(equivalent_sql()["stream_game_summary"], awkward_dir)
    assert_same_table(stream_game_summary(session, awkward_dir).toArrow(), expected)


def test_reviews_are_deduplicated_regardless_of_batch_timestamp_and_arrival_number(
    spark, land, tmp_path
):
    votes = DailyVotes(spark, str(tmp_path / "votes"))
    votes.update(land(make_delivery(5, 1)))
    stream = land(
        make_delivery(5, 1),
        make_delivery(4, 1),
        make_delivery(6, 2),
        make_delivery(6, 2),
    )
    run_with_failure_after(IncrementalTable, "add", lambda: votes.update(stream))

    # Edit the checkpoint's offset log so the batch is replayed with the previous batch's timestamp.
    first_offset_file, second_offset_file = (
        tmp_path / "votes/progress/offsets" / batch_id for batch_id in "01"
    )
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    second_offset_file.write_text(
        timestamp_pattern.sub(
            timestamp_pattern.search(first_offset_file.read_text())[0],
            second_offset_file.read_text(),
        )
    )
    second_offset_file.with_name(".1.crc").unlink(missing_ok=True)
    votes.update(stream)
    assert collect_sorted_tuples(votes.read(), "n_reviews") == [(2,)]


def test_later_votes_retract_only_affected_alerts(spark, land, tmp_path):
    alerts = BombAlerts(spark, str(tmp_path))
    alerts.update(
        land(*[make_delivery(n, n, appid=n % 2, voted_up=False) for n in range(10)])
    )
    assert collect_sorted_tuples(alerts.read().groupBy("appid").count()) == [
        (0, 4),
        (1, 4),
    ]

    stream = land(make_delivery(10, 10), make_delivery(11, 11))
    run_with_failure_after(IncrementalTable, "add", lambda: alerts.update(stream))
    alerts.update(stream)
    assert (
        collect_sorted_tuples(alerts.read(), "appid", "n_votes", "down_share")
        == [(0, 5, 1.0)] * 4
    )


def test_edits_are_numbered_across_restarts_and_logged_once(spark, land, tmp_path):
    edit_log = EditLog(spark, str(tmp_path))
    edit_log.update(
        land(
            make_delivery(1, 1),
            make_delivery(2, 1, review_text=""),
            make_delivery(3, 1, review_text=""),
        )
    )
    stream = land(
        make_delivery(4, 1, review_text=None),
        make_delivery(5, 1, review_text=None, voted_up=None),
        make_delivery(6, 2),
    )
    run_with_failure_after(IncrementalTable, "add", lambda: edit_log.update(stream))
    edit_log.update(stream)
    assert collect_sorted_tuples(edit_log.read().drop("review_id", "appid")) == [
        (2, 1, 1, True, True, True),
        (4, 3, 2, True, True, True),
        (5, 4, 3, False, True, None),
    ]


def test_messages_are_stored_and_quarantined_exactly_once_after_failure(
    land, store, scorer
):
    stream = land(
        make_delivery(1, 1, appid=404),
        make_delivery(2, 1, language="french"),
        make_delivery(3, 1),
        make_delivery(4, 1),
    )
    run_with_failure_after(
        ReviewStore,
        "insert_reviews",
        lambda: load_delivery_stream(store, stream, scorer),
    )
    load_delivery_stream(store, stream, scorer)
    assert collect_sorted_tuples(
        store.reviews(), "review_id", "arrival_no", "sentiment_label"
    ) == [(1, 3, "positive")]
    assert collect_sorted_tuples(
        store.table(delivery_load.REJECTED_ROWS).read(), "arrival_no", "reasons"
    ) == [(1, ["unknown_game"])]


def test_loading_redelivered_run_is_idempotent(
    spark, store, catalogue, scorer, tmp_path
):
    landing_dir = DropFolder(spark, tmp_path / "pages")
    first_run_page = page(body([entry(1)]))
    second_run_page = page(body([entry(1, review="edited"), entry(2)]), run_id=2)
    for pages in ([first_run_page], [first_run_page, second_run_page]):
        landing_dir.drop(make_df(spark, schemas.PAGES, pages))
        load_page_stream(
            store,
            read_pages(spark, landing_dir.files, streaming=True),
            catalogue,
            scorer,
        )
    assert collect_sorted_tuples(
        store.reviews(), "review_id", "run_id", "review_text"
    ) == [(1, 1, "good"), (2, 2, "good")]
    assert collect_sorted_tuples(store.table(page_load.RUN_SUMMARY).read()) == [
        (1, 1, 1, 2, 0),
        (2, 2, 1, 2, 0),
    ]


def test_compacting_running_totals_preserves_history(spark, tmp_path):
    totals = running_totals(spark, str(tmp_path), "name STRING", ["n"], fold_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        totals.add(
            make_df(spark, "name STRING, n BIGINT", [("a", 10**batch_id)]), batch_id
        )
    history = [
        collect_sorted_tuples(totals.read(before_batch_id))
        for before_batch_id in (0, 2, 3, None)
    ]
    assert history == [[], [("a", 11)], [("a", 111)], [("a", 11111)]]
