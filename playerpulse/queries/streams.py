"""Streaming jobs that replay a recorded table.

The table is written to a landing directory in two batches. After each batch, the job starts, processes the
available data and stops, so the second run resumes from the first run's checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from playerpulse.operators.scoring import lexicon_scorer
from playerpulse.queries._sandbox import create_sandbox_store, replay
from playerpulse.queries.loads import REVIEW_VALUE_COLUMNS
from playerpulse.sources.dataset import read_table, read_tables
from playerpulse.sources.landing import read_deliveries, read_pages
from playerpulse.streaming.edits import EditLog
from playerpulse.streaming.loads import load_delivery_stream, load_page_stream
from playerpulse.streaming.monitors import BombAlerts, DailyVotes, GameSummary
from playerpulse.workspace import new_folder


def run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the pages of newly landed runs, inserting only new reviews."""
    pages, catalogue, lexicon = read_tables(
        spark, data_dir, "review_pages", "game_catalogue", "lexicon"
    )
    store = create_sandbox_store(spark, data_dir)
    for landing_path in replay(pages, "run_id"):
        load_page_stream(
            store,
            read_pages(spark, landing_path, streaming=True),
            catalogue,
            lexicon_scorer(lexicon),
        )
    return store.added_reviews().select(*REVIEW_VALUE_COLUMNS, "run_id")


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and score review messages, appending new reviews to the store as they arrive."""
    store = create_sandbox_store(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    for deliveries in _delivery_streams(spark, data_dir):
        load_delivery_stream(store, deliveries, lexicon_scorer(lexicon))
    output_columns = (
        "review_id",
        "arrival_no",
        "appid",
        "timestamp_created",
        "sentiment_compound",
        "sentiment_label",
    )
    return store.added_reviews().select(*output_columns)


def stream_game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the sentiment summary of each game."""
    games, lexicon = read_tables(spark, data_dir, "games", "lexicon")
    summary = GameSummary(spark, new_folder(spark, "summary"))
    for deliveries in _delivery_streams(spark, data_dir):
        summary.update(deliveries, games, lexicon_scorer(lexicon))
    return summary.read()


def stream_daily_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily review and vote counts per game, updating them as late reviews arrive."""
    votes = DailyVotes(spark, new_folder(spark, "votes"))
    for deliveries in _delivery_streams(spark, data_dir):
        votes.update(deliveries)
    return votes.read()


def stream_bomb_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the 24-hour windows in which a game's downvotes spike."""
    alerts = BombAlerts(spark, new_folder(spark, "alerts"))
    for deliveries in _delivery_streams(spark, data_dir):
        alerts.update(deliveries)
    return alerts.read()


def stream_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each change to a review's text or vote as it arrives."""
    edit_log = EditLog(spark, new_folder(spark, "edits"))
    for deliveries in _delivery_streams(spark, data_dir):
        edit_log.update(deliveries)
    return edit_log.read()


def _delivery_streams(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    for landing_path in replay(
        read_table(spark, data_dir, "incoming_reviews"), "arrival_no"
    ):
        yield read_deliveries(spark, landing_path, streaming=True)
