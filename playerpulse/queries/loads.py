"""Queries that load and validate the store. Each load writes to an isolated store and reads its result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse import schemas
from playerpulse.functions.conditions import all_not_null
from playerpulse.operators import validation
from playerpulse.operators.deliveries import reconcile
from playerpulse.operators.joins import broadcast_if_small
from playerpulse.operators.scoring import lexicon_scorer
from playerpulse.plans import database_load, delivery_load, page_load
from playerpulse.plans.compaction import compact
from playerpulse.plans.watermark_load import extract_after_watermark
from playerpulse.queries._sandbox import (
    write_as_json_lines,
    create_sandbox_store,
    create_store_by_load_day,
)
from playerpulse.reports.store_health import store_inventory
from playerpulse.sources.database import session_database
from playerpulse.sources.dataset import read_table, read_tables
from playerpulse.sources.landing import read_pages
from playerpulse.sources.recorded_feed import RecordedFeed
from playerpulse.sources.store import ReviewStore
from playerpulse.workspace import checkpoint, new_folder

REVIEW_VALUE_COLUMNS = [
    name for name in schemas.column_types(schemas.REVIEWS) if name != "ingested_at"
]


def daily_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load: fetch, parse, validate and score each tracked game's latest reviews, and insert new ones."""
    return (
        _store_after_daily_run(spark, data_dir)
        .added_reviews()
        .select(*REVIEW_VALUE_COLUMNS)
    )


def daily_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily run's fetched, malformed, scored, blank, inserted and skipped counts per game, with reasons."""
    return (
        _store_after_daily_run(spark, data_dir)
        .table(page_load.RUN_LOG)
        .read()
        .drop("run_id", "logged_at")
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a backlog of landed runs and report the outcome per run and tracked game."""
    return _store_after_backlog(spark, data_dir).table(page_load.LOAD_REPORT).read()


def failed_game_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a backlog of landed runs and report the cause, first failure location and lost reviews per failed game."""
    return page_load.failure_impact_report(_store_after_backlog(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched and inserted reviews, and processed and failed games, for each landed run."""
    return page_load.preview_runs(
        *read_tables(spark, data_dir, "review_pages", "game_catalogue", "reviews")
    )


def bulk_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from dump files: validate the English reviews, then score and insert the new ones."""
    deliveries, catalogue, lexicon = read_tables(
        spark, data_dir, "incoming_reviews", "game_catalogue", "lexicon"
    )
    store = create_sandbox_store(spark, data_dir)
    delivery_load.bulk_load(
        store, write_as_json_lines(deliveries), catalogue, lexicon_scorer(lexicon)
    )
    return store.added_reviews().select(*REVIEW_VALUE_COLUMNS)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load halfway, resume it, and report the outcome of each batch."""
    deliveries = read_table(spark, data_dir, "incoming_reviews")
    store = create_sandbox_store(spark, data_dir)
    delivery_load.load_batches(store, deliveries, instalments=2, must_stop=lambda: True)
    reopened_store = ReviewStore(spark, store.root)
    delivery_load.load_batches(reopened_store, deliveries)
    return delivery_load.batch_report(reopened_store)


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a store, rerun creation to show idempotency, and return its inventory per game and month."""
    games, reviews = read_tables(spark, data_dir, "games", "reviews")
    store = ReviewStore(spark, new_folder(spark, "store")).create()
    store.insert_games(games, order="appid")
    store.append_reviews(reviews)
    reopened_store = ReviewStore(spark, store.root).create()
    return store_inventory(reopened_store.reviews(), reopened_store.games())


def insert_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new games from the catalogue without renaming existing ones, and return all games."""
    store = create_sandbox_store(spark, data_dir)
    store.insert_games(read_table(spark, data_dir, "game_catalogue"))
    new_games = store.added_games().select("appid", F.lit(True).alias("is_new"))
    return store.games().join(new_games, "appid", "left").fillna({"is_new": False})


def insert_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first valid record of each new review without scoring it, and return all stored reviews."""
    store = create_sandbox_store(spark, data_dir)
    delivery_load.load_valid_rows(
        store, read_table(spark, data_dir, "incoming_reviews")
    )
    output_columns = (
        "review_id",
        "appid",
        "review_text",
        "voted_up",
        "votes_up",
        "timestamp_created",
        "sentiment_compound",
    )
    return store.reviews().select(
        *output_columns, all_not_null("arrival_no").alias("is_new")
    )


def isolate_failed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each game's batch atomically, so that an invalid row fails only its own game."""
    store = create_sandbox_store(spark, data_dir)
    outcomes = delivery_load.load_groups_atomically(
        store, read_table(spark, data_dir, "incoming_reviews")
    )
    return delivery_load.group_report(store, outcomes)


def merge_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest incoming version of each review, including edits, and return all stored reviews."""
    store = create_sandbox_store(spark, data_dir)
    outcomes = delivery_load.merge_latest(
        store, read_table(spark, data_dir, "incoming_reviews")
    )
    merged = store.reviews().select(
        "review_id",
        "appid",
        "review_text",
        "voted_up",
        "votes_up",
        "sentiment_compound",
    )
    return merged.join(broadcast_if_small(outcomes), "review_id", "left").fillna(
        {"outcome": "unchanged"}
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files left by daily appends, and return all reviews with their file paths before and after."""
    store = create_store_by_load_day(spark, data_dir)
    before = store.reviews_with_files().select(
        "review_id", F.col("file_path").alias("file_before")
    )
    compact(store)
    after = store.reviews_with_files().withColumnRenamed("file_path", "file_after")
    return after.join(before, "review_id").select(
        *schemas.column_types(schemas.REVIEWS), "file_before", "file_after"
    )


def watermark_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reviews newer than each game's watermark, and count the late-arriving reviews that are missed."""
    return extract_after_watermark(
        *read_tables(spark, data_dir, "incoming_reviews", "reviews"),
        new_folder(spark, "watermarks")
    )


def database_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load games, stored reviews and new incoming reviews into a relational database, and report its contents."""
    games, reviews, deliveries = read_tables(
        spark, data_dir, "games", "reviews", "incoming_reviews"
    )
    with session_database(spark) as database:
        database_load.export_store(database, games, reviews)
        database_load.insert_deliveries(database, deliveries)
        return checkpoint(database_load.content_report(database))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming reviews against the store's constraints and return one row per violation."""
    return validation.constraint_violations(
        *read_tables(spark, data_dir, "incoming_reviews", "games")
    )


def reconcile_incoming_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incoming reviews and edits that are missing from the store, per game."""
    return reconcile(*read_tables(spark, data_dir, "incoming_reviews", "reviews"))


def _store_after_daily_run(spark: SparkSession, data_dir: str) -> ReviewStore:
    responses, catalogue, lexicon = read_tables(
        spark, data_dir, "feed_responses", "game_catalogue", "lexicon"
    )
    store = create_sandbox_store(spark, data_dir)
    page_load.run_daily_load(
        store, RecordedFeed(responses), catalogue, lexicon_scorer(lexicon)
    )
    return store


def _store_after_backlog(spark: SparkSession, data_dir: str) -> ReviewStore:
    pages, catalogue, lexicon = read_tables(
        spark, data_dir, "review_pages", "game_catalogue", "lexicon"
    )
    store = create_sandbox_store(spark, data_dir)
    store.insert_games(catalogue)
    page_load.load_runs(
        store,
        read_pages(spark, write_as_json_lines(pages)),
        catalogue,
        lexicon_scorer(lexicon),
    )
    return store
