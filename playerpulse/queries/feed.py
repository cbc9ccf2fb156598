"""Queries that extract review rows from the paginated feed and from flat dumps."""

from pyspark.sql import DataFrame, SparkSession

from playerpulse.operators import deliveries, pages
from playerpulse.operators.ordering import first_per_key
from playerpulse.plans import crawl
from playerpulse.queries._sandbox import write_as_json_lines
from playerpulse.reports import feed_health, store_health
from playerpulse.sources.dataset import read_table, read_tables, ensure_parallelism
from playerpulse.sources.landing import read_pages
from playerpulse.sources.recorded_feed import RecordedFeed
from playerpulse.sources.tables import Table
from playerpulse.workspace import new_folder


def game_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manually maintained game catalogue, keeping the first entry per ``appid``."""
    return first_per_key(
        read_table(spark, data_dir, "game_catalogue"), ["appid"], ["game_order"]
    )


def catalogue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogue with the store to find added, removed, duplicated or renamed games and genre changes."""
    return store_health.catalogue_drift(
        *read_tables(spark, data_dir, "game_catalogue", "games")
    )


def read_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land each tracked game's latest pages, with retries, until they contain 100 reviews."""
    responses, catalogue = read_tables(
        spark, data_dir, "feed_responses", "game_catalogue"
    )
    landed_pages = crawl.fetch_latest_pages(
        RecordedFeed(responses),
        catalogue,
        Table(spark, new_folder(spark, "pages")),
        run_id=1,
    )
    return landed_pages.select(
        "appid", "page_no", "request_cursor", "attempts", "body", "error"
    )


def crawl_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow pagination cursors to land all pages of each tracked game, and report its progress and stop reason."""
    responses, catalogue = read_tables(
        spark, data_dir, "feed_responses", "game_catalogue"
    )
    landed_pages = crawl.fetch_history(
        RecordedFeed(responses),
        catalogue,
        Table(spark, new_folder(spark, "pages")),
        run_id=1,
    )
    return crawl.crawl_report(landed_pages)


def cut_off_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the landed pages that fall within a quota of 100 reviews per game and run."""
    return pages.summarize_pages_within_quota(_read_landed_pages(spark, data_dir))


def unnest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed page files and explode them into one raw row per entry, in arrival order."""
    return pages.unnest_reviews(
        read_pages(
            spark, write_as_json_lines(read_table(spark, data_dir, "review_pages"))
        )
    )


def normalise_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed feed entries into typed review rows."""
    return pages.normalise_reviews(_read_landed_pages(spark, data_dir))


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed feed entries to a quarantine table with their ID and rejection reason."""
    quarantine = Table(spark, new_folder(spark, "quarantine"))
    quarantine.add_missing(
        pages.find_malformed_entries(_read_landed_pages(spark, data_dir)),
        pages.ENTRY_KEY,
    )
    return quarantine.read()


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and JSON types of each run to detect schema drift early."""
    return feed_health.payload_field_profile(_read_landed_pages(spark, data_dir))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest page per run and game overlaps with previously seen reviews."""
    return feed_health.feed_coverage_gaps(
        *read_tables(spark, data_dir, "review_pages", "reviews")
    )


def feed_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests succeed on each retry and why the rest fail."""
    return feed_health.retry_outcomes(read_table(spark, data_dir, "feed_responses"))


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter incoming reviews to the language supported by the lexicon."""
    english_reviews = deliveries.filter_language(
        read_table(spark, data_dir, "incoming_reviews")
    )
    return english_reviews.select(
        "arrival_no", "review_id", "appid", "language", "review_text"
    )


def most_recent_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent incoming reviews per game."""
    output_columns = ("review_id", "timestamp_created", "voted_up", "review_text")
    incoming_reviews = read_table(spark, data_dir, "incoming_reviews").select(
        "arrival_no", "appid", *output_columns
    )
    return deliveries.most_recent_per_game(incoming_reviews).select(
        "appid", "recency_rank", *output_columns
    )


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct incoming reviews, per game and overall."""
    return deliveries.approx_distinct_reviews(
        read_table(spark, data_dir, "incoming_reviews")
    )


def _read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "review_pages"))
