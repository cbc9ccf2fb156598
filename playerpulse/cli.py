"""Command-line interface. Every command exits with a non-zero status on failure and is safe to rerun."""

import argparse
import functools
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playerpulse import schemas
from playerpulse.operators.idioms import (
    score_with_idioms_and_emoji,
    with_function_words,
)
from playerpulse.operators.pages import PagingConfig
from playerpulse.operators.scoring import Scorer, score_reviews
from playerpulse.plans import (
    compaction,
    database_load,
    delivery_load,
    page_load,
    verification,
)
from playerpulse.plans.dashboard_refresh import refresh_dashboard
from playerpulse.plans.rescore import rescore
from playerpulse.queries import named_queries
from playerpulse.session import build_session
from playerpulse.sources import landing
from playerpulse.sources.database import Database, jdbc_settings
from playerpulse.sources.default_lexicon import default_lexicon
from playerpulse.sources.http_feed import Endpoint, HttpFeed
from playerpulse.sources.recorded_feed import RecordedFeed
from playerpulse.sources.store import ReviewStore
from playerpulse.sources.tables import restore_write_order
from playerpulse.streaming.edits import EditLog
from playerpulse.streaming.loads import load_delivery_stream, load_page_stream
from playerpulse.streaming.monitors import BombAlerts, DailyVotes, GameSummary

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50
MONITORS = {"votes": DailyVotes, "alerts": BombAlerts, "edits": EditLog}

OPTIONS = {
    "--store": {"required": True, "help": "root folder of the store"},
    "--catalogue": {
        "required": True,
        "help": "the tracked games, as Parquet or as .csv with a header",
    },
    "--lexicon": {
        "help": "the word list, as .parquet or tab-separated text; by default a general English one"
    },
    "--idioms": {
        "action": "store_true",
        "help": "also score idioms, emoji and special words",
    },
    "--files": {"required": True, "help": "folder or glob of the input files"},
    "--out": {"required": True, "help": "folder for the output"},
    "--games": {"help": "existing Parquet games to start from"},
    "--reviews": {"help": "existing Parquet reviews to start from"},
    "--feed": {
        "required": True,
        "help": "URL of the feed, containing {appid}, or the path of a Parquet recording",
    },
    "--quota": {
        "type": int,
        "default": PagingConfig.quota,
        "help": "reviews per game and run",
    },
    "--page-size": {
        "type": int,
        "default": PagingConfig.max_page_size,
        "help": "most reviews on a page",
    },
    "--attempts": {
        "type": int,
        "default": Endpoint.max_attempts,
        "help": "attempts per request",
    },
    "--connections": {
        "type": int,
        "default": HttpFeed.connections,
        "help": "connections open at once",
    },
    "--language": {
        "default": schemas.SCORED_LANGUAGE,
        "help": "language of the reviews to take",
    },
    "--target-mb": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES >> 20,
        "help": "file size to aim for",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--url": {
        "required": True,
        "help": "JDBC URL; the settings spark.playerpulse.jdbc.* give user and password",
    },
    "--data": {"required": True, "help": "a store, or a folder of input tables"},
    "--save": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "table": {"choices": list(MONITORS)},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def init(spark: SparkSession, args: Arguments) -> None:
    """Create a store, optionally seeded from existing tables."""
    ReviewStore(spark, args.store).create(args.games, args.reviews)


def daily(spark: SparkSession, args: Arguments) -> None:
    """Fetch, score and store each tracked game's latest reviews, and print the run's totals."""
    if "{appid}" in args.feed:
        feed = HttpFeed(
            Endpoint(args.feed, args.language, args.attempts), args.connections
        )
    else:
        feed = RecordedFeed(
            spark.read.schema(schemas.FEED_RESPONSES).parquet(args.feed), args.attempts
        )
    store = ReviewStore(spark, args.store)
    paging = PagingConfig(args.quota, args.page_size)
    print(
        json.dumps(
            page_load.run_daily_load(
                store,
                feed,
                _read_catalogue(spark, args),
                _build_scorer(spark, args),
                paging,
            )
        )
    )


def load_pages(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load newly landed runs of JSON-lines pages."""
    store = ReviewStore(spark, args.store)
    paging = PagingConfig(args.quota, args.page_size)
    pages = landing.read_pages(spark, args.files, streaming=True)
    load_page_stream(
        store,
        pages,
        _read_catalogue(spark, args),
        _build_scorer(spark, args),
        paging,
        args.every,
    )


def load_messages(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load newly landed review messages."""
    deliveries = landing.read_deliveries(spark, args.files, streaming=True)
    load_delivery_stream(
        ReviewStore(spark, args.store),
        deliveries,
        _build_scorer(spark, args),
        args.language,
        args.every,
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill reviews from JSON-lines dumps, loading each game's batch atomically."""
    store = ReviewStore(spark, args.store)
    outcomes = delivery_load.bulk_load(
        store,
        args.files,
        _read_catalogue(spark, args),
        _build_scorer(spark, args),
        args.language,
    )
    _show(outcomes.groupBy("status").count())


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the latest version of each review from JSON-lines dumps, including edits. New texts need a rescore."""
    store = ReviewStore(spark, args.store)
    _show(
        delivery_load.merge_latest(store, delivery_load.read_dumps(store, args.files))
        .groupBy("outcome")
        .count()
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the store's small files into fewer, sorted files."""
    compaction.compact(ReviewStore(spark, args.store), args.target_mb * 2**20)


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Update the daily votes, review-bombing alerts or edit log from the review message stream."""
    table = MONITORS[args.table](spark, args.out)
    table.update(landing.read_deliveries(spark, args.files, streaming=True), args.every)
    _show(table.read())


def monitor_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Update the sentiment summary of the store's games from the review message stream."""
    summary = GameSummary(spark, args.out)
    games = ReviewStore(spark, args.store).games()
    summary.update(
        landing.read_deliveries(spark, args.files, streaming=True),
        games,
        _build_scorer(spark, args),
        args.every,
    )
    _show(summary.read())


def import_lexicon(spark: SparkSession, args: Arguments) -> None:
    """Build a lexicon from a published list of word ratings, adding common modifiers and negators."""
    landing.write_lexicon(
        with_function_words(landing.read_word_ratings(spark, args.files)), args.out
    )


def rescore_store(spark: SparkSession, args: Arguments) -> None:
    """Rescore all stored reviews and show the label changes."""
    _show(rescore(ReviewStore(spark, args.store), _build_scorer(spark, args)))


def verify(spark: SparkSession, args: Arguments) -> None:
    """Report the store's games, their sentiment, five random reviews and vote agreement."""
    store = ReviewStore(spark, args.store)
    for name, section_df in verification.write_sections(
        store.reviews(), store.games(), args.out
    ).items():
        print(name)
        _show(restore_write_order(section_df))


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard tables."""
    store = ReviewStore(spark, args.store)
    refresh_dashboard(store.reviews(), store.games(), args.out)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export games and reviews to a relational database, skipping rows that already exist."""
    store = ReviewStore(spark, args.store)
    database = Database(spark, args.url, jdbc_settings(spark), args.connections)
    database_load.export_store(database, store.games(), store.reviews())


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a store or a directory of tables."""
    result = named_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


COMMANDS = {
    "init": (init, "--store --games --reviews"),
    "daily": (
        daily,
        "--store --catalogue --lexicon --idioms --feed --quota --page-size --attempts --language --connections",
    ),
    "load-pages": (
        load_pages,
        "--store --catalogue --lexicon --idioms --files --quota --page-size --every",
    ),
    "load-messages": (
        load_messages,
        "--store --lexicon --idioms --files --language --every",
    ),
    "backfill": (backfill, "--store --catalogue --lexicon --idioms --files --language"),
    "merge": (merge, "--store --files"),
    "compact": (compact, "--store --target-mb"),
    "monitor": (monitor, "table --files --out --every"),
    "monitor-sentiment": (
        monitor_sentiment,
        "--store --lexicon --idioms --files --out --every",
    ),
    "import-lexicon": (import_lexicon, "--files --out"),
    "rescore": (rescore_store, "--store --lexicon --idioms"),
    "verify": (verify, "--store --out"),
    "dashboard": (dashboard, "--store --out"),
    "export": (export, "--store --url --connections"),
    "query": (query, "name --data --save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="playerpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playerpulse").setLevel(logging.INFO)
    args.run(build_session(), args)


def _read_catalogue(spark: SparkSession, args: Arguments) -> DataFrame:
    reader = spark.read.schema(schemas.CATALOGUE)
    if args.catalogue.endswith(".csv"):
        return reader.csv(
            args.catalogue,
            header=True,
            escape='"',
            enforceSchema=False,
            mode="FAILFAST",
        )
    return reader.parquet(args.catalogue)


def _build_scorer(spark: SparkSession, args: Arguments) -> Scorer:
    if args.lexicon is None:
        lexicon = default_lexicon(spark)
    elif args.lexicon.endswith(".parquet"):
        lexicon = spark.read.schema(schemas.LEXICON).parquet(args.lexicon)
    else:
        lexicon = landing.read_lexicon(spark, args.lexicon)
    return functools.partial(
        score_with_idioms_and_emoji if args.idioms else score_reviews, lexicon=lexicon
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)
