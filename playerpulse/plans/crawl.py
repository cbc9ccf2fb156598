"""Fetch each tracked game's cursor-paginated feed into a landing table."""

import itertools
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse import schemas
from playerpulse.functions.times import utc_now
from playerpulse.operators.chains import REQUEST_KEY, assign_page_numbers
from playerpulse.operators.ordering import last_per_key
from playerpulse.operators.pages import PagingConfig, filter_within_quota
from playerpulse.sources.recorded_feed import RecordedFeed
from playerpulse.sources.tables import Table
from playerpulse.workspace import stage, stage_with_metrics

FIRST_CURSOR = "*"

# Up to this depth, fetching page by page is cheaper than indexing the games' entire recorded feed.
PLAIN_STEPS = 4

LANDED_PAGES = f"""
    {schemas.PAGES}, attempts INT, kind STRING, n_entries INT, n_parsed INT, next_cursor STRING,
    parsed_before BIGINT
"""
_FETCHED = [
    name
    for name in schemas.column_types(LANDED_PAGES)
    if name not in ("run_id", "fetched_at")
]


class Feed(Protocol):
    """Interface for sources that serve page requests."""

    def answer(
        self, requests: DataFrame, page_size: int, cursor: str | None = None
    ) -> DataFrame:
        """Add ``attempts``, ``body``, ``error`` and the ``classify_pages`` columns to each distinct request.

        ``cursor`` is passed when all requests are known to share it.
        """


def fetch_latest_pages(
    feed: Feed,
    catalogue: DataFrame,
    landing: Table,
    run_id: int,
    paging: PagingConfig = PagingConfig(),
) -> DataFrame:
    """Land each tracked game's latest pages until its quota is met or its feed ends, and return them.

    Each cursor comes from the previous page, so all games advance one page per iteration, and each iteration reads
    only the previous one's output. A recorded feed exposes all cursors up front, so games still pending after
    ``PLAIN_STEPS`` finish in a logarithmic number of passes. No cursor is requested twice, earlier pages are kept
    when a request fails, and an interrupted fetch resumes from the landed pages.
    """
    is_resumed = landing.exists()
    is_recorded = isinstance(feed, RecordedFeed)
    landing.create(LANDED_PAGES)
    requests = _build_initial_requests(catalogue).filter(
        F.col("parsed_before") < paging.quota
    )
    cursor = FIRST_CURSOR
    if is_resumed and not is_recorded:
        requests = _get_pending_requests(requests, landing.read(), paging.quota)
        cursor = None

    for step in itertools.count():
        if is_recorded and (is_resumed or step == PLAIN_STEPS):
            games = requests.select("appid").distinct()
            _land_cursor_chains(
                feed.of_games(games),
                games,
                landing,
                run_id,
                paging.page_size,
                paging.quota,
            )
            break
        responses = feed.answer(requests, paging.page_size, cursor).select(
            *_FETCHED, "asked"
        )
        pages, (n_pending,) = stage_with_metrics(
            responses, F.count_if(_should_fetch_next(paging.quota))
        )
        _land_pages(pages, landing, run_id)
        if not n_pending:
            break
        requests = _build_next_requests(pages, paging.quota)
        cursor = None
    return landing.read()


def fetch_history(
    feed: RecordedFeed,
    catalogue: DataFrame,
    landing: Table,
    run_id: int,
    page_size: int = PagingConfig.max_page_size,
) -> DataFrame:
    """Land and return every recorded page reachable through a tracked game's cursor chain, with no depth limit."""
    landing.create(LANDED_PAGES)
    _land_cursor_chains(feed, catalogue, landing, run_id, page_size)
    return landing.read()


def crawl_report(history: DataFrame) -> DataFrame:
    """Return per-game counts and the stop reason for a crawl without a quota. A full last page indicates a cursor loop."""
    last_kind = F.max_by("kind", "page_no")
    return history.groupBy("appid").agg(
        F.count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum("n_entries").alias("entries"),
        F.when(last_kind == "full", "loop").otherwise(last_kind).alias("stop_reason"),
    )


def _build_initial_requests(catalogue: DataFrame) -> DataFrame:
    """Build each game's first request. ``asked`` tracks requested cursors, including the current one, to detect loops."""
    initial_columns = {
        "request_cursor": F.lit(FIRST_CURSOR),
        "page_no": F.lit(1),
        "parsed_before": F.lit(0).cast("long"),
    }
    return catalogue.select("appid").withColumns(
        {**initial_columns, "asked": F.lit([FIRST_CURSOR])}
    )


def _should_fetch_next(quota: int) -> Column:
    is_new_cursor = ~F.array_contains("asked", F.col("next_cursor"))
    return (
        (F.col("kind") == "full")
        & (F.col("parsed_before") + F.col("n_parsed") < quota)
        & is_new_cursor
    )


def _build_next_requests(pages: DataFrame, quota: int) -> DataFrame:
    return pages.filter(_should_fetch_next(quota)).select(
        "appid",
        F.col("next_cursor").alias("request_cursor"),
        (F.col("page_no") + 1).alias("page_no"),
        (F.col("parsed_before") + F.col("n_parsed")).alias("parsed_before"),
        F.array_append("asked", F.col("next_cursor")).alias("asked"),
    )


def _get_pending_requests(
    initial_requests: DataFrame, landed_pages: DataFrame, quota: int
) -> DataFrame:
    """Return the requests needed to resume an interrupted fetch."""
    requested_cursors = landed_pages.groupBy("appid").agg(
        F.collect_list("request_cursor").alias("asked")
    )
    last_pages = last_per_key(landed_pages.drop("body"), ["appid"], ["page_no"]).join(
        requested_cursors, "appid"
    )
    return initial_requests.join(requested_cursors, "appid", "left_anti").unionByName(
        _build_next_requests(last_pages, quota)
    )


def _land_cursor_chains(
    feed: RecordedFeed,
    games: DataFrame,
    landing: Table,
    run_id: int,
    page_size: int,
    quota: int | None = None,
) -> None:
    """Traverse each game's cursor chain using only the index, then read and land the bodies of missing pages."""
    index = stage(feed.index(page_size))
    reachable_requests = assign_page_numbers(
        _build_initial_requests(games), index.filter(F.col("kind") == "full")
    )
    pages = stage(
        feed.complete(reachable_requests, index).withColumn("run_id", F.lit(run_id))
    )
    if quota is not None:
        pages = filter_within_quota(pages, quota)
    missing_pages = stage(pages.join(landing.read(), list(REQUEST_KEY), "left_anti"))
    _land_pages(
        feed.with_bodies(missing_pages).withColumn(
            "parsed_before", F.lit(None).cast("long")
        ),
        landing,
        run_id,
    )


def _land_pages(pages: DataFrame, landing: Table, run_id: int) -> None:
    with_metadata = pages.withColumns(
        {"run_id": F.lit(run_id).cast("long"), "fetched_at": utc_now()}
    )
    landing.append(with_metadata.select(*schemas.column_types(LANDED_PAGES)))
