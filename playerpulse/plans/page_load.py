"""Load paginated feed runs into the store and report the outcome for every game in every run."""

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import utc_now
from playerpulse.operators.fetches import compute_fetch_outcomes, parse_typed_pages
from playerpulse.operators.joins import lookup_join, prefilter_by_keys, stage_lookup
from playerpulse.operators.pages import (
    ENTRY_KEY,
    FETCH_KEY,
    PAGE_KEY,
    PagingConfig,
    deduplicate_pages,
    filter_within_quota,
)
from playerpulse.operators.scoring import Scorer
from playerpulse.operators.tallies import sum_or_zero
from playerpulse.plans.crawl import Feed, fetch_latest_pages
from playerpulse.sources.store import ReviewStore, select_new_review_keys
from playerpulse.workspace import run_concurrently, stage, stage_with_metrics

logger = logging.getLogger(__name__)

MALFORMED_ENTRIES = "quarantine/entries"
HELD_BACK_REVIEWS = "quarantine/held_back"
FAILURE_CAUSES = "reports/failure_causes"
LOAD_REPORT = "reports/load_report"
RUN_LOG = "reports/run_log"
RUN_SUMMARY = "reports/run_summary"

ARRIVAL_ORDER = ("run_id", "game_order", "page_no", "pos")


@dataclass(frozen=True)
class ExtractResult:
    """The data extracted from a set of runs.

    ``outcomes`` is the ``compute_fetch_outcomes`` result for every run and tracked game. ``candidates`` holds reviews from
    games that did not fail, ``held_back`` reviews from failed games, and ``malformed`` entries that could not be parsed.
    """

    run_ids: list[int]
    outcomes: DataFrame
    candidates: DataFrame
    held_back: DataFrame
    malformed: DataFrame


def run_daily_load(
    store: ReviewStore,
    feed: Feed,
    catalogue: DataFrame,
    score: Scorer,
    paging: PagingConfig = PagingConfig(),
) -> dict[str, int]:
    """Fetch each tracked game's latest reviews, insert the new ones, and return the run id and totals.

    A run is complete once its totals are written. Until then, a restart resumes it under the same id.
    """
    store.create().insert_games(catalogue)
    summary_table = store.table(RUN_SUMMARY)
    last_run_id = (
        summary_table.read().agg(F.max("run_id")).first()[0]
        if summary_table.exists()
        else None
    )
    run_id = (last_run_id or 0) + 1

    logger.info("Fetching run %d.", run_id)
    # Fetched pages are already unique and within the quota, so deduplication and quota filtering can be skipped.
    pages = fetch_latest_pages(
        feed, catalogue, store.table(f"landing/run-{run_id}"), run_id, paging
    )
    _, totals = _load(store, extract(pages, catalogue, paging, all_count=True), score)
    return {"run_id": run_id, **totals}


def load_runs(
    store: ReviewStore,
    pages: DataFrame,
    catalogue: DataFrame,
    score: Scorer,
    paging: PagingConfig = PagingConfig(),
) -> int:
    """Load complete runs together, with the same result as loading them in order, and return the inserted count.

    The store must already contain the catalogue's games. The report counts stored rows by run id, so it stays
    correct if an earlier attempt wrote some of them.
    """
    return _load(store, extract(pages, catalogue, paging), score)[0]


def preview_runs(
    pages: DataFrame,
    catalogue: DataFrame,
    existing_reviews: DataFrame,
    paging: PagingConfig = PagingConfig(),
) -> DataFrame:
    """Dry-run the load and return each run's totals, without scoring or writing to the store."""
    extracted = extract(pages, catalogue, paging, with_text=False)
    new_review_keys = select_new_review_keys(
        extracted.candidates, existing_reviews, [*ARRIVAL_ORDER, "appid"]
    )
    return compute_run_totals(extracted, load_report(extracted, new_review_keys))


def extract(
    pages: DataFrame,
    catalogue: DataFrame,
    paging: PagingConfig,
    all_count: bool = False,
    with_text: bool = True,
) -> ExtractResult:
    """Parse pages once, before any shuffle, into a columnar table and determine which tracked games load in each run.

    Duplicate pages and pages beyond the quota are dropped. Set ``all_count`` to skip this when there are known to be none.
    """
    typed_pages = parse_typed_pages(pages, paging.page_size, with_text).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    # There is one run per day, so the run ids are safe to collect to the driver.
    parsed_pages, (run_ids_str,) = stage_with_metrics(
        typed_pages, F.concat_ws(" ", F.collect_set(F.col("run_id").cast("string")))
    )
    run_ids = sorted(map(int, run_ids_str.split()))
    parsed_pages = (
        parsed_pages
        if all_count
        else deduplicate_pages(parsed_pages, "row_id").drop("row_id")
    )
    pages_within_quota = (
        parsed_pages.drop("entries")
        if all_count
        else filter_within_quota(stage(parsed_pages.drop("entries")), paging.quota)
    )
    outcomes = stage_lookup(
        compute_fetch_outcomes(pages_within_quota, catalogue, run_ids)
    )

    entries = (
        lookup_join(parsed_pages.select(*PAGE_KEY, "entries"), outcomes, FETCH_KEY)
        .filter(F.col("page_no") <= F.col("last_page"))
        .select(*PAGE_KEY, "game_order", "status", "fetched", F.inline("entries"))
    )
    reviews = entries.filter(~all_not_null("reason"))
    is_failed = F.col("status") == "failed"
    metadata_cols = ("status", "fetched", "reason", "raw_id")
    return ExtractResult(
        run_ids=run_ids,
        outcomes=outcomes.rows,
        candidates=reviews.filter(~is_failed).drop(*metadata_cols),
        held_back=reviews.filter(is_failed & (F.col("fetched") > 0)).drop(
            *metadata_cols, "game_order"
        ),
        malformed=entries.filter(all_not_null("reason")).select(
            *ENTRY_KEY, "raw_id", "reason"
        ),
    )


def load_report(extracted: ExtractResult, inserted_reviews: DataFrame) -> DataFrame:
    """Return the status, cause and entry counts by outcome for each run and tracked game."""
    inserted_counts = inserted_reviews.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("inserted")
    )
    n_scored = (F.col("fetched") - F.col("blank")).alias("scored")
    n_skipped = (
        F.when(F.col("status") == "failed", 0)
        .otherwise(F.col("fetched") - F.col("inserted"))
        .alias("skipped")
    )
    return (
        extracted.outcomes.join(inserted_counts, list(FETCH_KEY), "left")
        .fillna({"inserted": 0})
        .select(
            *FETCH_KEY,
            "status",
            "cause",
            "fetched",
            "malformed",
            n_scored,
            "blank",
            "inserted",
            n_skipped,
        )
    )


def compute_run_totals(extracted: ExtractResult, report: DataFrame) -> DataFrame:
    """Compute the review and game totals for each run. A game whose requests failed still counts as processed."""
    run_ids = F.explode(F.lit(extracted.run_ids).cast("array<long>")).alias("run_id")
    return (
        report.unionByName(
            report.sparkSession.range(1, numPartitions=1).select(run_ids),
            allowMissingColumns=True,
        )
        .groupBy("run_id")
        .agg(*[total.alias(name) for name, total in _totals().items()])
    )


def failure_impact_report(store: ReviewStore) -> DataFrame:
    """Return each recorded failure cause with the number of the game's held-back reviews still missing from the store."""
    held_back = store.table(HELD_BACK_REVIEWS).read().select(*FETCH_KEY, "review_id")
    existing_ids = prefilter_by_keys(
        store.reviews().select("review_id"), held_back, ["review_id"]
    )
    missing_reviews = held_back.distinct().join(existing_ids, "review_id", "left_anti")
    missing_counts = missing_reviews.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("never_stored")
    )
    return (
        store.table(FAILURE_CAUSES)
        .read()
        .join(missing_counts, list(FETCH_KEY), "left")
        .fillna({"never_stored": 0})
    )


def _totals() -> dict[str, Column]:
    return {
        "total_fetched": sum_or_zero("fetched"),
        "total_inserted": sum_or_zero("inserted"),
        "games_processed": F.count_if(F.col("status") != "failed"),
        "games_failed": F.count_if(F.col("status") == "failed"),
    }


def _load(
    store: ReviewStore, extracted: ExtractResult, score: Scorer
) -> tuple[int, dict[str, int]]:
    """Write the reviews and audit tables, with the run summary last. Return this call's inserted count and the run totals."""
    run_filter = F.col("run_id").isin(extracted.run_ids)

    def make_write_task(
        table_name: str, df: DataFrame, *key_cols: str
    ) -> functools.partial:
        return functools.partial(
            store.table(table_name).add_missing, df, key_cols, run_filter
        )

    failure_causes = extracted.outcomes.select(
        *FETCH_KEY, F.inline("offences"), F.col("fetched").alias("held_back")
    )
    n_inserted, *_ = run_concurrently(
        store.spark,
        lambda: store.insert_reviews(extracted.candidates, ARRIVAL_ORDER, score),
        make_write_task(MALFORMED_ENTRIES, extracted.malformed, *ENTRY_KEY),
        make_write_task(HELD_BACK_REVIEWS, extracted.held_back, *ENTRY_KEY),
        make_write_task(FAILURE_CAUSES, failure_causes, *FETCH_KEY, "cause"),
    )
    inserted_reviews = store.added_reviews().filter(run_filter)
    report, totals = stage_with_metrics(
        load_report(extracted, inserted_reviews), *_totals().values()
    )
    run_concurrently(
        store.spark,
        make_write_task(RUN_LOG, report.withColumn("logged_at", utc_now()), *FETCH_KEY),
        make_write_task(
            LOAD_REPORT,
            report.select(*FETCH_KEY, "status", "fetched", "inserted", "skipped"),
            *FETCH_KEY,
        ),
    )
    store.table(RUN_SUMMARY).add_missing(
        compute_run_totals(extracted, report), ["run_id"], run_filter
    )
    return n_inserted, dict(zip(_totals(), totals, strict=True))
