"""Determine the status and failure cause of each fetch: one game's pages in one run, loaded atomically."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.entries import raw_id, reject_reason, parse_review_fields
from playerpulse.functions.text import is_blank
from playerpulse.operators.joins import union_by_name
from playerpulse.operators.pages import FETCH_KEY, PAGE_KEY, classify_pages
from playerpulse.operators.tallies import sum_or_zero
from playerpulse.operators.validation import value_violations


def parse_typed_pages(
    pages: DataFrame, page_size: int, include_text: bool = True
) -> DataFrame:
    """Parse each page into typed ``entries`` and add the page metrics that determine the fetch outcome."""
    typed_pages = classify_pages(pages, page_size).select(
        *PAGE_KEY, "kind", "defect", _cast_entries().alias("entries")
    )
    with_metrics = typed_pages.withColumns(_page_metrics())
    if include_text:
        return with_metrics
    return with_metrics.withColumn(
        "entries", F.transform("entries", lambda entry: entry.dropFields("review_text"))
    )


def compute_fetch_outcomes(
    retained_pages: DataFrame, catalogue: DataFrame, run_ids: list[int]
) -> DataFrame:
    """Return ``status``, ``cause``, counts and ``offences`` for every run and tracked game, even those with no pages.

    A single fatal page or value that violates a storage constraint fails the fetch. A fatal page is reported as the
    only violation and sets all counts to 0. Each item in ``offences`` holds the cause, the number of violations and
    the location of the first one.
    """
    expected_fetches = catalogue.select(
        "appid",
        "game_order",
        F.explode(F.lit(run_ids).cast("array<long>")).alias("run_id"),
    )
    fetches = (
        union_by_name([retained_pages, expected_fetches])
        .groupBy(*FETCH_KEY)
        .agg(*_fetch_aggregates())
        .filter(all_not_null("game_order"))
    )
    violation_cause = F.get("offences", 0)["cause"]
    status = (
        F.when(violation_cause.isNotNull(), "failed")
        .when(F.col("request_failed"), "fetch_error")
        .when(F.col("fetched") == 0, "empty")
        .otherwise("ok")
    )
    cause = F.coalesce(
        F.when(F.col("fatal"), "fatal_page"),
        violation_cause,
        F.when(F.col("request_failed"), "request_failed"),
    )
    return fetches.withColumns({"status": status, "cause": cause}).drop(
        "fatal", "request_failed"
    )


@functools.cache
def _cast_entries() -> Column:
    def cast_entry(entry: Column, position: Column) -> Column:
        metadata = [
            position.alias("pos"),
            reject_reason(entry).alias("reason"),
            raw_id(entry).alias("raw_id"),
        ]
        return F.struct(*metadata, *parse_review_fields(entry))

    return F.coalesce(F.transform("entries", cast_entry), F.array())


@functools.cache
def _page_metrics() -> dict[str, Column]:
    well_formed = F.filter("entries", lambda entry: entry["reason"].isNull())

    def find_violations(rule: str) -> Column:
        invalid = F.filter(
            well_formed, lambda entry: value_violations(entry.getField)[rule]
        )
        return F.transform(
            invalid,
            lambda entry: F.struct(
                entry.pos.alias("pos"), entry.review_id.alias("review_id")
            ),
        )

    return {
        "n_parsed": F.array_size(well_formed),
        "n_malformed": F.array_size("entries") - F.array_size(well_formed),
        "n_blank": F.array_size(
            F.filter(well_formed, lambda entry: is_blank(entry["review_text"]))
        ),
        **{rule: find_violations(rule) for rule in value_violations(F.col)},
    }


@functools.cache
def _fetch_aggregates() -> list[Column]:
    def build_violation(cause: Column, count: Column, location: Column) -> Column:
        location_fields = [
            location[name].alias(name) for name in ("page_no", "pos", "review_id")
        ]
        return F.when(
            count > 0,
            F.struct(
                cause.alias("cause"), count.alias("n_offenders"), *location_fields
            ),
        )

    def get_first_location(violation: Column, review_id: Column) -> Column:
        location = F.struct(
            "page_no",
            violation["pos"].alias("pos"),
            review_id.cast("long").alias("review_id"),
        )
        return F.min(F.when(violation.isNotNull(), location))

    def aggregate_violations(rule: str) -> Column:
        first = F.get(rule, 0)
        return build_violation(
            F.lit(rule),
            F.sum(F.array_size(rule)),
            get_first_location(first, first["review_id"]),
        )

    has_fatal_page = F.bool_or(F.col("kind") == "fatal")
    page_violation = build_violation(
        F.max("defect.cause"),
        F.sum("defect.n_offenders"),
        get_first_location(F.col("defect"), F.lit(None)),
    )
    rule_violations = F.array_compact(
        F.array(*map(aggregate_violations, value_violations(F.col)))
    )
    counts = {"fetched": "n_parsed", "malformed": "n_malformed", "blank": "n_blank"}
    return [
        F.min("game_order").alias("game_order"),
        F.max("page_no").alias("last_page"),
        has_fatal_page.alias("fatal"),
        F.bool_or(F.col("kind") == "failed").alias("request_failed"),
        F.when(has_fatal_page, F.array(page_violation))
        .otherwise(rule_violations)
        .alias("offences"),
        *[
            F.when(has_fatal_page, 0).otherwise(sum_or_zero(source)).alias(name)
            for name, source in counts.items()
        ],
    ]
