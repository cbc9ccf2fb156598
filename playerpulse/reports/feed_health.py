"""Feed monitoring: schema drift, coverage gaps caused by the fetch quota, and failed requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.entries import MAX_EPOCH_SECONDS_EXCLUSIVE, epoch_seconds
from playerpulse.functions.times import from_epoch_seconds
from playerpulse.functions.variants import is_valid_document, json_type, parse_document
from playerpulse.operators.chains import REQUEST_KEY
from playerpulse.operators.joins import lookup_join
from playerpulse.operators.pages import (
    PagingConfig,
    deduplicate_pages,
    explode_entries,
    with_entries,
)
from playerpulse.workspace import checkpoint

_JSON_OBJECT_TYPE = "map<string,variant>"


def payload_field_profile(pages: DataFrame) -> DataFrame:
    """Count entries per run, field and JSON type, and report the first run in which each field/type pair appeared."""
    author = F.try_element_at("entry", F.lit("author")).try_cast(_JSON_OBJECT_TYPE)
    author_fields = F.map_entries(
        F.transform_keys(author, lambda name, _: F.concat(F.lit("author."), name))
    )
    # Append a null sentinel to each entry so its group gives the entry count without a second scan of the bodies.
    fields = F.concat(
        F.map_entries("entry"),
        F.coalesce(author_fields, F.array()),
        F.array(F.lit(None)),
    )
    # Deduplicate because a top-level key can collide with a flattened author key.
    field_types = F.array_distinct(
        F.transform(
            fields, lambda field: F.struct(field["key"], json_type(field["value"]))
        )
    )
    counts = checkpoint(
        explode_entries(pages, _JSON_OBJECT_TYPE)
        .select("run_id", F.inline(field_types).alias("field", "json_type"))
        .groupBy("run_id", "field", "json_type")
        .agg(F.count("*").alias("n_entries"))
    )
    run_sizes = counts.filter(~all_not_null("field")).select(
        "run_id", F.col("n_entries").alias("run_entries")
    )
    return (
        lookup_join(counts.filter(all_not_null("field")), run_sizes, ["run_id"])
        .withColumn("entry_share", F.col("n_entries") / F.col("run_entries"))
        .withColumn(
            "first_run_id",
            F.min("run_id").over(Window.partitionBy("field", "json_type")),
        )
        .drop("run_entries")
    )


def feed_coverage_gaps(
    pages: DataFrame, reviews: DataFrame, paging: PagingConfig = PagingConfig()
) -> DataFrame:
    """Flag each run and game whose first page is full and entirely newer than the game's high-water mark."""
    first_pages = with_entries(
        deduplicate_pages(pages.filter(F.col("page_no") == 1)),
        "struct<timestamp_created:variant>",
    )
    valid_seconds = F.filter(
        F.transform("entries", epoch_seconds),
        lambda value: value.between(1, MAX_EPOCH_SECONDS_EXCLUSIVE - 1),
    )
    time_ranges = checkpoint(
        first_pages.withColumn("seconds", valid_seconds).select(
            "run_id",
            "appid",
            F.array_size("entries").alias("n_entries"),
            from_epoch_seconds(F.array_min("seconds")).alias("oldest"),
            from_epoch_seconds(F.array_max("seconds")).alias("newest"),
        )
    )
    stored_watermarks = reviews.groupBy("appid").agg(
        F.max("timestamp_created").alias("stored_until")
    )
    prior_runs_window = (
        Window.partitionBy("appid")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_gap = (F.col("n_entries") >= paging.page_size) & (
        F.col("oldest") > F.col("seen_until")
    )
    return (
        time_ranges.filter(all_not_null("newest"))
        .join(stored_watermarks, "appid", "left")
        .withColumn(
            "seen_until",
            F.greatest("stored_until", F.max("newest").over(prior_runs_window)),
        )
        .select(
            *time_ranges.columns,
            "seen_until",
            has_gap.eqNullSafe(True).alias("has_gap")
        )
    )


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Count outcomes per attempt number, through each request's first success, to help tune the retry limit."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "timeouts")
        .when(status >= 400, "error_statuses")
        .when(is_valid_document(parse_document(F.col("body"))), "successes")
        .otherwise("invalid_bodies")
    )
    attempts = checkpoint(
        responses.select(*REQUEST_KEY, "attempt", outcome.alias("outcome"))
    )
    successes = attempts.filter(F.col("outcome") == "successes")
    first_success = successes.groupBy(*REQUEST_KEY).agg(
        F.min("attempt").alias("succeeded_at")
    )
    outcome_names = ("successes", "timeouts", "error_statuses", "invalid_bodies")
    return (
        attempts.join(first_success, list(REQUEST_KEY), "left")
        .filter(
            ~all_not_null("succeeded_at") | (F.col("attempt") <= F.col("succeeded_at"))
        )
        .groupBy("attempt")
        .agg(
            F.count("*").alias("requests"),
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in outcome_names
            ]
        )
        .withColumn("success_rate", F.col("successes") / F.col("requests"))
    )
