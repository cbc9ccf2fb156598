"""Parse and classify landed feed pages, apply the fetch quota and flatten entries into reviews."""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.entries import (
    RAW_ENTRY_SCHEMA,
    quote_oversized_ids,
    raw_id,
    reject_reason,
    parse_review_fields,
)
from playerpulse.functions.variants import (
    as_string,
    get_document_field,
    has_value,
    is_valid_document,
    json_type,
    parse_document,
    quote_inexact_numbers,
    unquote_inexact_numbers,
)
from playerpulse.operators.joins import lookup_join, stage_lookup
from playerpulse.operators.ordering import top_k_per_group
from playerpulse.workspace import checkpoint, stage

FETCH_KEY = ("run_id", "appid")
PAGE_KEY = (*FETCH_KEY, "page_no")
ENTRY_KEY = (*PAGE_KEY, "pos")


@dataclass(frozen=True)
class PagingConfig:
    """Pagination limits. A game's pages are read until they contain ``quota`` well-formed entries or the feed ends."""

    quota: int = 100
    max_page_size: int = 100

    @property
    def page_size(self) -> int:
        """The number of entries requested per page. A page with fewer entries marks the end of the feed."""
        return min(self.quota, self.max_page_size)


def deduplicate_pages(pages: DataFrame, row_id_col: str | None = None) -> DataFrame:
    """Keep one row per page key. When there are few duplicates, only their bodies are shuffled.

    If the result has multiple consumers, pass a materialized unique column as ``row_id_col``. The row to keep
    is then selected once, and each consumer needs a single scan and no shuffle.
    """
    first_copy_aggs = [F.min(row_id_col).alias("_first_copy")] if row_id_col else []
    duplicate_keys = stage_lookup(find_duplicate_pages(pages, *first_copy_aggs))
    key_cols = list(PAGE_KEY)
    if not duplicate_keys.count:
        return pages
    if not duplicate_keys.is_small:
        deduplicated = pages.dropDuplicates(key_cols)
        return stage(deduplicated) if row_id_col else deduplicated
    if row_id_col:
        is_first_copy = F.col("_first_copy").isNull() | (
            F.col("_first_copy") == F.col(row_id_col)
        )
        return (
            pages.join(duplicate_keys.hinted(), key_cols, "left")
            .filter(is_first_copy)
            .drop("_first_copy")
        )
    duplicates = pages.join(duplicate_keys.hinted(), key_cols, "left_semi")
    return pages.join(duplicate_keys.hinted(), key_cols, "left_anti").unionByName(
        duplicates.dropDuplicates(key_cols)
    )


def find_duplicate_pages(pages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the page keys that occur more than once, with any ``aggregates`` computed per key."""
    page_counts = pages.groupBy(*PAGE_KEY).agg(F.count("*").alias("count"), *aggregates)
    return page_counts.filter(F.col("count") > 1).drop("count")


def with_entries(pages: DataFrame, element_type: str = RAW_ENTRY_SCHEMA) -> DataFrame:
    """Parse each body once, adding ``document`` and the ``entries`` array.

    The array is null unless the request succeeded and the body is an object with a list of reviews. Elements
    that cannot be cast to ``element_type`` are null.
    """
    body = (
        quote_oversized_ids(F.col("body"))
        if element_type == RAW_ENTRY_SCHEMA
        else F.col("body")
    )
    parsed = pages.withColumn(
        "document", parse_document(F.when(F.col("error").isNull(), body))
    )
    document = F.col("document")
    entries = get_document_field(document, ".reviews", f"array<{element_type}>")
    return parsed.withColumn("entries", F.when(is_valid_document(document), entries))


def classify_pages(pages: DataFrame, page_size: int) -> DataFrame:
    """Add ``entries``, ``next_cursor``, ``kind``, ``n_entries`` and ``n_parsed`` (the well-formed entry count).

    Pagination continues only after a ``full`` page. A ``failed`` page has no usable response; a ``fatal`` page is
    valid JSON with an unexpected structure. Neither has entries. The other kinds, ``empty``, ``short`` and
    ``no_cursor``, end the feed normally. For fatal pages, ``defect`` holds the ``cause``, the number of invalid
    elements (``n_offenders``) and the position of the first one (``pos``).
    """
    classified = with_entries(pages)
    for columns in _classification_steps(page_size):
        classified = classified.withColumns(columns)
    return classified.drop("document")


def filter_within_quota(classified_pages: DataFrame, quota: int) -> DataFrame:
    """Keep each fetch's pages up to and including the first that meets the quota or ends the feed.

    The last page must either end the feed or add parsed entries, and it is among the first ``quota`` such
    pages. At most that many are therefore sorted together, regardless of how many pages a game has.
    The input is read twice and should be checkpointed.
    """
    if quota <= 0:
        return classified_pages.limit(0)
    ends_feed = F.col("kind") != "full"
    cutoff_candidates = classified_pages.select(*PAGE_KEY, "kind", "n_parsed").filter(
        ends_feed | (F.col("n_parsed") > 0)
    )
    last_pages = (
        top_k_per_group(cutoff_candidates, FETCH_KEY, ["page_no"], quota, "place")
        .withColumn(
            "so_far",
            F.sum("n_parsed").over(Window.partitionBy(*FETCH_KEY).orderBy("page_no")),
        )
        .filter(ends_feed | (F.col("so_far") >= quota))
        .groupBy(*FETCH_KEY)
        .agg(F.min("page_no").alias("last_page"))
    )
    return (
        lookup_join(classified_pages, checkpoint(last_pages), FETCH_KEY, "left")
        .filter(F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page")))
        .drop("last_page")
    )


def summarize_pages_within_quota(
    pages: DataFrame, paging: PagingConfig = PagingConfig()
) -> DataFrame:
    """Return the kind and entry counts of each page within the quota. Pages are never truncated."""
    classified = classify_pages(deduplicate_pages(pages), paging.page_size)
    return filter_within_quota(
        checkpoint(classified.select(*PAGE_KEY, "kind", "n_entries", "n_parsed")),
        paging.quota,
    )


def explode_entries(
    pages: DataFrame, element_type: str = RAW_ENTRY_SCHEMA
) -> DataFrame:
    """Return one row per ``entry`` that can be cast to ``element_type``, with its page key and zero-based position."""
    parsed = with_entries(deduplicate_pages(pages), element_type)
    # posexplode_outer stops Spark from inferring a filter on the array, which would parse the bodies again.
    return parsed.select(
        *PAGE_KEY, F.posexplode_outer("entries").alias("pos", "entry")
    ).filter(all_not_null("entry"))


def unnest_reviews(pages: DataFrame) -> DataFrame:
    """Build the raw layer: every entry of every page as JSON text, regardless of its content."""
    entry = F.col("entry")
    entries = explode_entries(
        pages.withColumn("body", quote_inexact_numbers(F.col("body"))), "variant"
    )
    is_number = F.col("entry_json").rlike(r"\A[-\d]")
    return entries.withColumn(
        "entry_json", unquote_inexact_numbers(F.to_json(entry))
    ).select(
        *ENTRY_KEY,
        F.when(is_number, "number").otherwise(json_type(entry)).alias("entry_type"),
        F.array_size(F.map_keys(entry.try_cast("map<string,variant>"))).alias(
            "n_fields"
        ),
        "entry_json",
    )


def normalise_reviews(pages: DataFrame) -> DataFrame:
    """Flatten well-formed entries into typed rows without deduplicating review ids."""
    entry = F.col("entry")
    return (
        explode_entries(pages)
        .filter(reject_reason(entry).isNull())
        .select(*ENTRY_KEY, *parse_review_fields(entry))
    )


def find_malformed_entries(pages: DataFrame) -> DataFrame:
    """Return the entries that cannot be parsed as reviews, with their raw id and rejection reason."""
    entry = F.col("entry")
    validated = explode_entries(pages).select(
        *ENTRY_KEY, raw_id(entry).alias("raw_id"), reject_reason(entry).alias("reason")
    )
    return validated.filter(all_not_null("reason"))


@functools.cache
def _classification_steps(page_size: int) -> list[dict[str, Column]]:
    """Build the ``classify_pages`` expressions in dependency order. Cached because a crawl uses them many times."""
    document = F.col("document")
    entries = F.col("entries")
    root = get_document_field(document, "", "struct<cursor: variant>")
    has_invalid_structure = root.isNull() | F.coalesce(
        F.exists(entries, lambda entry: entry.isNull()),
        has_value(get_document_field(document, ".reviews", "variant")),
    )
    invalid_positions = F.array_compact(
        F.transform(entries, lambda entry, position: F.when(entry.isNull(), position))
    )
    cause = F.when(root.isNull(), "body_not_object").when(
        entries.isNull(), "reviews_not_array"
    )
    defect = F.struct(
        cause.otherwise("entry_not_object").alias("cause"),
        F.greatest(_array_size_or_zero(invalid_positions), F.lit(1)).alias(
            "n_offenders"
        ),
        F.get(invalid_positions, 0).alias("pos"),
    )
    kind = (
        F.when(~is_valid_document(document), "failed")
        .when(has_invalid_structure, "fatal")
        .when(_array_size_or_zero(entries) == 0, "empty")
        .when(_array_size_or_zero(entries) < page_size, "short")
        .when(F.col("next_cursor") != "", "full")
        .otherwise("no_cursor")
    )
    well_formed = F.filter(entries, lambda entry: reject_reason(entry).isNull())
    return [
        {"next_cursor": as_string(root["cursor"])},
        {"kind": kind},
        {
            "entries": F.when(F.col("kind") != "fatal", entries),
            "defect": F.when(F.col("kind") == "fatal", defect),
        },
        {
            "n_entries": _array_size_or_zero(entries),
            "n_parsed": _array_size_or_zero(well_formed),
        },
    ]


def _array_size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0))
