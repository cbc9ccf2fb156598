"""Expressions that validate a feed page entry and parse it into review columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerpulse.functions.times import from_epoch_seconds
from playerpulse.functions.variants import (
    as_number,
    as_string,
    has_value,
    has_wrong_type,
)

# The stored fields under their source names. They are read as variants and cast only after validation.
RAW_ENTRY_SCHEMA = """struct<
    recommendationid: variant, review: variant, language: variant, voted_up: variant, author: variant,
    votes_up: variant, timestamp_created: variant
>"""

# Epoch seconds at the start of year 1 and of year 10000.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def quote_oversized_ids(body: Column) -> Column:
    """Quote ids longer than 38 digits so that parsing does not round them. They are invalid either way."""
    return F.regexp_replace(
        body, r'("recommendationid"\s*:\s*)(-?[1-9]\d{38,}+)(?![.eE])', '$1"$2"'
    )


def reject_reason(entry: Column) -> Column:
    """Return the first validation rule that an entry fails, or null if it is valid."""
    raw_timestamp = entry["timestamp_created"]
    seconds = epoch_seconds(entry)
    is_valid_timestamp = F.coalesce(
        (seconds >= MIN_EPOCH_SECONDS) & (seconds < MAX_EPOCH_SECONDS_EXCLUSIVE),
        as_string(raw_timestamp) == "",
    )
    has_type_mismatch = (
        has_wrong_type(entry["review"], "STRING")
        | has_wrong_type(entry["language"], "STRING")
        | has_wrong_type(entry["voted_up"], "BOOLEAN")
        | has_wrong_type(entry["votes_up"], "BIGINT")
        | has_wrong_type(_parse_author(entry)["playtime_at_review"], "BIGINT")
    )
    return (
        F.when(
            has_value(raw_timestamp) & ~is_valid_timestamp.eqNullSafe(True),
            "bad_timestamp",
        )
        .when(_parse_review_id(entry).isNull(), "bad_id")
        .when(entry["author"].isNotNull() & _parse_author(entry).isNull(), "bad_author")
        .when(has_type_mismatch, "bad_field")
    )


def raw_id(entry: Column) -> Column:
    """Return the id as received from the feed, so that a rejected entry can be traced."""
    value = entry["recommendationid"]
    sql_type = F.schema_of_variant(value)
    overflows_bigint = sql_type.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
    return F.when(
        sql_type.isin("STRING", "BIGINT") | overflows_bigint, value.try_cast("string")
    ).otherwise("unknown")


def parse_review_fields(entry: Column) -> list[Column]:
    """Return the typed columns of a valid entry. Defaults apply to missing fields, never to explicit nulls."""

    def cast_or_default(name: str, data_type: str, default: object) -> Column:
        return F.when(entry[name].isNull(), default).otherwise(
            entry[name].try_cast(data_type)
        )

    seconds = epoch_seconds(entry)
    return [
        _parse_review_id(entry).alias("review_id"),
        cast_or_default("review", "string", "").alias("review_text"),
        cast_or_default("language", "string", "").alias("language"),
        entry["voted_up"].try_cast("boolean").alias("voted_up"),
        _parse_author(entry)["playtime_at_review"]
        .try_cast("bigint")
        .alias("playtime_at_review_minutes"),
        cast_or_default("votes_up", "bigint", 0).alias("votes_up"),
        F.when(seconds != 0, from_epoch_seconds(seconds)).alias("timestamp_created"),
    ]


def epoch_seconds(entry: Column) -> Column:
    """Return the creation time in epoch seconds, or null if it is not numeric."""
    return as_number(entry["timestamp_created"], "decimal(18,6)")


def _parse_review_id(entry: Column) -> Column:
    value = entry["recommendationid"]
    digits = F.regexp_extract(as_string(value), r"\A *([+-]?[0-9]+) *\z", 1)
    numeric_id = as_number(value, "bigint")
    # The cast clamps the double 2^63 to the maximum bigint, which no double represents exactly.
    is_clamped = (numeric_id == 2**63 - 1) & (F.schema_of_variant(value) == "DOUBLE")
    return F.coalesce(digits.try_cast("bigint"), F.when(~is_clamped, numeric_id))


def _parse_author(entry: Column) -> Column:
    return entry["author"].try_cast("struct<playtime_at_review: variant>")
