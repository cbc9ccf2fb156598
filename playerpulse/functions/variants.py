"""Helpers for reading schemaless JSON as variants, which distinguish a missing field (SQL null) from a JSON null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of document 6f1c9b"
_NUMBER_MARKER = "number 6f1c9b "

# Matches a JSON number in value position with an exponent or over 38 digits. A variant would round it to a double.
_INEXACT_NUMBER_PATTERN = r"(?=-?[\d.]++[eE]|-?[\d.]{39})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_OTHER_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^-"\d]++|[-+.\deE]++'


def parse_document(text: Column) -> Column:
    """Parse JSON text for ``is_valid_document`` and ``get_document_field``.

    Spark stops at the end of the first value and would read "404 Not Found" as a number. The text is therefore
    parsed as the first element of an array, and is valid only if the second element is the appended sentinel.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def quote_inexact_numbers(text: Column) -> Column:
    """Replace JSON numbers that a variant cannot represent exactly with marker-prefixed strings."""
    next_number_pattern = rf"\G((?:(?!{_INEXACT_NUMBER_PATTERN})(?:{_OTHER_TOKEN_PATTERN}))*+)({_INEXACT_NUMBER_PATTERN})"
    quoted = F.regexp_replace(text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(
        text.rlike(r"\d(?:[eE][+-]?\d++\s*+[,\]}]|[\d.]{37})"), quoted
    ).otherwise(text)


def unquote_inexact_numbers(text: Column) -> Column:
    """Reverse ``quote_inexact_numbers`` in JSON text serialised from a variant."""
    return F.regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")


def is_valid_document(document: Column) -> Column:
    """Return whether the parsed text was exactly one JSON value. Never returns null."""
    return F.try_variant_get(document, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def get_document_field(document: Column, path: str, data_type: str) -> Column:
    """Return the value at a path such as ``.reviews``, or null if it is missing or cannot be cast to ``data_type``."""
    return F.try_variant_get(document, f"$[0]{path}", data_type)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or null for a missing value."""
    type_names = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_names |= dict.fromkeys(("BIG", "DEC", "DOU"), "number")
    type_by_prefix = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.try_element_at(
        type_by_prefix, F.substring(F.schema_of_variant(value), 1, 3)
    )


def has_value(value: Column) -> Column:
    """Return whether a field is present and not a JSON null. Never returns null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``. Return null for any other type or on overflow."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )


def has_wrong_type(value: Column, sql_type: str) -> Column:
    """Return whether a field's type differs from ``sql_type``. False for missing and null fields."""
    return F.coalesce(~F.schema_of_variant(value).isin(sql_type, "VOID"), F.lit(False))
