"""Tests for page parsing and quota enforcement. The malformed payloads are synthetic."""

import functools
import json
from datetime import datetime
from decimal import Decimal

import pytest

from playerpulse import schemas
from playerpulse.operators.pages import (
    PagingConfig,
    summarize_pages_within_quota,
    find_malformed_entries,
    normalise_reviews,
    unnest_reviews,
)
from playerpulse.queries import feed as queries
from playerpulse.sources.dataset import read_table
from tests.support import (
    body,
    entry,
    make_df,
    page,
    collect_dicts,
    collect_sorted_tuples,
)

FULL_PAGE_BODY = body(map(entry, range(100)))


def make_pages_df(spark, *bodies):
    return make_df(
        spark,
        schemas.PAGES,
        [page(payload, page_no) for page_no, payload in enumerate(bodies, 1)],
    )


def test_defaults_fill_missing_fields_but_not_nulls(spark):
    entries = [
        {"recommendationid": " 012 "},
        entry(
            13.7,
            review=None,
            language=None,
            votes_up=None,
            timestamp_created=0,
            author={},
        ),
        entry(
            "14",
            review=" hi ",
            voted_up=False,
            votes_up=2**40,
            timestamp_created=1704067200,
            extra=[1],
        )
        | {"author": {"playtime_at_review": 0}},
    ]
    assert collect_sorted_tuples(
        normalise_reviews(make_pages_df(spark, body(entries))).drop(
            "run_id", "appid", "page_no", "pos"
        )
    ) == [
        (12, "", "", None, None, 0, None),
        (13, None, None, None, None, None, None),
        (14, " hi ", "english", False, 0, 2**40, datetime(2024, 1, 1)),
    ]


def test_malformed_entry_reports_first_error_without_failing_page(spark):
    cases = [
        (entry("x", timestamp_created="1704067200"), "x", "bad_timestamp"),
        (entry(1, timestamp_created=253_402_300_800), "1", "bad_timestamp"),
        ({"author": None}, "unknown", "bad_id"),
        (entry("1_0"), "1_0", "bad_id"),
        (entry("12\n"), "12\n", "bad_id"),
        (entry(10**25), str(10**25), "bad_id"),
        (entry(2.0, author=None, review=5), "unknown", "bad_author"),
        (entry(3, votes_up=1.0), "3", "bad_field"),
    ]
    pages = make_pages_df(
        spark,
        body(
            [case[0] for case in cases] + [entry(9, timestamp_created=-62_135_596_800)]
        ),
    )
    expected = [(pos, *case[1:]) for pos, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(find_malformed_entries(pages), "pos", "raw_id", "reason")
        == expected
    )
    assert collect_sorted_tuples(
        normalise_reviews(pages), "review_id", "timestamp_created"
    ) == [(9, datetime(1, 1, 1))]


def test_duplicate_json_key_uses_last_value(spark):
    pages = make_pages_df(
        spark, '{"reviews": [{"recommendationid": 1, "recommendationid": 2}]}'
    )
    assert collect_sorted_tuples(normalise_reviews(pages), "review_id") == [(2,)]


@pytest.mark.parametrize(
    ("quota", "bodies", "expected"),
    [
        (100, [FULL_PAGE_BODY, FULL_PAGE_BODY], [("full", 100)]),
        (
            150,
            [FULL_PAGE_BODY, FULL_PAGE_BODY, FULL_PAGE_BODY],
            [("full", 100), ("full", 100)],
        ),
        (
            100,
            [body(map(entry, ["x", *range(99)])), FULL_PAGE_BODY],
            [("full", 99), ("full", 100)],
        ),
        (
            300,
            [FULL_PAGE_BODY, body(map(entry, range(40))), FULL_PAGE_BODY],
            [("full", 100), ("short", 40)],
        ),
        (
            300,
            [body(map(entry, range(100)), cursor=""), FULL_PAGE_BODY],
            [("no_cursor", 100)],
        ),
        (
            300,
            [FULL_PAGE_BODY, FULL_PAGE_BODY + " trailing", FULL_PAGE_BODY],
            [("full", 100), ("failed", 0)],
        ),
        (
            5_000,
            [FULL_PAGE_BODY, body([entry(1), None]), FULL_PAGE_BODY],
            [("full", 100), ("fatal", 0)],
        ),
        (
            1,
            [body([{}])] * 3 + [FULL_PAGE_BODY, FULL_PAGE_BODY],
            [("full", 0)] * 3 + [("full", 100)],
        ),
        (0, [FULL_PAGE_BODY], []),
    ],
    ids=[
        "met",
        "passed",
        "malformed",
        "short",
        "no cursor",
        "failed",
        "fatal",
        "barren",
        "no quota",
    ],
)
def test_summarizes_pages_within_quota(spark, quota, bodies, expected):
    summaries = collect_sorted_tuples(
        summarize_pages_within_quota(
            make_pages_df(spark, *bodies), PagingConfig(quota)
        ),
        "page_no",
        "kind",
        "n_parsed",
    )
    assert [row[1:] for row in summaries] == expected


def test_unnested_entries_match_source_array_elements(spark, awkward_dir):
    json_type_names = {dict: "object", list: "array", str: "string", type(None): "null"}
    expected = {}
    for row in collect_dicts(
        read_table(spark, awkward_dir, "review_pages").filter("error IS NULL")
    ):
        try:
            elements = json.loads(row["body"])["reviews"]
        except (TypeError, ValueError, KeyError):
            continue
        for pos, element in enumerate(elements if isinstance(elements, list) else []):
            n_fields = len(element) if isinstance(element, dict) else None
            expected[row["run_id"], row["appid"], row["page_no"], pos] = (
                json_type_names[type(element)],
                n_fields,
                element,
            )

    rows = collect_sorted_tuples(queries.unnest_reviews(spark, awkward_dir))
    assert len(rows) == len(expected)
    assert {row[:4]: (*row[4:6], json.loads(row[6])) for row in rows} == expected


def test_ids_overflowing_int64_are_quarantined_with_raw_digits(spark):
    oversized_id = "1" + "0" * 39 + "7"
    ids = [
        "9.223372036854775808e18",
        oversized_id,
        f"-{oversized_id}",
        f"{oversized_id}.5",
        str(2**63),
        str(2**63 - 1),
        "9e18",
    ]
    pages = make_pages_df(
        spark,
        '{"reviews": [%s]}'
        % ", ".join('{"recommendationid" : %s}' % raw_id for raw_id in ids),
    )
    expected = ["unknown", oversized_id, f"-{oversized_id}", "unknown", str(2**63)]
    assert collect_sorted_tuples(
        find_malformed_entries(pages).filter("reason = 'bad_id'"), "pos", "raw_id"
    ) == list(enumerate(expected))
    assert collect_sorted_tuples(normalise_reviews(pages), "review_id") == [
        (9 * 10**18,),
        (2**63 - 1,),
    ]


def test_raw_entries_preserve_arbitrary_precision_numbers(spark):
    nested_json = '{"a": [-2.5E-400 , 0.%s], "b": "\\" 1e5,"}' % ("3" * 50)
    elements = ["1e400", "1" + "0" * 39 + "7", nested_json, '"1e400"', "1.5"]
    payload = '{"pad": [%s], "reviews": [%s]}' % (
        ", ".join(['"x", 1'] * 20_000),
        ", ".join(elements),
    )
    malformed_payloads = ['{"reviews": [01e5]}', '{"reviews": [{1e5: 1e5}]}']
    rows = collect_sorted_tuples(
        unnest_reviews(make_pages_df(spark, payload, *malformed_payloads)),
        "pos",
        "entry_type",
        "entry_json",
    )
    assert [entry_type for _, entry_type, _ in rows] == [
        "number",
        "number",
        "object",
        "string",
        "number",
    ]
    parse_exact = functools.partial(json.loads, parse_float=Decimal)
    assert [parse_exact(element) for _, _, element in rows] == list(
        map(parse_exact, elements)
    )
