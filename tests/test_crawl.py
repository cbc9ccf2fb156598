"""Test page fetching without network access, using a mock transport and a fake URL."""

import urllib.error
from urllib.parse import parse_qs, urlsplit

import pytest

from playerpulse import schemas
from playerpulse.operators.chains import assign_page_numbers
from playerpulse.operators.pages import PagingConfig
from playerpulse.plans.crawl import fetch_latest_pages
from playerpulse.sources.http_feed import Endpoint, HttpFeed, http_get
from playerpulse.sources.recorded_feed import RecordedFeed
from playerpulse.sources.tables import Table
from tests.support import (
    Interrupted,
    body,
    entry,
    make_df,
    count_spark_jobs,
    inject_failure,
    collect_sorted_tuples,
)

URL = "https://feed.invalid/reviews/{appid}"


def make_mock_endpoint(*responses):
    """Return an endpoint that replays `responses` in order, plus lists recording its request URLs and delays."""
    remaining = list(responses)
    requested_urls = []
    delays = []

    def mock_get(url: str, _: float) -> str:
        requested_urls.append(url)
        if isinstance(response := remaining.pop(0), Exception):
            raise response
        return response

    return Endpoint(URL, get=mock_get, sleep=delays.append), requested_urls, delays


def test_request_retries_with_backoff():
    endpoint, requested_urls, delays = make_mock_endpoint(
        TimeoutError(), "<html>", "{}"
    )
    assert endpoint.request(7, "a+b=", 20) == (3, "{}", None)
    assert delays == [1, 2, 1]
    parsed_url = urlsplit(requested_urls[0])
    assert parsed_url.path == "/reviews/7"
    query = parse_qs(parsed_url.query)
    assert (query["cursor"], query["num_per_page"], query["language"]) == (
        ["a+b="],
        ["20"],
        ["english"],
    )


def test_request_returns_last_error_when_retries_are_exhausted():
    endpoint, _, delays = make_mock_endpoint(
        "", "", urllib.error.URLError("refused"), "{}"
    )
    attempts, response_body, error = endpoint.request(7, "*", 20)
    assert (attempts, response_body, delays) == (3, None, [1, 2])
    assert "refused" in error


def test_default_transport_decodes_response_body(tmp_path):
    (tmp_path / "page").write_text('{"review": "é"}', encoding="utf-8")
    assert http_get((tmp_path / "page").as_uri(), 1) == '{"review": "é"}'


def test_executors_follow_cursors_and_keep_pages_fetched_before_failure(
    spark, catalogue, tmp_path
):
    pages = {
        cursor: body([entry(1), entry(2)], next_cursor)
        for cursor, next_cursor in ("*a", "ab", "bc", "cd")
    }

    def mock_get(url: str, _: float) -> str:
        cursor = parse_qs(urlsplit(url).query)["cursor"][0]
        if "/2?" in url and cursor == "a":
            raise TimeoutError
        return pages[cursor]

    feed = HttpFeed(Endpoint(URL, get=mock_get, sleep=lambda _: None), connections=2)
    fetched_df = fetch_latest_pages(
        feed,
        catalogue,
        Table(spark, tmp_path),
        1,
        PagingConfig(quota=5, max_page_size=2),
    )
    assert collect_sorted_tuples(
        fetched_df, "appid", "page_no", "request_cursor", "attempts", "kind"
    ) == [
        (1, 1, "*", 1, "full"),
        (1, 2, "a", 1, "full"),
        (1, 3, "b", 1, "full"),
        (2, 1, "*", 1, "full"),
        (2, 2, "a", 3, "failed"),
    ]


def test_interrupted_fetch_resumes_and_stops_at_cursor_cycle(
    spark, catalogue, tmp_path
):
    responses = [
        (1, cursor, 1, 200, body([entry(1)], next_cursor))
        for cursor, next_cursor in ("*a", "ab", "ba")
    ]
    feed = RecordedFeed(make_df(spark, schemas.FEED_RESPONSES, responses))
    fetch_args = (
        feed,
        catalogue.filter("appid = 1"),
        Table(spark, tmp_path),
        1,
        PagingConfig(quota=50, max_page_size=1),
    )
    with inject_failure(Table, "append", call=2), pytest.raises(Interrupted):
        fetch_latest_pages(*fetch_args)
    assert collect_sorted_tuples(
        fetch_latest_pages(*fetch_args), "page_no", "request_cursor"
    ) == [(1, "*"), (2, "a"), (3, "b")]


def test_resumed_http_fetch_requests_only_missing_pages(spark, catalogue, tmp_path):
    pages = {
        cursor: body([entry(1)], next_cursor)
        for cursor, next_cursor in ("*a", "ab", "ba")
    }

    def fetch(allowed_cursors: str):
        def mock_get(url: str, _: float) -> str:
            cursor = parse_qs(urlsplit(url).query)["cursor"][0]
            assert cursor in allowed_cursors
            return pages[cursor]

        feed = HttpFeed(
            Endpoint(URL, get=mock_get, sleep=lambda _: None), connections=1
        )
        return fetch_latest_pages(
            feed,
            catalogue.filter("appid = 1"),
            Table(spark, tmp_path),
            1,
            PagingConfig(50, max_page_size=1),
        )

    with inject_failure(Table, "append", call=2, after=True), pytest.raises(
        Interrupted
    ):
        fetch("*a")
    assert collect_sorted_tuples(fetch("b"), "page_no", "request_cursor") == [
        (1, "*"),
        (2, "a"),
        (3, "b"),
    ]


def test_recorded_feed_job_count_is_logarithmic_in_malformed_pages(
    spark, catalogue, tmp_path
):
    def count_fetch_jobs(n_malformed: int) -> int:
        """Count the Spark jobs for a fetch that meets its quota two pages after the malformed ones.

        The recorded feed contains one extra page beyond the quota.
        """
        response_bodies = [
            body([entry("bad" if n < n_malformed else n)], str(n + 1))
            for n in range(n_malformed + 3)
        ]
        responses = [
            (1, str(n or "*"), 1, 200, response_body)
            for n, response_body in enumerate(response_bodies)
        ]
        feed = RecordedFeed(make_df(spark, schemas.FEED_RESPONSES, responses))
        landing_table = Table(spark, tmp_path / str(n_malformed))
        n_jobs = count_spark_jobs(
            spark,
            lambda: fetch_latest_pages(
                feed, catalogue, landing_table, 1, PagingConfig(2, 1)
            ),
        )
        assert collect_sorted_tuples(
            landing_table.read().filter("appid = 1"), "page_no", "body"
        ) == list(enumerate(response_bodies[:-1], 1))
        return n_jobs

    # Fetching 8x as many pages should take only three more doubling iterations.
    assert count_fetch_jobs(200) <= count_fetch_jobs(25) + 3 * 6


def test_page_numbering_stops_at_cycle_in_long_cursor_chain(spark):
    chain_length = 300
    links = [
        (1, str(n), str(n + 1 if n < chain_length else 100))
        for n in range(1, chain_length + 1)
    ] + [(1, "unreached", "5")]
    numbered_df = assign_page_numbers(
        make_df(spark, "appid BIGINT, request_cursor STRING", [(1, "1")]),
        make_df(
            spark, "appid BIGINT, request_cursor STRING, next_cursor STRING", links
        ),
    )
    assert collect_sorted_tuples(numbered_df, "page_no", "request_cursor") == [
        (n, str(n)) for n in range(1, chain_length + 1)
    ]
