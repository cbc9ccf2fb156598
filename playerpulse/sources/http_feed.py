"""HTTP client for the live feed. Requests run on the executors."""

import json
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from playerpulse.operators.pages import classify_pages
from playerpulse.schemas import SCORED_LANGUAGE

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fixed query parameters of the feed: JSON format, newest first, all purchase types.
FIXED_PARAMETERS = {"json": 1, "filter": "recent", "purchase_type": "all"}


def http_get(url: str, timeout: float) -> str:
    """Send a GET request and return the response body. Raise on an HTTP error status."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read().decode()


@dataclass(frozen=True)
class Endpoint:
    """A feed endpoint with its timeout and retry settings. ``url`` contains an ``{appid}`` placeholder."""

    url: str
    language: str = SCORED_LANGUAGE
    max_attempts: int = 3
    timeout_seconds: float = 15
    pause_seconds: float = 1
    get: Callable[[str, float], str] = http_get
    sleep: Callable[[float], None] = time.sleep

    def request(
        self, appid: int, cursor: str, page_size: int
    ) -> tuple[int, str | None, str | None]:
        """Fetch a page, retrying with exponential backoff, and return ``(attempts, body, error)``."""
        query = {
            **FIXED_PARAMETERS,
            "language": self.language,
            "num_per_page": page_size,
            "cursor": cursor,
        }
        request_url = f"{self.url.format(appid=appid)}?{urllib.parse.urlencode(query)}"
        error = "no attempt allowed"
        for failures in range(self.max_attempts):
            if failures:
                self.sleep(self.pause_seconds * 2 ** (failures - 1))
            try:
                body = self.get(request_url, self.timeout_seconds)
                json.loads(body)
            except (OSError, HTTPException, ValueError) as exc:
                error = f"{type(exc).__name__}: {exc}"
            else:
                self.sleep(self.pause_seconds)
                return failures + 1, body, None
        return self.max_attempts, None, error


@dataclass(frozen=True)
class HttpFeed:
    """A live feed that limits server load by sending requests from at most ``connections`` concurrent tasks."""

    endpoint: Endpoint
    connections: int = 4

    def answer(
        self, requests: DataFrame, page_size: int, cursor: str | None = None
    ) -> DataFrame:
        """Fetch and classify each request's page. Materialize the result once: re-evaluation resends the requests."""
        endpoint = self.endpoint

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                responses = [
                    endpoint.request(*request, page_size)
                    for request in zip(batch.appid, batch.request_cursor)
                ]
                yield batch.join(
                    pd.DataFrame(responses, batch.index, ["attempts", "body", "error"])
                )

        schema = f"{requests.schema.toDDL()}, attempts INT, body STRING, error STRING"
        return classify_pages(
            requests.distinct()
            .repartition(self.connections)
            .mapInPandas(fetch, schema),
            page_size,
        )
