"""Replay the feed from recorded responses, with one row per request attempt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.functions.conditions import all_not_null
from playerpulse.operators.chains import REQUEST_KEY
from playerpulse.operators.joins import (
    MAX_PUSHED_KEYS,
    broadcast_if_small,
    prefilter_by_keys,
    union_by_name,
    filter_by_keys,
)
from playerpulse.operators.ordering import first_per_key
from playerpulse.operators.pages import classify_pages

_RESPONSE_COLUMNS = ("attempts", "body", "kind", "n_entries", "n_parsed", "next_cursor")


@dataclass(frozen=True)
class RecordedFeed:
    """A feed that replays each request's first attempt with a non-error status and a valid JSON body."""

    responses: DataFrame
    max_attempts: int = 3

    def answer(
        self, requests: DataFrame, page_size: int, cursor: str | None = None
    ) -> DataFrame:
        """Return each request with its classified page.

        A ``cursor`` shared by all requests, or a small set of request keys, is pushed down as a scan filter.
        """
        if cursor is not None:
            candidates = self._attempts().filter(F.col("request_cursor") == cursor)
        elif (
            len(
                keys := requests.select(*REQUEST_KEY)
                .coalesce(1)
                .take(MAX_PUSHED_KEYS + 1)
            )
            <= MAX_PUSHED_KEYS
        ):
            appid_filter, cursor_filter = (
                F.col(name).isin([key[name] for key in keys]) for name in REQUEST_KEY
            )
            candidates = self._attempts().filter(appid_filter & cursor_filter)
        else:
            candidates = prefilter_by_keys(self._attempts(), requests, REQUEST_KEY)

        # Match requests to attempts in a single aggregation, so response bodies are shuffled only once.
        keyed_requests = requests.select(*REQUEST_KEY, F.struct("*").alias("request"))
        attempts = _classify_attempts(candidates, page_size).select(
            *REQUEST_KEY, F.struct(*_RESPONSE_COLUMNS).alias("answer")
        )
        first_success = F.min(
            F.when(F.col("answer.kind") != "failed", F.col("answer"))
        ).alias("answer")
        merged = (
            union_by_name([keyed_requests, attempts])
            .groupBy(*REQUEST_KEY)
            .agg(F.max("request").alias("request"), first_success)
        )
        return self._with_failures(
            merged.filter(all_not_null("request")).select("request.*", "answer.*")
        )

    def of_games(self, games: DataFrame) -> "RecordedFeed":
        """Return a feed filtered to the given games, which must be distinct."""
        return RecordedFeed(
            filter_by_keys(self.responses, games, "appid"), self.max_attempts
        )

    def index(self, page_size: int) -> DataFrame:
        """Return page metadata for each recorded request's first successful attempt, without the body."""
        attempts = (
            _classify_attempts(self._attempts(), page_size)
            .drop("body")
            .withColumn("unusable", F.col("kind") == "failed")
        )
        return (
            first_per_key(attempts, REQUEST_KEY, ["unusable", "attempts"])
            .filter(~F.col("unusable"))
            .drop("unusable")
        )

    def complete(self, requests: DataFrame, successes: DataFrame) -> DataFrame:
        """Left join requests to successful responses, marking unmatched requests as failed after ``max_attempts``."""
        return self._with_failures(requests.join(successes, list(REQUEST_KEY), "left"))

    def with_bodies(self, pages: DataFrame) -> DataFrame:
        """Add ``body`` to pages that were resolved from the index."""
        succeeded = F.col("error").isNull()
        bodies = self._attempts().join(
            broadcast_if_small(pages.filter(succeeded)), [*REQUEST_KEY, "attempts"]
        )
        return bodies.unionByName(pages.filter(~succeeded), allowMissingColumns=True)

    def _attempts(self) -> DataFrame:
        eligible = self.responses.filter(
            (F.col("attempt") <= self.max_attempts) & (F.col("http_status") < 400)
        )
        return eligible.select(*REQUEST_KEY, F.col("attempt").alias("attempts"), "body")

    def _with_failures(self, pages: DataFrame) -> DataFrame:
        error = F.when(
            F.col("kind").isNull(), f"no usable answer in {self.max_attempts} attempts"
        )
        failure_defaults = {
            "kind": "failed",
            "attempts": self.max_attempts,
            "n_entries": 0,
            "n_parsed": 0,
        }
        return pages.withColumn("error", error).fillna(failure_defaults)


def _classify_attempts(attempts: DataFrame, page_size: int) -> DataFrame:
    return classify_pages(attempts.withColumn("error", F.lit(None)), page_size).select(
        *REQUEST_KEY, *_RESPONSE_COLUMNS
    )
