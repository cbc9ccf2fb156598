"""Streaming loads that ingest new input incrementally.

They use no streaming state or watermark. Input is deduplicated against the stored ids, so a review is inserted
once no matter how late it arrives, and redelivered or replayed input has no effect.
"""

from pyspark.sql import DataFrame

from playerpulse.operators.pages import PagingConfig
from playerpulse.operators.scoring import Scorer
from playerpulse.plans.delivery_load import load_valid_rows, quarantine_undecodable
from playerpulse.plans.page_load import load_runs
from playerpulse.schemas import SCORED_LANGUAGE
from playerpulse.sources.store import ReviewStore
from playerpulse.streaming.runner import run_stream
from playerpulse.workspace import checkpoint


def load_page_stream(
    store: ReviewStore,
    pages: DataFrame,
    catalogue: DataFrame,
    scorer: Scorer,
    paging: PagingConfig = PagingConfig(),
    every: str | None = None,
) -> None:
    """Load the runs that have arrived since the last checkpoint. Runs must arrive complete and in order."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_runs(store, batch_df, catalogue, scorer, paging)

    store.create().insert_games(catalogue)
    run_stream(pages, f"{store.root}/progress/pages", load_batch, every)


def load_delivery_stream(
    store: ReviewStore,
    deliveries: DataFrame,
    scorer: Scorer,
    language: str = SCORED_LANGUAGE,
    every: str | None = None,
) -> None:
    """Quarantine invalid messages, then score and insert new reviews in the given language."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        decoded = quarantine_undecodable(store, checkpoint(batch_df))
        load_valid_rows(store, decoded, scorer, language)

    run_stream(
        deliveries, f"{store.create().root}/progress/deliveries", load_batch, every
    )
