"""Load flat deliveries into the store: per row, atomically per batch and game, or as upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse import schemas
from playerpulse.functions.conditions import all_not_null
from playerpulse.functions.times import utc_now
from playerpulse.operators.deliveries import filter_language, get_latest_changes
from playerpulse.operators.joins import (
    join_null_safe,
    lookup_join,
    union_by_name,
    filter_by_keys,
)
from playerpulse.operators.ordering import split_by_range
from playerpulse.operators.scoring import Scorer
from playerpulse.operators.validation import (
    GROUP_KEY,
    compute_group_outcomes,
    is_valid,
    filter_valid_rows,
    with_violations,
)
from playerpulse.sources.landing import read_deliveries
from playerpulse.sources.store import ReviewStore
from playerpulse.workspace import checkpoint, stage

REJECTED_ROWS = "quarantine/deliveries"
UNDECODABLE_MESSAGES = "quarantine/messages"
FAILED_GROUPS = "reports/failed_groups"
RECEIPTS = "reports/receipts"


def load_valid_rows(
    store: ReviewStore,
    deliveries: DataFrame,
    scorer: Scorer | None = None,
    language: str | None = None,
) -> int:
    """Quarantine invalid rows, insert the first valid row for each new id, and return the inserted count."""
    validated = with_violations(deliveries, store.games())
    _quarantine(store, validated.filter(~is_valid()))
    valid_rows = validated.filter(is_valid()).drop("violations")
    return store.insert_reviews(
        filter_language(valid_rows, language) if language else valid_rows,
        ["arrival_no"],
        scorer,
    )


def load_groups_atomically(
    store: ReviewStore, deliveries: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Load or reject each (batch, game) group as a whole, and return the outcome of every group.

    Failed groups are dropped before deduplication, so their rows cannot displace another group's row with the same id.
    """
    validated = with_violations(deliveries, store.games())
    outcomes = checkpoint(compute_group_outcomes(validated))
    failed_groups = outcomes.filter(F.col("status") == "failed")
    store.table(FAILED_GROUPS).add_missing(failed_groups, GROUP_KEY)

    with_status = lookup_join(
        validated,
        failed_groups.select(*GROUP_KEY, "status"),
        GROUP_KEY,
        "left",
        null_safe=True,
    )
    reasons = F.when(is_valid(), F.lit(["group_failed"])).otherwise(F.col("violations"))
    _quarantine(
        store,
        with_status.filter(all_not_null("status")).withColumn("violations", reasons),
    )
    store.insert_reviews(
        with_status.filter(~all_not_null("status")).select(*deliveries.columns),
        ["arrival_no"],
        scorer,
    )
    return outcomes


def group_report(store: ReviewStore, outcomes: DataFrame) -> DataFrame:
    """Return the ``load_groups_atomically`` outcomes with each group's inserted row count."""
    batch_reviews = filter_by_keys(
        store.added_reviews(), outcomes.select("batch_id").distinct(), "batch_id"
    )
    inserted_counts = batch_reviews.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("inserted")
    )
    return join_null_safe(
        outcomes.drop("reasons"), inserted_counts, GROUP_KEY, "left"
    ).fillna({"inserted": 0})


def bulk_load(
    store: ReviewStore,
    path: str,
    catalogue: DataFrame,
    scorer: Scorer,
    language: str = schemas.SCORED_LANGUAGE,
) -> DataFrame:
    """Backfill and score reviews in one language from JSON Lines dumps, and return the group outcomes."""
    store.create().insert_games(catalogue)
    deliveries = filter_language(read_dumps(store, path), language)
    return load_groups_atomically(store, deliveries, scorer)


def read_dumps(store: ReviewStore, path: str) -> DataFrame:
    """Read decodable deliveries from JSON Lines dumps, staged in columnar form so validation can skip the text."""
    return quarantine_undecodable(store, stage(read_deliveries(store.spark, path)))


def quarantine_undecodable(store: ReviewStore, decoded: DataFrame) -> DataFrame:
    """Quarantine messages that do not match the schema, and return the rest."""
    corrupt_messages = (
        decoded.filter(all_not_null("undecodable"))
        .select(F.col("undecodable").alias("message"))
        .distinct()
    )
    if not corrupt_messages.isEmpty():
        store.table(UNDECODABLE_MESSAGES).add_missing(corrupt_messages, ["message"])
    return decoded.filter(~all_not_null("undecodable")).drop("undecodable")


def load_batches(
    store: ReviewStore,
    deliveries: DataFrame,
    instalments: int = 1,
    must_stop: Callable[[], bool] = lambda: False,
) -> bool:
    """Load new reviews without scoring, record a receipt for every row, and return whether the load completed.

    New rows are committed in ``instalments`` chunks, and ``must_stop`` is checked after each, for example to stay
    within a maintenance window. After an early stop or a crash, the next call inserts only the missing rows.
    Rows that arrive later than the rest of their batch are stored and counted normally.
    """
    validated = with_violations(deliveries, store.games())
    new_reviews = store.unseen(
        validated.filter(is_valid()).drop("violations"), ["batch_id", "arrival_no"]
    )
    for chunk in split_by_range(new_reviews, "arrival_no", instalments):
        store.append_reviews(chunk)
        if must_stop():
            return False
    store.check_unique_ids()
    receipts = validated.select("arrival_no", "batch_id", is_valid().alias("valid"))
    store.table(RECEIPTS).add_missing(receipts, ["arrival_no"])
    return True


def batch_report(store: ReviewStore) -> DataFrame:
    """Return row counts by outcome and the cumulative store size for each batch with receipts."""
    inserted_counts = (
        store.added_reviews().groupBy("batch_id").agg(F.count("*").alias("inserted"))
    )
    n_unbatched = (
        store.reviews().filter(~all_not_null("batch_id")).agg(F.count("*")).scalar()
    )
    return (
        store.table(RECEIPTS)
        .read()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("received"), F.count_if(~F.col("valid")).alias("invalid")
        )
        .join(inserted_counts, "batch_id", "left")
        .fillna({"inserted": 0})
        .withColumn("skipped", F.col("received") - F.col("invalid") - F.col("inserted"))
        .withColumn(
            "store_rows",
            F.sum("inserted").over(Window.orderBy("batch_id")) + n_unbatched,
        )
    )


def merge_latest(store: ReviewStore, deliveries: DataFrame) -> DataFrame:
    """Upsert each review's latest valid delivery, and return the ids that were ``inserted`` or ``updated``.

    Files containing updated reviews are rewritten as a new table version, so an interrupted write leaves the
    previous version intact. If there are no updates, the new reviews are appended.
    """
    changes = checkpoint(
        get_latest_changes(
            filter_valid_rows(deliveries, store.games()), store.reviews()
        )
    )
    updates = changes.filter(all_not_null("revised")).select("revised.*")
    inserts = (
        changes.filter(~all_not_null("revised"))
        .drop("revised")
        .withColumn("ingested_at", utc_now())
    )
    if updates.isEmpty():
        store.append_reviews(inserts)
    else:
        store.replace_reviews(union_by_name([updates, inserts]))
    return changes.select(
        "review_id",
        F.when(all_not_null("revised"), "updated")
        .otherwise("inserted")
        .alias("outcome"),
    )


def _quarantine(store: ReviewStore, rejected: DataFrame) -> None:
    quarantine_rows = rejected.select(
        *schemas.column_types(schemas.DELIVERIES), F.col("violations").alias("reasons")
    )
    store.table(REJECTED_ROWS).add_missing(quarantine_rows, ["arrival_no"])
