"""Run streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playerpulse.session import temporary_defaults
from playerpulse.workspace import is_local

# State has an entry for every review ever seen. RocksDB keeps it on disk, and each commit uploads only a changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call ``write_batch`` with each micro-batch and its id, resuming from ``checkpoint_dir``.

    Without ``every``, this processes the available input and returns. With a trigger interval such as
    ``"5 minutes"``, it keeps running. Interrupted batches are replayed, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with temporary_defaults(stream.sparkSession, _state_settings(stream.sparkSession)):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state settings. State partitions are never coalesced, so local mode uses one per core instead of 200."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_SETTINGS | local_settings if is_local(spark) else STATE_SETTINGS
