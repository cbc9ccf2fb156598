"""Sandbox stores and landing directories for jobs that write output or ingest files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators.ordering import split_by_range
from playerpulse.sources.dataset import read_table, table_path
from playerpulse.sources.landing import DropFolder
from playerpulse.sources.store import ReviewStore, to_stored_schema
from playerpulse.workspace import new_folder


def create_sandbox_store(spark: SparkSession, data_dir: str) -> ReviewStore:
    """Create a store seeded with the games and reviews in ``data_dir``."""
    store = ReviewStore(spark, new_folder(spark, "store"))
    return store.create(table_path(data_dir, "games"), table_path(data_dir, "reviews"))


def create_store_by_load_day(spark: SparkSession, data_dir: str) -> ReviewStore:
    """Create a store with the unmodified reviews split into files by ingestion date, simulating daily appends."""
    reviews = to_stored_schema(read_table(spark, data_dir, "reviews"))
    load_day = F.unix_date(F.col("ingested_at").cast("date"))
    load_days = reviews.agg(F.collect_set(load_day)).first()[0]
    # Each partition is written to its own files. Rows with a null ingestion date go to partition 0.
    partition_id = F.zeroifnull(
        F.array_position(F.lit(load_days).cast("array<int>"), load_day)
    ).cast("int")
    store = ReviewStore(spark, new_folder(spark, "store")).create(
        table_path(data_dir, "games")
    )
    store.replace_files([], reviews.repartitionById(len(load_days) + 1, partition_id))
    return store


def write_as_json_lines(df: DataFrame) -> str:
    """Write a DataFrame unmodified to a new landing directory as JSON Lines files, and return their path."""
    landing = DropFolder(df.sparkSession, new_folder(df.sparkSession, "landing"))
    landing.drop(df)
    return landing.files


def replay(df: DataFrame, order_col: str, num_batches: int = 2) -> Iterator[str]:
    """Write a DataFrame unmodified to a landing directory in ordered batches, yielding the files' path after each."""
    landing = DropFolder(df.sparkSession, new_folder(df.sparkSession, "landing"))
    for batch in split_by_range(df, order_col, num_batches):
        landing.drop(batch)
        yield landing.files
