"""Materialise intermediate results on shared storage so that they survive executor loss."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playerpulse.session import temporary_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PARTITIONS_PER_NARROW_FILE = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return _get_process_temp_dir().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for reuse and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet, optionally partitioned by ``partition_by``, and reading it back.

    Unlike a checkpoint, this allows column pruning and gives the optimiser accurate sizes, which iterative joins need.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "stage")
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_stage(*dfs: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but append ``dfs`` sequentially to a temporary directory that is deleted on exit."""
    spark = dfs[0].sparkSession
    folder = new_folder(spark, "stage")
    try:
        for df in dfs:
            df.write.mode("append").parquet(folder)
        yield spark.read.schema(dfs[0].schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage_narrow(df: DataFrame) -> DataFrame:
    """Like ``stage``, for id and numeric columns. Coalesces first because shuffle partitions are sized for text."""
    spark = df.sparkSession
    target_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_NARROW_FILE
    )
    return stage(
        df.coalesce(max(2 * spark.sparkContext.defaultParallelism, target_partitions))
    )


def stage_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Like ``stage``, but also return aggregate ``metrics``, which are observed during the write with no extra job."""
    observation = Observation()
    names = [f"value_{i}" for i in range(len(metrics))]
    staged = stage(
        df.observe(
            observation, *[metric.alias(name) for metric, name in zip(metrics, names)]
        )
    )
    return staged, [observation.get[name] for name in names]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action, for jobs that materialise every step."""
    return temporary_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results. Small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="playerpulse-", ignore_cleanup_errors=True
    )
