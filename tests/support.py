"""Shared helpers for building small test inputs and comparing results."""

import contextlib
import io
import itertools
import json
import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playerpulse import schemas
from playerpulse.sources.dataset import TABLES, table_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

NOON = datetime(2025, 3, 1, 12)


class Interrupted(Exception):
    """Raised to simulate a crash."""


def inject_failure(target: object, attribute: str, call: int = 1, after: bool = False):
    """Return a patch that makes a function raise `Interrupted` on the given call (1-based).

    If `after` is true, the original function runs before the exception is raised.
    """
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interrupted

    return mock.patch.object(target, attribute, failing_wrapper)


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_spark_jobs(spark: SparkSession, action) -> int:
    def get_next_job_id() -> int:
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    first_job_id = get_next_job_id()
    action()
    return get_next_job_id() - first_job_id


def measure_shuffle_write(spark: SparkSession, action) -> tuple[int, int]:
    """Run an action and return its total shuffle write as (records, bytes)."""
    scala_context = spark.sparkContext._jsc.sc()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    job_ids = range(first_job_id, first_job_id + count_spark_jobs(spark, action))
    scala_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }
    stages = [
        scala_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


@contextlib.contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each DataFrame written to Parquet in this context, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    column_types = schemas.column_types(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            [(name, ARROW_TYPES[sql_type]) for name, sql_type in column_types.items()]
        ),
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_nulls_first(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))
    )


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_delivery(arrival_no: int, review_id: int | None, **overrides) -> dict:
    defaults = {
        "batch_id": 1,
        "appid": 1,
        "review_text": "good",
        "language": "english",
        "voted_up": True,
    }
    timestamps = {"timestamp_created": NOON, "fetched_at": NOON}
    return {
        "arrival_no": arrival_no,
        "review_id": review_id,
        **defaults,
        **timestamps,
        **overrides,
    }


def make_deliveries_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.DELIVERIES, rows)


def entry(review_id: object, **fields) -> dict:
    return {
        "recommendationid": review_id,
        "review": "good",
        "language": "english",
        **fields,
    }


def body(entries, cursor: object = "next") -> str:
    return json.dumps({"success": 1, "reviews": list(entries), "cursor": cursor})


def page(
    response_body: str | None,
    page_no: int = 1,
    appid: int = 1,
    run_id: int = 1,
    error: str | None = None,
) -> tuple:
    return run_id, appid, page_no, "*", response_body, error, NOON


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def measure_peak_shuffle_bytes(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, object]:
    """Run a job and return its peak shuffle disk usage in bytes, along with its result. Requires local mode."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in itertools.chain.from_iterable(
            Path(local_dir).glob("*/shuffle_*.data") for local_dir in local_dirs
        ):
            with contextlib.suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        while wait([future], timeout=0.02).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in get_shuffle_file_sizes().items()
                    if path not in existing_files
                ),
            )
    return peak_bytes, future.result()
