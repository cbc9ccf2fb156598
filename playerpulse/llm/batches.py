"""Apply NumPy and Arrow functions to a DataFrame in batches of a few megabytes."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playerpulse.session import configure

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, np.ndarray | pa.Array | list]
BatchFunction = Callable[..., Columns]


def sanitize_text(column_name: str = "text") -> Column:
    """Prepare a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def add_columns(
    df: DataFrame, schema: str, func: BatchFunction, *inputs: Column | str
) -> DataFrame:
    """Add or replace the columns of ``schema``. ``func`` takes an Arrow array per input and returns columns by name."""
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.record_batch(
            dict(func(*arrays)), schema=arrow_schema
        ).to_struct_array()

    result = process_batch(*inputs)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_batches(
    df: DataFrame, schema: str, func: BatchFunction, *inputs: Column | str
) -> DataFrame:
    """Like ``add_columns``, but map each batch to any number of new rows, such as its partial counts."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(dict(func(*batch.columns)), schema=arrow_schema)

    input_df = df.select(*inputs).toDF(
        *[f"input_{index}" for index in range(len(inputs))]
    )
    return input_df.mapInArrow(process_partition, schema)


def map_partitions(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Like ``map_batches``, but ``func`` iterates over a partition's batches and yields any number of new batches."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter(
            len,
            (
                pa.record_batch(dict(columns), schema=arrow_schema)
                for columns in func(batches)
            ),
        )

    return df.mapInArrow(process_partition, schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _configure_session(spark: SparkSession) -> None:
    """Limit batch size in bytes, as text lengths vary widely, and add this package to local workers' PYTHONPATH."""
    if configure(spark).conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
