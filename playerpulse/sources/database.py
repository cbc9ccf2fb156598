"""JDBC access to the games and reviews tables in a relational database."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse import schemas
from playerpulse.functions.conditions import true_condition_names
from playerpulse.operators.joins import prefilter_by_keys
from playerpulse.workspace import checkpoint, is_local

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.playerpulse.jdbc."

_COLUMNS = {
    "games": schemas.column_types(schemas.GAMES),
    "reviews": schemas.column_types(schemas.REVIEWS),
}
_KEYS = {"games": "appid", "reviews": "review_id"}
_INDEXED_COLUMNS = ("appid", "timestamp_created", "sentiment_label")
_SQL_TYPES = {"DOUBLE": "DOUBLE PRECISION", "TIMESTAMP_NTZ": "TIMESTAMP"}
_MAX_LENGTHS = {
    "game_name": schemas.MAX_NAME_LENGTH,
    "genre": schemas.MAX_GENRE_LENGTH,
    "language": schemas.MAX_LANGUAGE_LENGTH,
    "sentiment_label": 255,
}
_CONSTRAINTS = {
    ("games", "appid"): "NOT NULL PRIMARY KEY",
    ("games", "game_name"): "NOT NULL",
    ("reviews", "review_id"): "NOT NULL PRIMARY KEY",
    ("reviews", "appid"): "REFERENCES games (appid)",
}


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database. ``properties`` are Spark's JDBC options, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    write_attempts: int = 3

    def create_tables(self) -> None:
        """Create any missing tables, with their key constraints and indexes, in one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for table in _COLUMNS:
                    if not _has_table(connection, table):
                        for statement in self._definition(table):
                            connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel by primary key range. Spark applies predicate pushdown and column pruning."""
        options = {**self._options(), "numPartitions": str(self.connections)}
        df = self.spark.read.jdbc(
            self.url, table, predicates=self._key_ranges(table), properties=options
        )
        return df.toDF(*_COLUMNS[table])

    def insert_missing(self, table: str, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. ``df`` must be validated and deduplicated by key.

        Each task commits independently. If an executor is lost just after committing, the retried task violates
        the primary key and fails the write, so each write attempt re-reads the existing keys.
        """
        for attempt in range(1, self.write_attempts + 1):
            try:
                return self._insert_missing_once(table, df)
            except Py4JJavaError:
                if attempt == self.write_attempts:
                    raise
                logger.warning(
                    "Writing %s failed on attempt %d; looking for what is still missing.",
                    table,
                    attempt,
                )

    def _insert_missing_once(self, table: str, df: DataFrame) -> None:
        key = _KEYS[table]
        columns = [
            F.col(name).cast(spark_type)
            for name, spark_type in _COLUMNS[table].items()
            if name in df.columns
        ]
        existing_keys = prefilter_by_keys(self.read(table).select(key), df, [key])
        # Checkpoint so that all reads of the table finish before the inserts acquire locks.
        new_rows = checkpoint(df.join(existing_keys, key, "left_anti").select(*columns))
        for subset in (
            _split_by_null_columns(new_rows) if self._is_derby else [new_rows]
        ):
            writer = subset.write.options(
                numPartitions=self.connections, batchsize=5_000
            )
            writer.jdbc(self.url, table, "append", dict(self.properties))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _sql_type(self, column: str, spark_type: str) -> str:
        if column in _MAX_LENGTHS:
            # Derby measures string length in UTF-16 code units, and a character can take two.
            return f"VARCHAR({_MAX_LENGTHS[column] * (2 if self._is_derby else 1)})"
        if spark_type == "STRING":
            return "CLOB" if self._is_derby else "TEXT"
        return _SQL_TYPES.get(spark_type, spark_type)

    def _definition(self, table: str) -> list[str]:
        columns = [
            f"{name} {self._sql_type(name, spark_type)} {_CONSTRAINTS.get((table, name), '')}".strip()
            for name, spark_type in _COLUMNS[table].items()
        ]
        indexes = [
            f"CREATE INDEX reviews_by_{name} ON reviews ({name})"
            for name in _INDEXED_COLUMNS
            if table == "reviews"
        ]
        return [f"CREATE TABLE {table} ({', '.join(columns)})", *indexes]

    def _options(self) -> dict[str, str]:
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.properties}

    def _key_ranges(self, table: str) -> list[str]:
        """Build partition predicates from primary key quantiles, so that outlier ids do not cause skew."""
        key = _KEYS[table]
        with closing(self._connect()) as connection:

            def fetch_scalar(query: str) -> int:
                with closing(
                    connection.createStatement().executeQuery(query)
                ) as result:
                    return result.getLong(1) if result.next() else 0

            row_count = fetch_scalar(f"SELECT COUNT(*) FROM {table}")
            offsets = {
                row_count * partition // self.connections
                for partition in range(self.connections)
            } - {0}
            key_query = f"SELECT {key} FROM {table} ORDER BY {key}"
            bounds = sorted(
                {
                    fetch_scalar(
                        f"{key_query} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY"
                    )
                    for offset in offsets
                }
            )
        lower = ["1 = 1", *(f"{key} >= {bound}" for bound in bounds)]
        upper = [*(f"{key} < {bound}" for bound in bounds), "1 = 1"]
        return [f"{start} AND {end}" for start, end in zip(lower, upper, strict=True)]

    def _connect(self):
        jvm = self.spark._jvm
        if class_name := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                class_name
            )
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


def jdbc_settings(spark: SparkSession) -> dict[str, str]:
    """Read JDBC options from the session config, which keeps passwords out of code and arguments."""
    jdbc_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    return {
        name.removeprefix(SETTINGS_PREFIX): value for name, value in jdbc_conf.items()
    }


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.playerpulse.jdbc.url``, ``.user`` and related settings.

    If no URL is set, a local session falls back to an empty in-memory Derby database for the duration of the
    block. It opens no port and is visible only to this process, so a cluster cannot use it.
    """
    options = jdbc_settings(spark)
    if "url" in options:
        yield Database(spark, options.pop("url"), options)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
        )

    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby raises an exception even when the in-memory database is dropped successfully.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _split_by_null_columns(df: DataFrame) -> Iterator[DataFrame]:
    """Split rows by which of their two VARCHAR columns are null, and drop those columns from each subset.

    Spark binds null strings as CLOB for Derby, which rejects them in VARCHAR columns.
    """
    null_columns = true_condition_names(
        {name: F.col(name).isNull() for name in df.columns if name in _MAX_LENGTHS}
    )
    for (names,) in df.select(null_columns).distinct().collect():
        yield df.filter(F.array_join(null_columns, ",") == ",".join(names)).drop(*names)


def _has_table(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    with closing(
        metadata.getTables(None, connection.getSchema(), name, None)
    ) as result:
        return result.next()
