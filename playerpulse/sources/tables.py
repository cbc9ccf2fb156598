"""Append-only Parquet tables. An interrupted write never loses existing data."""

import functools
import json
import re
import secrets
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from playerpulse.operators.joins import join_null_safe, prefilter_by_keys, union_by_name
from playerpulse.sources.files import Folder
from playerpulse.workspace import run_concurrently

PUBLISHED = "current"

_METADATA_FILE = "_table.json"


class Table:
    """A Parquet directory with a declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.has(_METADATA_FILE)

    def create(
        self,
        schema: str,
        partition_by: Sequence[str] = (),
        base: str | None = None,
        inherited: Mapping[str, list[str]] | None = None,
    ) -> None:
        """Create the table if it does not exist. ``base`` is an optional initial Parquet dataset, read in place.

        ``inherited`` maps the base directory and sibling table directories to the paths to read within them.
        """
        if not self.exists():
            base = base and Folder(self.spark, base).absolute()
            metadata = {
                "schema": " ".join(schema.split()),
                "partition_by": list(partition_by),
                "base": base,
            }
            self._folder.write_text(
                _METADATA_FILE,
                json.dumps({**metadata, "inherited": inherited}, indent=2),
            )

    def succeed(self, previous: "Table", replaced_files: Collection[str]) -> None:
        """Create the table from its own files plus references to a sibling table's, excluding ``replaced_files``."""
        parent, _, name = previous.path.rpartition("/")
        inherited = {
            folder: Folder(
                self.spark, folder if folder == previous.base else f"{parent}/{folder}"
            ).all_but(paths, replaced_files)
            for folder, paths in {**previous._inherited, name: [""]}.items()
        }
        inherited = {folder: paths for folder, paths in inherited.items() if paths}
        base = previous.base if previous.base in inherited else None
        self.create(
            previous.schema, previous._declaration["partition_by"], base, inherited
        )

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return self._declaration["schema"]

    @property
    def base(self) -> str | None:
        """The path of the read-only base dataset, if any."""
        return self._declaration["base"]

    def read(self, *metadata_fields: str) -> DataFrame:
        """Return a snapshot of all rows, with optional file metadata fields such as ``file_path`` or ``file_size``."""
        columns = [f"_metadata.{field}" for field in metadata_fields]
        return union_by_name(
            scan.select("*", *columns) if columns else scan
            for scan in self._scans(with_base=True)
        )

    def read_appended(self) -> DataFrame:
        """Return all rows except those read from the base dataset."""
        return union_by_name(self._scans(with_base=False))

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table from its schema if needed."""
        self.create(_nullable_ddl(df))
        # Without a unique attempt id, this write would also commit the completed tasks of a previously killed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(*self._declaration["partition_by"]).parquet(
            self.path
        )

    def add_missing(
        self, df: DataFrame, keys: Sequence[str], key_filter: Column | None = None
    ) -> None:
        """Append only the rows whose key is not already in the table, making the write idempotent.

        ``key_filter`` is a predicate on the keys that every row of ``df`` must satisfy. Only matching table rows are
        checked. If there are none, the anti join is skipped and ``df`` is evaluated only once.
        """
        if self.exists():
            existing_keys = (
                self.read() if key_filter is None else self.read().filter(key_filter)
            ).select(*keys)
            if key_filter is None or not existing_keys.isEmpty():
                df = join_null_safe(
                    df, prefilter_by_keys(existing_keys, df, keys), keys, "left_anti"
                )
        self.append(df)

    def _scans(self, with_base: bool) -> Iterator[DataFrame]:
        yield self.spark.read.schema(self.schema).parquet(self.path)
        for folder, paths in self._inherited.items():
            reader = self.spark.read.schema(self.schema)
            if folder != self.base:
                folder = f"{self.path.rpartition('/')[0]}/{folder}"
                reader = reader.option("basePath", folder)
            elif not with_base:
                continue
            yield reader.parquet(*[f"{folder}/{path}".rstrip("/") for path in paths])

    @property
    def _inherited(self) -> dict[str, list[str]]:
        return self._declaration.get("inherited") or (
            {self.base: [""]} if self.base else {}
        )

    @functools.cached_property
    def _declaration(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return json.loads(self._folder.read_text(_METADATA_FILE))


class VersionedTable:
    """A table with numbered versions, each stored in its own directory.

    A version is committed only after all its files are written. Until then readers see the previous version, so
    partial writes are never visible. Old versions are never deleted, and later versions may reference their files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def publish(self, df: DataFrame, version: int | None = None) -> Table:
        """Write and commit ``df`` as the given version, which defaults to the next one."""
        table = self.draft(version)
        df.write.parquet(table.path)
        table.create(_nullable_ddl(df))
        return table

    def draft(self, version: int | None = None) -> Table:
        """Return an uncommitted table at a unique path. Creating it commits it as the given version."""
        version = self.latest_version() + 1 if version is None else version
        return Table(
            self.spark, f"{self._folder.path}/v{version:08d}-{uuid.uuid4().hex}"
        )

    def latest_version(self, before: int | None = None) -> int:
        """Return the highest committed version number (below ``before``, if given), or -1 if there is none."""
        return next((version for version, _ in self._complete(before)), -1)

    def latest(self, before: int | None = None) -> Table | None:
        """Return the table for ``latest_version``, or None if there is none."""
        return next((table for _, table in self._complete(before)), None)

    def current(self) -> Table:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if (table := self.latest()) is None:
            raise FileNotFoundError(
                f"Nothing has been published at {self._folder.path}."
            )
        return table

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.current().read()

    def read_range(
        self, after: int = -1, before: int | None = None
    ) -> DataFrame | None:
        """Read all versions strictly between ``after`` and ``before``, for logs where each version is an increment."""
        tables = [table for _, table in self._complete(before, after)]
        if not tables:
            return None
        return self.spark.read.schema(tables[0].schema).parquet(
            *[table.path for table in tables]
        )

    def _complete(
        self, before: int | None, after: int = -1
    ) -> Iterator[tuple[int, Table]]:
        """Yield committed versions, newest first. A version that was published twice is yielded once."""
        matches = filter(
            None, (re.fullmatch(r"v(\d+)-\w+", name) for name in self._folder.names())
        )
        for version, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if version > after and (before is None or version < before):
                table = Table(self.spark, f"{self._folder.path}/{name}")
                if table.exists():
                    before = version
                    yield version, table


def publish_all(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish tables together as plain Parquet under ``current/NAME``, readable by any tool, and return them.

    All tables are first written to a staging directory, which is then renamed to replace the previous set.
    """
    target = Folder(spark, folder)
    draft = target.draft_name()
    writes = [
        functools.partial(df.write.parquet, f"{target.path}/{draft}/{name}")
        for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)
    target.swap_in(draft, PUBLISHED)
    return {
        name: spark.read.schema(df.schema).parquet(published_path(folder, name))
        for name, df in tables.items()
    }


def published_path(folder: str, name: str) -> str:
    """Return the path where ``publish_all`` publishes the named table."""
    return f"{str(folder).rstrip('/')}/{PUBLISHED}/{name}"


def restore_write_order(df: DataFrame) -> DataFrame:
    """Restore the sort order of a published table, which a multi-file scan does not preserve."""
    return df.orderBy("_metadata.file_name", "_metadata.row_index")


def _nullable_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)
