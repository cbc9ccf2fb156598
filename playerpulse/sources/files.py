"""File operations for table storage on any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection, Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._system = self._child(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path. Raise ``FileNotFoundError`` if it does not exist."""
        if not self.has("."):
            raise FileNotFoundError(self.path)
        return self._system.makeQualified(self._child(".")).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the names of the direct children of this directory, or of ``subdir``."""
        if not self.has(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._child(subdir))
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_name = self.draft_name()
        stream = self._system.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(staging_name, name)

    @staticmethod
    def draft_name() -> str:
        """Generate a unique staging name that Spark's readers ignore."""
        return f"_draft-{uuid.uuid4().hex}"

    def reveal(self, source: str, target: str) -> None:
        """Publish a staged file or directory by renaming it to ``target``."""
        if not self._system.rename(self._child(source), self._child(target)):
            raise OSError(f"Could not rename {source} to {target} in {self.path}.")

    def swap_in(self, source: str, target: str) -> None:
        """Publish like ``reveal``, first backing up any existing ``target`` as ``_superseded-*``."""
        if not self.has(target):
            return self.reveal(source, target)
        backup_name = f"_superseded-{uuid.uuid4().hex}"
        self.reveal(target, backup_name)
        try:
            self.reveal(source, target)
        except BaseException:
            self.reveal(backup_name, target)
            raise

    def all_but(
        self, paths: Sequence[str], excluded_files: Collection[str]
    ) -> list[str]:
        """Return relative paths covering ``paths`` except ``excluded_files``, given as URIs from a Spark scan.

        A directory is expanded only if it contains an excluded file. The empty path refers to this directory.
        """
        root = PurePosixPath(
            self._system.makeQualified(self._child(".")).toUri().getPath()
        )
        excluded_paths = {
            PurePosixPath(unquote(urlsplit(file).path)) for file in excluded_files
        }
        ancestor_dirs = {parent for file in excluded_paths for parent in file.parents}

        def expand_path(path: str) -> list[str]:
            if root / path not in ancestor_dirs:
                return [] if root / path in excluded_paths else [path]
            names = [
                name
                for name in self.names(path or ".")
                if not name.startswith(("_", "."))
            ]
            return [
                included
                for name in names
                for included in expand_path(f"{path}/{name}".lstrip("/"))
            ]

        return [included for path in paths for included in expand_path(path)]

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)
