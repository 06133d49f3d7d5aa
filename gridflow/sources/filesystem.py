"""Access file metadata and small marker files on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class ManagedFolder(NamedTuple):
    """A folder created by this run. Only these folders can be deleted through this module."""

    path: str
    remove: Callable[[], object]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Storage.qualified` path to a PyArrow file system and a path within it, for use on executors."""
    scheme, _, location = path.partition(":")
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


class Storage:
    """Wrapper for the Hadoop file system operations that DataFrame readers and writers do not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return `path` fully qualified with scheme and host, so that it resolves identically on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def folders(self, pattern: str) -> list[str]:
        """List the folders that match `pattern`."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString()
            for status in fs.globStatus(hadoop_path) or []
            if status.isDirectory()
        ]

    def searches(self, pattern: str) -> list[tuple[str, str]]:
        """Expand `pattern` into its parent folders, each paired with a regex for the last path component."""
        searches = []
        for expanded in self._hadoop.GlobExpander.expand(pattern):
            parent, _, name = self.qualified(expanded).rpartition("/")
            name_regex = self._hadoop.GlobPattern.compile(name).pattern()
            searches += [(folder, name_regex) for folder in self.folders(f"{parent}/")]
        return searches

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file to `target`, which must not exist, creating parent folders as needed."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"Could not rename {source} to {target}")

    def new_folder(self, parent: str, prefix: str = "") -> ManagedFolder:
        """Create a uniquely named folder under `parent`."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return ManagedFolder(path, lambda: fs.delete(hadoop_path, True))
