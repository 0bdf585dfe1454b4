"""Directory listing and marker files on any file system Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

HIDDEN_PATH = "(^|/)[_.]"
COMPACT_PARQUET = {"compression": "zstd"}

# Map Hadoop object store URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or folder identified by a URI. Table data never passes through this class."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_uri(self) -> str:
        """Return the full, percent-encoded URI, resolved against the default file system."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the equivalent URI for Arrow file systems running in a Spark task."""
        uri = urlparse(self.qualified_uri())
        return uri._replace(scheme=_ARROW_SCHEMES.get(uri.scheme, uri.scheme)).geturl()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """List the sorted names of direct children, or ``[]`` if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def hidden_files(self) -> dict[str, int]:
        """Recursively find files whose relative path has a component starting with '_' or '.'.

        Return a mapping of relative path to modification time in milliseconds.
        """
        try:
            pending = self._hidden_entries()
        except IllegalArgumentException:
            # Hadoop globbing fails if the folder contains a name with a colon.
            pending = list(self._file_system.listStatus(self._path))
        root = self.absolute_path().rstrip("/") + "/"
        mtime_by_path = {}
        while pending:
            entry = pending.pop()
            path = entry.getPath().toUri().getPath().removeprefix(root)
            if entry.isDirectory():
                pending.extend(self._file_system.listStatus(entry.getPath()))
            elif re.search(HIDDEN_PATH, path):
                mtime_by_path[path] = entry.getModificationTime()
        return mtime_by_path

    def _hidden_entries(self) -> list[JavaObject]:
        """Find the topmost hidden files and folders by globbing one level at a time."""
        level = Location(self.spark, escape_glob(self.uri))
        entries = []
        while (level / "*")._glob():
            entries += (level / "[_.]*")._glob()
            level /= "[!_.]*"
        return entries

    def _glob(self) -> Sequence[JavaObject]:
        return self._file_system.globStatus(self._path) or ()

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._file_system.getFileStatus(self._path).getModificationTime() / 1000

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "", *, exclusive: bool = False) -> None:
        """Write a small file. With ``exclusive``, raise ``FileExistsError`` if it exists."""
        try:
            stream = self._file_system.create(self._path, not exclusive)
        except Py4JJavaError as error:
            if exclusive and self.exists():
                raise FileExistsError(self.uri) from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self) -> dict:
        return json.loads(self.read_text())

    def write_json(self, content: Mapping) -> None:
        self.write_text(json.dumps(content, indent=2))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def new_scratch_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        folder._file_system.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Like ``new_scratch_folder``, but delete the folder as soon as the context exits."""
        folder = self.new_scratch_folder(prefix)
        try:
            yield folder
        finally:
            folder._file_system.delete(folder._path, True)
            folder._file_system.cancelDeleteOnExit(folder._path)
