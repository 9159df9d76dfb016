"""Utilities for listing, renaming and small metadata file I/O on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# URI scheme of local or mounted paths, which can also be opened without Hadoop.
LOCAL_SCHEME = "file:"


class FileEntry(NamedTuple):
    """Metadata for a file or folder, identified by its fully qualified path."""

    path: str
    size: int
    is_file: bool
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class ManagedFolder(NamedTuple):
    """A folder owned by the current run. The library only ever deletes what it created in the same run."""

    name: str
    path: str
    remove: Callable[[], object]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for a given path. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)
        if self.qualified(path).startswith(LOCAL_SCHEME):
            # Use the raw file system to avoid writing a hidden checksum file next to every file.
            self._fs = self._hadoop.fs.FileSystem.getLocal(self._conf).getRaw()

    def qualified(self, path: str) -> str:
        """Return the absolute form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, qualified_path: str) -> str:
        """Convert a qualified path to the URI format used in Spark's ``_metadata`` column."""
        return self._path(qualified_path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def nearest_existing(self, path: str) -> str:
        """Return the qualified ``path`` if it exists, otherwise its nearest existing ancestor."""
        current = self._fs.makeQualified(self._path(path))
        while not (current.isRoot() or self._fs.exists(current)):
            current = current.getParent()
        return current.toString()

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's direct children, sorted by path. A file returns its own entry; a missing path returns []."""
        return (
            _to_file_entries(self._fs.listStatus(self._path(path)))
            if self.exists(path)
            else []
        )

    def glob(self, folder: str, pattern: str) -> list[FileEntry]:
        """List the entries under ``folder`` that match a relative glob pattern, sorted by path."""
        return _to_file_entries(
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def can_concat(self, path: str) -> bool:
        """Return whether the file system supports native concatenation of files under ``path``."""
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concat(self, target: str, sources: Sequence[str]) -> None:
        """Append ``sources`` to ``target`` using native concatenation, which removes the source files."""
        source_paths = self._gateway.new_array(self._path, len(sources))
        for index, source in enumerate(sources):
            source_paths[index] = self._path(source)
        self._fs.concat(self._path(target), source_paths)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> Callable[[], object]:
        """Atomically create a small text file and return a callback that deletes it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)
        return lambda: self._fs.delete(self._path(path), False)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Return a handle to a folder under ``parent`` with a unique random name."""
        return self._own_folder(parent, f"{prefix}{uuid.uuid4().hex}")

    def move_folder(self, folder: ManagedFolder, parent: str) -> ManagedFolder:
        """Move a managed folder to a new parent folder."""
        moved = self._own_folder(parent, folder.name)
        self.rename(folder.path, moved.path)
        return moved

    def _own_folder(self, parent: str, name: str) -> ManagedFolder:
        path = self.qualified(f"{parent}/{name}")
        return ManagedFolder(
            name, path, remove=lambda: self._fs.delete(self._path(path), True)
        )

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder path under ``parent``. Readers ignore the folder, and it is deleted on exit."""
        folder = self.new_folder(parent, "_staging-")
        try:
            yield folder.path
        finally:
            folder.remove()


def _to_file_entries(statuses: Iterable) -> list[FileEntry]:
    return sorted(
        FileEntry(
            s.getPath().toString(), s.getLen(), s.isFile(), s.getModificationTime()
        )
        for s in statuses
    )
