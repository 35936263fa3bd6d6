"""File system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop file system, accessed from the driver."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that executors resolve the same location."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> dict[str, float]:
        """Map each entry's name to its modification time in seconds; empty if the directory does not exist."""
        if not self.exists():
            return {}
        statuses = self._files.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def make_folder(self) -> str:
        """Create this directory if needed and return its fully qualified path."""
        self._files.mkdirs(self._path)
        return self.qualified()

    def touch(self) -> None:
        """Write an empty file at this path, overwriting any existing file and updating its modification time."""
        self._files.create(self._path, True).close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {target.location}")

    def move_files_into(
        self, target: "SharedPath", before_move: Callable[[], None]
    ) -> None:
        """Move data files to the same relative paths under `target`. New subdirectories move in a single rename."""

        def merge_dirs(source_dir: JavaObject, target_dir: JavaObject) -> None:
            for status in self._files.listStatus(source_dir):
                source_path = status.getPath()
                name = source_path.getName()
                if name.startswith("_"):
                    continue
                target_path = self._new_path(target_dir, name)
                if self._files.exists(target_path):
                    merge_dirs(source_path, target_path)
                else:
                    before_move()
                    if not self._files.rename(source_path, target_path):
                        raise OSError(f"cannot move {source_path} to {target_path}")

        merge_dirs(self._path, target._path)

    @contextmanager
    def temporary_child(self, keep_on_error: bool = False) -> Iterator["SharedPath"]:
        """Yield a unique child path and delete it on exit, unless the block raises and `keep_on_error` is set."""
        temp_path = self / uuid.uuid4().hex
        succeeded = False
        try:
            yield temp_path
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                temp_path._files.delete(temp_path._path, True)


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not percent-encoded, to a PyArrow file system and path for a task."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", location
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def open_in_task(location: str) -> pa.NativeFile:
    """Open a fully qualified path for reading."""
    filesystem, path = _resolve_location(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_in_task(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it, so that a failed or retried task exposes no partial output."""
    filesystem, path = _resolve_location(location)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
