"""Path utilities for the cluster's shared file system, independent of its URI scheme."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from pyspark.sql import SparkSession

from baitwise.session import is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FILE_SCHEME = re.compile(r"\Afile:(?://[^/]*)?")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    # Like Spark's readers and writers, respect session-level mounts and credentials.
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    path: str
    n_bytes: int
    is_folder: bool

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.path.rpartition("/")[2]


class Storage:
    """A thread-safe, reusable client for a path's file system, using the session's configuration.

    A JVM call takes several round trips, far longer than the operation itself on a local or mounted
    disk, so those disks are accessed directly. Files that are moved must have no checksum files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._system, _ = _resolve_path(spark, path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths = _make_path_reader(spark)
        self._is_mounted = (
            os.name == "posix" and self._system.getUri().getScheme() == "file"
        )
        if self._is_mounted:
            self._working_folder = self._system.getWorkingDirectory().toUri().getPath()

    def mounted_path(self, path: str) -> str | None:
        """Return the OS path if the file system is local or mounted, otherwise None."""
        return self._on_disk(path) if self._is_mounted else None

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        if self._is_mounted:
            return os.path.exists(self._on_disk(path))
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the names in a folder. This is cheaper than ``entries``."""
        if not self.exists(folder):
            return []
        if self._is_mounted:
            return os.listdir(self._on_disk(folder))
        paths = self._paths(self._system.listStatus(self._path(folder)))
        return [path.rpartition("/")[2] for path in paths]

    def entries(self, folder: str) -> list[FileEntry]:
        """List the entries in a folder, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        if self._is_mounted:
            return list(self._scanned(folder))
        return self._described(self._system.listStatus(self._path(folder)))

    def files(self, pattern: str, enters: Callable[[str], bool]) -> Iterator[FileEntry]:
        """Yield files under a path or glob, listing each subfolder accepted by ``enters`` once."""
        pending = self._described(self._system.globStatus(self._path(pattern)))
        while pending:
            if not (entry := pending.pop()).is_folder:
                yield entry
                continue
            children = self.entries(entry.path)
            pending += [
                child for child in children if not child.is_folder or enters(child.name)
            ]

    def subfolders(self, folder: str) -> Iterator[str]:
        """Yield the paths of a folder's immediate subfolders, using a paginated listing."""
        if self._is_mounted:
            yield from (
                entry.path for entry in self._scanned(folder) if entry.is_folder
            )
            return
        listing = self._system.listStatusIterator(self._path(folder))
        while listing.hasNext():
            if (status := listing.next()).isDirectory():
                yield status.getPath().toString()

    def starts_with(self, path: str, prefix: bytes) -> bool:
        """Return whether a file's contents start with ``prefix``."""
        stream = self._system.open(self._path(path))
        try:
            return all(stream.read() == byte for byte in prefix)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file, creating the target's parent folder if needed."""
        folder = target.rpartition("/")[0]
        is_same_folder = folder == source.rpartition("/")[0]
        if self._is_mounted:
            if not is_same_folder:
                os.makedirs(self._on_disk(folder), exist_ok=True)
            os.rename(self._on_disk(source), self._on_disk(target))
            return
        if not is_same_folder:
            self._system.mkdirs(self._path(folder))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Remove a file or an empty folder."""
        if not self._is_mounted:
            self._system.delete(self._path(path), False)
        elif os.path.isdir(local_path := self._on_disk(path)):
            os.rmdir(local_path)
        else:
            os.remove(local_path)

    def _on_disk(self, path: str) -> str:
        return os.path.join(self._working_folder, FILE_SCHEME.sub("", path))

    def _scanned(self, folder: str) -> Iterator[FileEntry]:
        with os.scandir(self._on_disk(folder)) as listing:
            for entry in listing:
                # In a watched folder, a file can be renamed between the listing and the stat call.
                with suppress(FileNotFoundError):
                    yield FileEntry(
                        f"{folder}/{entry.name}", entry.stat().st_size, entry.is_dir()
                    )

    def _described(self, statuses) -> list[FileEntry]:
        listing = zip(self._paths(statuses), statuses) if statuses else ()
        return [
            FileEntry(path, status.getLen(), status.isDirectory())
            for path, status in listing
        ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = _make_path_reader(spark)(fs.listStatus(hadoop_path))
    return sorted(child.rpartition("/")[2] for child in children)


def list_hidden_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the underscore-prefixed files under a path or glob, which Spark's readers skip."""
    underscore_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")("_*")
    fs, hadoop_path = _resolve_path(spark, pattern)
    hidden_files = []
    while fs.globStatus(hadoop_path):
        matches = fs.globStatus(hadoop_path, underscore_filter) or []
        hidden_files += [
            status.getPath().toString() for status in matches if status.isFile()
        ]
        hadoop_path = hadoop_path.suffix("/*")
    return [path for path in hidden_files if not path.endswith("/_SUCCESS")]


def to_scala_seq(spark: SparkSession, array):
    """Wrap a Java array as a Scala sequence without passing its elements through Python."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def _make_path_reader(spark: SparkSession) -> Callable[[object], list[str]]:
    """Return a function that fetches a listing's paths from the JVM in bulk, not one by one."""
    to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    to_sequence = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray

    def read_paths(statuses) -> list[str]:
        joined = to_sequence(to_paths(statuses)).mkString("\0")
        return joined.split("\0") if joined else []

    return read_paths


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is safe to overwrite: new, empty, or previously written by baitwise.

    A hidden marker file next to the folder records that it contains this library's output.
    """
    parent, _, name = qualify_path(spark, path).rpartition("/")
    marker = f"{parent}/.{name}.baitwise"
    if not exists(spark, marker):
        if list_child_names(spark, path):
            raise FileExistsError(f"{path} holds files that baitwise did not write")
        create_marker(spark, marker)
    return path


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    is removed when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_single_machine(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        fs, hadoop_path = _resolve_path(
            spark, f"file:{tempfile.mkdtemp(prefix='baitwise-')}"
        )
        fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, within: str | None = None) -> str:
    """Create a temporary folder that is deleted when the application ends.

    It is created in the shared folder by default. If ``within`` is given, it is created there as a
    hidden subfolder, so readers of that folder skip it.
    """
    name = f"temporary-{uuid.uuid4().hex}"
    path = f"{within}/.{name}" if within else f"{get_shared_folder(spark)}/{name}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, within: str | None = None) -> Iterator[str]:
    """Yield a folder from ``create_temp_folder`` and delete it when the context exits."""
    path = create_temp_folder(spark, within)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path in the shared folder."""
    return output or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
