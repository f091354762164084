"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    is_folder: bool
    n_bytes: int
    modified_ms: int


def _resolve_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def entries(
    spark: SparkSession, directory: str, unless_count: int | None = None
) -> Iterator[FileEntry]:
    """Yield a directory's direct entries, or nothing if their count equals ``unless_count``."""
    fs, hadoop_path = _resolve_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path)
    if len(statuses) != unless_count:
        for status in statuses:
            name = status.getPath().getName()
            yield FileEntry(
                name,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. The caller must have created it during this run."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def make_temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable]:
    """Create a uniquely named directory that is deleted when the application exits.

    Returns its path and a cleanup function that deletes it early.
    """
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        remove_owned_folder(spark, path)
        fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup
