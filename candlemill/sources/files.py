"""Small-file I/O and listings on any file system Spark is configured for. These helpers never delete files."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    path: str
    modified_millis: int


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_matching(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the entries that match a glob pattern, sorted by path."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = [
        (status.getPath(), status)
        for status in file_system.globStatus(hadoop_path) or []
    ]
    entries = [
        FileEntry(path.getName(), path.toString(), status.getModificationTime())
        for path, status in matches
    ]
    return sorted(entries, key=lambda entry: entry.path)


def first_existing(spark: SparkSession, candidates: list[str]) -> str | None:
    """Return the first candidate path that exists, or ``None``."""
    return next((path for path in candidates if exists(spark, path)), None)


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file, returning ``False`` if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.createNewFile(hadoop_path)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, where the file system supports it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.setTimes(hadoop_path, millis, -1)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically by writing to a temporary path and renaming it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(".partial")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 text file atomically."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file, serializing dates and times as ISO 8601 strings."""
    write_text(
        spark,
        path,
        json.dumps(value, indent=2, default=lambda dt: dt.isoformat()) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))
