"""File utilities for any Hadoop-compatible file system available to Spark."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Paths created by this process. Only these paths and their contents may be deleted.
_own_paths: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def escape_glob(name: str) -> str:
    """Escape characters that Spark readers would interpret as glob syntax."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as ``file`` or ``hdfs``."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_count(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder recursively, including hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def children(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each entry in a folder, paginating where the file system supports it."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().getName(), status.isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def set_modified_time(spark: SparkSession, path: str, time_ms: int) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, time_ms, -1)


def register_owned_path(spark: SparkSession, path: str) -> None:
    """Register ``path`` as owned by this process before creating it. The path must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(path)
    _own_paths.add(path)


def is_owned(path: str) -> bool:
    """Return whether ``path`` or its parent folder is registered as owned by this process."""
    return path in _own_paths or path.rpartition("/")[0] in _own_paths


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` only if this process owns it (see :func:`is_owned`)."""
    if is_owned(path):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _own_paths.discard(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)
