"""File operations that DataFrame readers and writers don't provide.

They use the Hadoop FileSystem API, so they share Spark's path resolution and credentials.
"""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_glob_matches(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the directory entries matching a glob pattern, without fetching them from the JVM."""
    return len(_glob_status(spark, folder, pattern))


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names matching a glob pattern, or ``[]`` if the directory is missing."""
    return sorted(
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    )


def get_max_name(spark: SparkSession, folder: str, pattern: str = "*") -> str | None:
    """Return the last name in sort order that matches a glob pattern, without fetching the rest."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, most: int) -> bytes:
    """Read up to ``most`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(most))
    finally:
        stream.close()


def ends_with(spark: SparkSession, path: str, suffix: bytes) -> bool:
    """Return whether a file ends with ``suffix``, reading only the trailing bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - len(suffix), 0))
        return bytes(stream.readNBytes(len(suffix))) == suffix
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. The target must not exist."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by someone else")
