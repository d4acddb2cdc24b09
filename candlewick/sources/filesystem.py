"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    size: int
    files: int
    changed_at: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def all_names_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether every direct child of a directory matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter)) == len(
        fs.listStatus(hadoop_path)
    )


def get_content_summary(spark: SparkSession, path: str) -> ContentSummary:
    """Return the byte size, file count and latest mtime of a path or glob, for change detection."""
    fs, hadoop_path = _resolve(spark, path)
    size = file_count = last_modified = 0
    for status in fs.globStatus(hadoop_path) or []:
        summary = fs.getContentSummary(status.getPath())
        size = size + summary.getLength()
        file_count = file_count + summary.getFileCount()
        last_modified = max(last_modified, status.getModificationTime())
    return ContentSummary(size, file_count, last_modified)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_line(spark: SparkSession, uri: str) -> bytes:
    """Return the bytes before a file's first LF, up to 64 KB, decompressing if needed."""
    fs, hadoop_path = _resolve(spark, unquote(uri))
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        head = (codec.createInputStream(stream) if codec else stream).readNBytes(
            64 * 1024
        )
        return bytes(head).partition(b"\n")[0]
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has already published {path}")


class TemporaryFolder:
    """A uniquely named directory, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
