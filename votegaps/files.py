"""File system helpers for listing, renaming and opening files on the cluster's storage."""

from __future__ import annotations

import io
import re
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

# Spark's readers skip files and directories with these name prefixes.
_HIDDEN = ("_", ".")


class StorageError(Exception):
    """An I/O failure that does not indicate file corruption, so the task should be retried."""


class Storage:
    """Metadata operations on the Hadoop file system that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._settings = sc._jsc.hadoopConfiguration()
        self.path = self._hadoop.Path
        self.system = self.path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at ``path``."""
        return self.system.exists(self.path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` with its scheme and host, so it resolves identically on every node."""
        return self.system.makeQualified(self.path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or [] if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self.system.listStatus(self.path(folder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(_HIDDEN))

    def any_file(self, folder: str) -> str | None:
        """Return the path of one data file, if any, without listing the whole directory."""
        if not self.exists(folder):
            return None
        statuses = self.system.listStatusIterator(self.path(folder))
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(_HIDDEN):
                return f"{folder}/{name}"
        return None

    def write(self, path: str, content: bytes) -> None:
        """Create a small file."""
        stream = self.system.create(self.path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory in one operation, overwriting an existing file."""
        source = self.path(staging_path)
        destination = self.path(target_path)
        if not self.system.exists(destination):
            renamed = self.system.rename(source, destination)
        elif self.system.getUri().getScheme() == "file":
            # Only LocalFileSystem both overwrites a local file and removes its stale checksum.
            local_fs = self._hadoop.LocalFileSystem()
            local_fs.initialize(self.system.getUri(), self._settings)
            renamed = local_fs.rename(source, destination)
        else:
            renamed = self._overwrite(source, destination)
        if not renamed:
            raise OSError(f"could not rename {staging_path} to {target_path}")

    def _overwrite(self, source: JavaObject, destination: JavaObject) -> bool:
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self.system.getUri(), self._settings
        )
        context.rename(source, destination, options)
        return not self.system.exists(source)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in ``folder`` matching a glob, listed entirely in the JVM.

    Paths come from the file index because a scan would skip empty files.
    """
    storage, jvm = Storage(spark, folder), spark._jvm
    if not storage.exists(folder):
        return spark.range(0).select(lit("").alias("path"))
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", storage.qualified(folder))
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(escaped_folder)
    )
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    sc = spark.sparkContext
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    urls_rdd = sc._jsc.sc().parallelize(
        urls, sc.defaultParallelism, string_encoder.clsTag()
    )
    urls_df = DataFrame(
        spark._jsparkSession.createDataset(urls_rdd, string_encoder).toDF(), spark
    )
    return urls_df.select(
        url_decode(replace("value", lit("+"), lit("%2B"))).alias("path")
    )


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path with PyArrow, since Python workers have no JVM access."""
    scheme = urlsplit(path).scheme
    encoded_path = quote(path.removeprefix(f"{scheme}:"), safe="/:@")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{encoded_path}")


def open_seekable(path: str, buffer_bytes: int = 2**20) -> BinaryIO:
    """Open a file on an executor, with a large buffer because object stores charge per request."""
    fs, fs_path = locate(path)
    return io.BufferedReader(_StoredFile(fs.open_input_file(fs_path)), buffer_bytes)


class _StoredFile(io.RawIOBase):
    """Wraps read errors in ``StorageError``, since ``zipfile`` treats ``OSError`` as corruption."""

    def __init__(self, file: NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = (0, self._file.tell(), self._file.size())[whence]
        return self._file.seek(min(max(origin + offset, 0), self._file.size()))

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
