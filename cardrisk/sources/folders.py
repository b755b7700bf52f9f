"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on a local disk, HDFS or an object store. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / marker)._resolve()
        file_system.create(path, True).close()

    def has_mark(self, marker: str) -> bool:
        """Return whether the marker file exists in the folder."""
        file_system, path = (self / marker)._resolve()
        return file_system.exists(path)

    def marked_children(self, marker: str) -> list[str]:
        """Return the sorted names of the direct subfolders that contain the marker file."""
        file_system, pattern = (self / "*" / marker)._resolve()
        matches = file_system.globStatus(pattern) or []
        return sorted(match.getPath().getParent().getName() for match in matches)

    def create_temporary_child(self, name: str) -> TemporaryFolder:
        """Create a new subfolder that is deleted when the Spark application exits."""
        child = TemporaryFolder(self.spark, (self / name).path)
        file_system, path = child._resolve()
        if file_system.exists(path):
            raise FileExistsError(child.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return child

    def _resolve(self):
        return _resolve(self.spark, self.path)


class TemporaryFolder(Folder):
    """A folder created by :meth:`Folder.create_temporary_child`. Only these are ever deleted."""

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def path_of_uri(uri: str) -> str:
    """Decode a percent-encoded URI from ``DataFrame.inputFiles`` into a file path."""
    return unquote(uri)


def first_line(spark: SparkSession, file: str) -> str | None:
    """Return the first non-blank line of a text file, if any. The file may be compressed."""
    jvm, (file_system, path) = spark._jvm, _resolve(spark, file)
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codec_factory.getCodec(path)
    raw_stream = file_system.open(path)
    input_stream = codec.createInputStream(raw_stream) if codec else raw_stream
    stream_reader = jvm.java.io.InputStreamReader(input_stream, "UTF-8")
    with closing(jvm.java.io.BufferedReader(stream_reader)) as reader:
        return next(
            (line for line in iter(reader.readLine, None) if line.strip()), None
        )


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
