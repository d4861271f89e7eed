"""Access to small metadata files, using the same Hadoop file systems and credentials as Spark."""

import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def normalise_uri(uri: str) -> str:
    """Normalise a URI reported by Spark or Hadoop to the canonical form `scheme://authority/path`."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def iter_path_and_parents(path: str) -> Iterator[str]:
    """Iterate over a path's ancestor directories, followed by the path itself."""
    return accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


class Folder:
    """A directory on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._system, self._folder = resolve_hadoop_path(spark, location)
        self.path = normalise_uri(self._folder.toUri().toString())

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        statuses = (
            self._system.listStatus(self._folder)
            if self._system.exists(self._folder)
            else []
        )
        return sorted(
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        )

    def has_rows(self, name: str) -> bool:
        """Check whether a new Spark output directory has any rows. An empty write leaves at most one zero-row file."""
        statuses = self._system.listStatusIterator(self._child(name))
        while statuses.hasNext():
            status = statuses.next()
            if status.isDirectory() or (
                status.getPath().getName().endswith(".parquet")
                and self._row_count(status)
            ):
                return True
        return False

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory; raise `FileExistsError` if the destination exists or the rename fails."""
        if self.exists(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run.")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically; raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _row_count(self, status: JavaObject) -> int:
        jvm = self._spark._jvm
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus(status, self._system.getConf())
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def _child(self, name: str) -> JavaObject:
        return self._folder.suffix(f"/{name}")
