"""File metadata access through the Hadoop FileSystem API, supporting any path that Spark can read.

This module never overwrites files, and only deletes them from temporary directories it created.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._conf = spark._jsparkSession.sparkContext().hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(self._conf)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system, rather than HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count files recursively, including marker files and other hidden files."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        status = self._fs.getFileStatus(self._path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def new_temporary_folder(self) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application's JVM exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    def last_matching(self, pattern: str) -> Location | None:
        """Return the last glob match in name order, or None. Only that match is fetched from the JVM."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory by writing a temporary file and renaming it."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        target = self / name
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            raise FileExistsError(target.path)

    def parquet_columns(self) -> list[str] | None:
        """Return the column names from one Parquet footer, or None if the dataset has no data files.

        Reading the footer directly avoids a Spark schema inference job for every table a query opens.
        """
        status = self._first_data_file(self._fs.getFileStatus(self._path))
        if status is None:
            return None
        hadoop_file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader.open(hadoop_file.fromStatus(status, self._conf))) as file:
            schema = file.getFileMetaData().getSchema()
            return [schema.getFieldName(idx) for idx in range(schema.getFieldCount())]

    def _first_data_file(self, status: JavaObject) -> JavaObject | None:
        if status.isFile():
            return status
        for child in self._fs.listStatus(status.getPath()):
            is_hidden = child.getPath().getName().startswith(("_", "."))
            if (
                not is_hidden
                and (data_file := self._first_data_file(child)) is not None
            ):
                return data_file
        return None

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
