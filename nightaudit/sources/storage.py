"""File metadata and marker files on local file systems, HDFS and object stores.

This is the only module that uses the Hadoop FileSystem API. Table contents never pass through it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match the pattern."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().toString() for match in matches)

    def data_files(self) -> Iterator[DataFile]:
        """Lazily list this file, or the files in this folder, skipping hidden files as Spark does."""
        statuses = self._fs.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath().toString()
            if not path.rpartition("/")[2].startswith(("_", ".")) and status.isFile():
                yield DataFile(path, status.getLen())

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_start(self, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of the file, decompressing if its extension matches a codec."""
        codecs = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())
        codec = codecs.getCodec(self._path)
        stream = self._fs.open(self._path)
        with closing(codec.createInputStream(stream) if codec else stream) as reader:
            return bytes(reader.readNBytes(length))

    def read_json(self) -> Any:
        """Parse a small JSON file. Return None if it is missing or malformed, such as after a partial write."""
        if not self.exists():
            return None
        with closing(self._fs.open(self._path)) as stream:
            try:
                return json.loads(bytes(stream.readAllBytes()))
            except json.JSONDecodeError:
                return None

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, overwriting any existing file."""
        with closing(self._fs.open(self._path)) as source, closing(
            target._fs.create(target._path, True)
        ) as sink:
            source.transferTo(sink)

    def claim(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._fs.createNewFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)


class ManagedFolder(Location):
    """A folder with a new, unique name. The library deletes or moves only these folders and their contents."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def discard_on_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def move_within(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, both relative to this folder."""
        if not self._fs.rename((self / source)._path, (self / target)._path):
            raise OSError(f"Could not move {source} to {target} in {self.path}")

    def hand_over(self, source: str, target: Location) -> None:
        """Rename a file in this folder to ``target``, overwriting it. Both must be on the same file system."""
        hadoop_fs = getattr(self.spark._jvm, "org.apache.hadoop.fs")
        rename_enum = getattr(self.spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename((self / source)._path, target._path, rename_options)
