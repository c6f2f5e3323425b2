"""Utilities for small control files and directories on any file system that Spark supports."""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_path(
    location: str, mapped: bool = False
) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location to an Arrow file system and path for use in Python tasks.

    If ``mapped`` is true, local files are memory-mapped.
    """
    local_path = re.sub(r"\Afile:(//)?", "", location)
    if "://" not in local_path:
        return fs.LocalFileSystem(use_mmap=mapped), local_path
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))


def arrow_can_open(location: str) -> bool:
    """Return whether Arrow can access the location. False for file systems that only Spark supports."""
    try:
        filesystem, path = resolve_arrow_path(location)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, ValueError):
        return False


class Location:
    """A path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, text: str) -> bool:
        """Atomically create the file, returning False if it exists. Only one concurrent writer succeeds."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._fs.getScheme() != "file":
                return not self.exists() and self._fs.rename(
                    temp_file._path, self._path
                )
            # A POSIX rename overwrites an existing target, whereas a hard link fails.
            os.link(temp_file._path.toUri().getPath(), self._path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            temp_file.remove()
