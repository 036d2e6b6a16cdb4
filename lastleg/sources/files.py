"""File operations that the DataFrame API lacks, for any Hadoop file system configured in Spark."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._settings)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        target_path = self._path(path)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging folder for Spark to write one part file to, then rename that file to ``path``."""
        staging_folder = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        try:
            yield staging_folder
            (part_file,) = self._matches(f"{staging_folder}/part-*")
            self.rename(part_file.getPath().toString(), path)
        finally:
            self._system.delete(self._path(staging_folder), True)

    def rename(self, source_path: str, target_path: str) -> None:
        """Move a file to ``target_path``, overwriting any existing file. Atomic where the file system supports it."""
        self._system.mkdirs(self._path(target_path).getParent())
        if not self._system.rename(self._path(source_path), self._path(target_path)):
            # HDFS supports rename with overwrite only through the FileContext API.
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            file_context = file_context_class.getFileContext(
                self._system.getUri(), self._settings
            )
            file_context.rename(
                self._path(source_path), self._path(target_path), options
            )

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
