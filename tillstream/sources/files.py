"""File operations for commits, on any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def to_glob_pattern(path: str) -> str:
    """Convert a path to a glob so a file stream, which otherwise requires a directory, can read a single file."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


class Folder:
    """File operations relative to a root directory. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._new_path(str(root))
        self._files = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._files.makeQualified(root_path).toString()

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def _at(self, relative_path: str):
        return self._new_path(self.path(relative_path))

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._at(relative_path))

    def remove(self, relative_path: str) -> None:
        """Delete a directory recursively. Use only on directories the caller created in the current run."""
        self._files.delete(self._at(relative_path), True)

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> bool:
        """Create a text file atomically. Returns False if the path already exists."""
        if self.exists(relative_path):
            return False
        temp_path = self._at(f"_drafts/{uuid.uuid4().hex}")
        target_path = self._at(relative_path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if not self.exists(relative_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        if self.exists(relative_path):
            return False
        raise OSError(f"could not create {self.path(relative_path)}")
