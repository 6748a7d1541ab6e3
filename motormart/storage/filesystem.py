"""File operations that Spark has no API for, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def absolute(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def names(self, folder: str) -> list[str]:
        """List the names of a folder's immediate children."""
        fs, path = self._locate(folder)
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a small UTF-8 file; see ``create``."""
        self.create(location, text.encode())

    def create(self, location: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
        fs, path = self._locate(location)
        temp_path = path.suffix(f".{uuid4().hex}.pending")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        (fs, source_path), (_, target_path) = self._locate(source), self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target}")
