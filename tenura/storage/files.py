"""File operations for tables, built on the Hadoop FileSystem API so they work on any storage Spark supports."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI. The catalog resolves relative paths differently from readers and writers."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def folders_in(self, path: str) -> list[str]:
        """Return the subdirectory names under `path`, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else ()
        )
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def remove_folder(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_whole(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex[:8]}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")
