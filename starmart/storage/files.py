"""File operations that the DataFrame API does not provide, for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def names(self, path: str) -> list[str]:
        """List the file and folder names in ``path``, or return an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(path))

    def subfolders(self, path: str) -> list[str]:
        """List the folder names in ``path``, or return an empty list if it does not exist."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries(path)
            if entry.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and any missing parents."""
        self._system.mkdirs(self._path(path))

    def create(self, path: str, content: str | bytes) -> None:
        """Create a small file without overwriting. If two writers race for the same path, one fails."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self._made.add(path)

    def create_atomically(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a hidden temporary file and renaming it."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/_{name}"
        self.create(temp_path, text)
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"Could not rename {temp_path} to {path}.")
        self._made.remove(temp_path)
        self._made.add(path)

    def note_made(self, path: str) -> None:
        """Track a new folder written by Spark as if this instance had created it."""
        self._made.add(path)

    def remove_made(self, folder: str) -> None:
        """Delete only the paths at or under ``folder`` that this instance created."""
        for path in [
            path for path in self._made if f"{path}/".startswith(f"{folder}/")
        ]:
            self._system.delete(self._path(path), True)
            self._made.remove(path)

    def _entries(self, path: str) -> Iterable:
        return self._system.listStatus(self._path(path)) if self.exists(path) else []
