"""Read and write small metadata files on any Spark-accessible storage via Hadoop's FileSystem."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names are relative to it, and nothing is ever deleted."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._path_class(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, name: str) -> str:
        return f"{self.location}/{name}"

    def absolute(self, name: str) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._storage.makeQualified(self._path(name)).toString()

    def create(self) -> str:
        """Create the directory if it does not exist and return its fully qualified URI."""
        path = self._storage.makeQualified(self._path_class(self.location))
        self._storage.mkdirs(path)
        return path.toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._path(name))

    def children(self, name: str = ".") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._storage.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._storage.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._storage.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"{self.uri(name)} was created by another job in the meantime"
            )

    def _path(self, name: str):
        return self._path_class(self.uri(name))


class Journal:
    """An append-only log of numbered JSON records. The latest record is the current state."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._prefix = f"_{name}-"

    def last(self) -> dict:
        """Return the latest record with its ``number``, or ``{"number": 0}`` if there is none."""
        name = self._folder.last_match(f"{self._prefix}*.json")
        return json.loads(self._folder.read_text(name)) if name else {"number": 0}

    def add(self, **record) -> None:
        """Append a record. ``number`` defaults to the next in sequence and must be unused."""
        number = record.get("number") or self.last()["number"] + 1
        text = json.dumps(record | {"number": number})
        self._folder.create_text(f"{self._prefix}{number:010d}.json", text)
