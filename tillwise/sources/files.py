"""File operations missing from the DataFrame API, implemented with Spark's Hadoop FileSystem client."""

import copy
import json

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session is configured for. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at("")).toString()

    def make(self) -> None:
        self._fs.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders matching a glob, fetched from the JVM in bulk."""
        return [path.rpartition("/")[2] for path in self._paths(pattern)]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, staging_name: str) -> None:
        """Write ``text`` atomically by creating the file ``staging_name`` and renaming it to ``name``."""
        self.write_bytes(staging_name, text.encode("utf-8"))
        self.publish(name, staging_name)

    def write_json(self, name: str, content: dict | list) -> None:
        self.write_bytes(name, json.dumps(content, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, source_name: str) -> None:
        """Rename the file or folder ``source_name`` to ``name``, which must not exist."""
        target = self._at(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._at(source_name), target
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def publish_all(self, name: str, source_name: str) -> None:
        """Move the contents of the folder ``source_name`` into ``name``, merging subfolders that exist in both.

        Subfolders are one level deep, like table partitions. There may be thousands, so they are listed in bulk.
        """
        existing = set(self.names(f"{name}/*"))
        nested_files = (
            path.split("/")[-2:] for path in self._paths(f"{source_name}/*/*")
        )
        new_entries = [
            entry for entry in self.names(f"{source_name}/*") if entry not in existing
        ]
        for entry in new_entries + [
            f"{folder}/{file}" for folder, file in nested_files if folder in existing
        ]:
            self.publish(f"{name}/{entry}", f"{source_name}/{entry}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def make_until_exit(self, name: str) -> None:
        """Create a temporary subfolder that is deleted recursively when the application exits."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))

    def _paths(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._at(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("/\n")
        )
        return joined.split("/\n")

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
