"""Directory listing and small metadata file I/O through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(self._path(location))
        self.location: str = self._root.toString()

    @property
    def uri(self) -> str:
        return self._root.toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(self._root, name))

    def names(self, subdir: str) -> list[str]:
        if not self.exists(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(self._root, subdir))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        temp_path = self._path(self._root, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(f"{self.location}/{name} was written by another job")
