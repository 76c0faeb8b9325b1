"""Files in a shared folder, as a task reads and writes them."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from tillbook.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class TaskFolder:
    """The folder at `uri`. Names are relative to it."""

    def __init__(self, uri: str):
        self._files, self._root = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )

    def exists(self, name: str) -> bool:
        return self._files.get_file_info(f"{self._root}/{name}").is_file

    def mounted_path(self, name: str) -> str | None:
        """Where the operating system finds the file; None if the folder is in a remote store."""
        return (
            f"{self._root}/{name}"
            if isinstance(self._files, fs.LocalFileSystem)
            else None
        )

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_stream(f"{self._root}/{name}", compression=None)

    def open_seekable(self, name: str) -> io.BufferedReader:
        return io.BufferedReader(
            self._files.open_input_file(f"{self._root}/{name}"), 1 << 20
        )

    def read(self, name: str) -> bytes:
        with self.open(name) as stream:
            return stream.read()

    @contextmanager
    def creating(self, name: str) -> Iterator[pa.NativeFile]:
        """A stream into a file that appears whole, so a task that is lost or run twice leaves none half-written."""
        folder = f"{self._root}/{name}".rpartition("/")[0]
        draft = f"{folder}/.{uuid.uuid4().hex}.draft"
        self._files.create_dir(folder)
        with self._files.open_output_stream(draft, buffer_size=1 << 20) as stream:
            yield stream
        self._files.move(draft, f"{self._root}/{name}")

    def write(self, name: str, content: bytes) -> None:
        with self.creating(name) as stream:
            stream.write(content)
