"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or of an absolute path."""
    return fs.FileSystem.from_uri(uri)


class NewFile:
    """A file that grows part by part and appears under its name only when it is closed.

    A task that runs twice leaves one whole file.
    """

    def __init__(self, folder: str, name: str):
        self._store, base = open_store(folder)
        self._store.create_dir(base, recursive=True)
        self._hidden, self._path, self._uri = f"{base}/.{name}.{uuid.uuid4().hex}", f"{base}/{name}", f"{folder}/{name}"
        self._out = self._store.open_output_stream(self._hidden)

    def write(self, part: bytes) -> None:
        self._out.write(part)

    def close(self) -> str:
        """Finish the file and return its URI."""
        self._out.close()
        self._store.move(self._hidden, self._path)
        return self._uri


def write_file(folder: str, name: str, parts: Iterable[bytes]) -> str:
    """Write ``parts`` as one file and return its URI."""
    file = NewFile(folder, name)
    for part in parts:
        file.write(part)
    return file.close()


def read_range(uri: str, start: int, length: int) -> bytes:
    """``length`` bytes of a file from ``start``; a negative ``start`` counts from its end."""
    store, path = open_store(uri)
    with store.open_input_file(path) as f:
        f.seek(start if start >= 0 else f.size() + start)
        return f.read(length)
