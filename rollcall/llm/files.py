"""Binary file writes and byte-range reads from Spark tasks, on any filesystem Arrow supports.

Each file is written to a hidden staging path and then renamed to a content-addressed name, so a
failed or retried task never exposes a partial file or changes one that is in use. Readers discover
files only through tables that Spark has committed.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from xxhash import xxh3_64

_MAX_OPEN_FILES = 16


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


class StagedFile:
    """An output file that stays hidden from readers until it is published."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._path = f"{self._folder}/_{uuid.uuid4().hex}.draft"
        self._stream = self._files.open_output_stream(
            self._path, None, buffer_size=1 << 20
        )
        self._content_hash = xxh3_64()
        self.size = 0

    def append(self, data: bytes) -> int:
        """Append bytes and return their start offset."""
        self._stream.write(data)
        self._content_hash.update(data)
        self.size += len(data)
        return self.size - len(data)

    def publish(self, prefix: str, suffix: str) -> str:
        """Close the file, rename it to its content-addressed name and return that name."""
        self._stream.close()
        name = f"{prefix}-{self._content_hash.hexdigest()}{suffix}"
        self._files.move(self._path, f"{self._folder}/{name}")
        return name


class RangeReader:
    """Reads byte ranges from files in a folder, caching recently opened handles until closed.

    Each request fetches at least ``read_ahead`` bytes, so later reads can be served from the buffer.
    """

    def __init__(self, folder: str, read_ahead: int = 0):
        self._files, self._folder = _resolve_filesystem(folder)
        self._open: dict[str, pa.NativeFile] = {}
        self._read_ahead = read_ahead
        self._held = "", 0, b""

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read exactly ``length`` bytes from ``offset``, or to EOF if ``length`` is None."""
        if name not in self._open:
            if len(self._open) >= _MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[name] = self._files.open_input_file(f"{self._folder}/{name}")
        file = self._open[name]
        length = file.size() - offset if length is None else length
        if offset + length > file.size():
            raise EOFError(f"{self._folder}/{name} ends before byte {offset + length}")
        buffered_name, start, data = self._held
        if name != buffered_name or not start <= offset <= start + len(data) - length:
            start = offset
            data = file.read_at(max(length, self._read_ahead), offset)
            self._held = name, start, data
        return data[offset - start : offset - start + length]

    def close(self) -> None:
        """Close all files."""
        while self._open:
            self._open.popitem()[1].close()
