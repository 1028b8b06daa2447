"""Files of own formats, written by tasks into a folder that all executors share.

A task writes under a name of its own and reports the file in its output rows.  Only
reported files belong to a result: what a lost or repeated attempt left behind is never
read.  Paths may name any store that ``pyarrow`` or Spark's session can reach.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI or an absolute local path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_folder(path: str) -> str:
    """Make the folder ``path`` and return it."""
    store, plain = open_store(path)
    store.create_dir(plain, recursive=True)
    return path


class NewFile:
    """A file being written into an existing folder; removed again if the block that writes it fails."""

    def __init__(self, folder: str, suffix: str):
        self.path = f"{folder}/{uuid.uuid4().hex}{suffix}"
        self.size = 0

    def __enter__(self) -> NewFile:
        self._store, self._plain = open_store(self.path)
        self._out = self._store.open_output_stream(self._plain, compression=None)
        return self

    def write(self, data: bytes) -> int:
        """Append ``data``; returns the offset at which it begins."""
        begin, self.size = self.size, self.size + len(data)
        self._out.write(data)
        return begin

    def __exit__(self, failed, *_) -> None:
        self._out.close()
        if failed:
            self._store.delete_file(self._plain)
