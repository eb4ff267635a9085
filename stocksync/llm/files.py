"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_file(folder: str, suffix: str) -> str:
    """A name no other task or attempt uses; a lost attempt leaves a file nobody reads."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def open_new(uri: str):
    """An output stream for a new file, its folder created if needed."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_ranges(uri: str):
    """A random-access file: ``size()`` and ``read_at(length, offset)``."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
