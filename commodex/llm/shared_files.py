"""Binary files that tasks write to and read from a folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_file(folder: str, name: str, content: bytes) -> str:
    """Writes a new file and returns its path; a repeated task gets a file of its own."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}-{uuid.uuid4().hex}")
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as stream:
        stream.write(content)
    return f"{folder}/{path.rsplit('/', 1)[1]}"


def open_file(path: str):
    """The file as a seekable stream."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)
