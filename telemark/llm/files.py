"""Binary files in the shared folder, written and read inside Spark tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create_file(folder: str, name: str) -> tuple[str, object]:
    """Open a new file for writing; returns its location and the stream.

    The name is unique to the attempt. A file counts only once its location is
    in a written table, so what a lost or repeated task leaves behind is ignored.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    file = f"{name}-{uuid.uuid4().hex[:12]}"
    return f"{folder.rstrip('/')}/{file}", system.open_output_stream(f"{path}/{file}", compression=None)


def open_file(location: str):
    """Open a file for reading at any position."""
    system, path = fs.FileSystem.from_uri(location)
    return system.open_input_file(path)
