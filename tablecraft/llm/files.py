"""Binary files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, ending: str):
    """An open new file below ``folder`` (a path or URI) and its address.

    Every call makes another name, so a task that runs twice leaves two files and reports one.
    """
    address = f"{folder}/{uuid.uuid4().hex}{ending}"
    system, path = fs.FileSystem.from_uri(address)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None), address


def open_anywhere(address: str):
    """A file that can be read from any place."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)


def read(address: str):
    """An open stream over a file."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_stream(path, compression=None)
