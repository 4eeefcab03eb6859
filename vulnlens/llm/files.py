"""Opening files of the shared folder inside tasks, on any file system that its URI names."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def new_file(folder: str, suffix: str) -> str:
    """A name that no other attempt of a task uses; files of failed attempts are in no manifest and are never read."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
