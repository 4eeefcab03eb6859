"""Reading files inside tasks, piece by piece, from any file system that their URI names."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def bounded_batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``rows``, each closed once its texts and bytes exceed ``limit``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
