"""Land repository checkouts from disk: one row per file, ready for the catalog and feed jobs.

Spark's own file sources leave out empty files and names that begin with a dot
or an underscore, so the tasks list and read the folders themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.sources.files import bounded_batches, locate

_LISTED = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us"))])
_READ = pa.schema([("path", pa.string()), ("content", pa.binary()), ("modified_at", pa.timestamp("us"))])
# A task holds a batch several times over while it is handed on.
_BATCH_BYTES = 2 << 20


def _entries(system: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    return system.get_file_info(fs.FileSelector(folder))


def _files_below(system: fs.FileSystem, folder: str) -> Iterator[tuple[str, dt.datetime]]:
    """Path and time of every file below ``folder``; holds the entries of one folder at a time."""
    waiting = [folder]
    while waiting:
        for entry in _entries(system, waiting.pop()):
            if entry.type == fs.FileType.Directory:
                waiting.append(entry.path)
            elif entry.type == fs.FileType.File:
                yield entry.path, entry.mtime.replace(tzinfo=None)


def land_record_checkout(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``path, content, modified_at``, with its bytes unchanged.

    ``path`` is relative to ``root``. Files are not judged here. Each folder below
    the top one's folders is listed by one task, and the files are then dealt out
    evenly to be read.
    """
    root = root.rstrip("/")
    system, top = locate(root)
    entries = _entries(system, top)
    inner = [e for folder in entries if folder.type == fs.FileType.Directory for e in _entries(system, folder.path)]
    starts = [(e.path, e.type == fs.FileType.Directory, e.mtime) for e in [*entries, *inner] if e.type == fs.FileType.File or e in inner]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = locate(root)
        for batch in batches:
            for path, is_folder, modified in zip(*(batch[c].to_pylist() for c in ("path", "is_folder", "modified_at"))):
                found = _files_below(system, path) if is_folder else iter([(path, modified)])
                yield from bounded_batches(found, _LISTED, _BATCH_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = locate(root)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, modified in zip(batch["path"].to_pylist(), batch["modified_at"].to_pylist()):
                    with system.open_input_stream(path, compression=None) as file:
                        yield path[len(top) + 1:], file.read(), modified

        return bounded_batches(rows(), _READ, _BATCH_BYTES)

    folders = spark.createDataFrame([(p, d, m.replace(tzinfo=None)) for p, d, m in starts], "path string, is_folder boolean, modified_at timestamp_ntz")
    paths = folders.repartition(max(1, min(len(starts), 1000)), "path").mapInArrow(listed, "path string, modified_at timestamp_ntz")
    return paths.repartition(F.xxhash64("path")).mapInArrow(read, "path string, content binary, modified_at timestamp_ntz")


def land_poc_checkout(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``path, content``, with its whole text."""
    return land_record_checkout(spark, root).select("path", F.col("content").cast("string").alias("content"))
