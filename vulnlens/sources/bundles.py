"""Per-year JSON array bundles of CVE records."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens import schemas
from vulnlens.sources.files import bounded_batches, locate

READ_CHARS = 1 << 20

_ELEMENTS = pa.schema([("path", pa.string()), ("text", pa.string())])
_SPACE = re.compile(r"[ \t\r\n]*")


def array_elements(pieces: Iterator[str]) -> Iterator[str]:
    """The text of each element of one JSON array that comes in ``pieces``; holds one element and one piece at a time.

    Raises ValueError if the text is not exactly one complete array.
    """
    decoder, text, at = json.JSONDecoder(), "", 0

    def more() -> bool:
        nonlocal text, at
        piece = next(pieces, "")
        text, at = text[at:] + piece, 0
        return bool(piece)

    def symbol() -> str:
        """The next character that is not white space."""
        nonlocal at
        while (at := _SPACE.match(text, at).end()) == len(text):
            if not more():
                return ""
        at += 1
        return text[at - 1]

    if symbol() != "[":
        raise ValueError("not an array")
    mark = symbol()
    while mark != "]":
        at -= 1
        while True:
            try:
                end = decoder.raw_decode(text, at)[1]
                # A number may go on in the next piece.
                if end < len(text):
                    break
            except json.JSONDecodeError:
                pass
            # Reading twice as much each time keeps the work in proportion to an element's length.
            held = len(text) - at
            while len(text) - at <= 2 * held and more():
                pass
            if len(text) - at == held:
                raise ValueError("the array ends within an element")
        yield text[at:end]
        at = end
        mark = symbol()
        if mark == ",":
            mark = symbol()
            if mark == "]":
                raise ValueError("an element is missing")
        elif mark != "]":
            raise ValueError("no comma after an element")
    if symbol():
        raise ValueError("text after the array")


def _pieces(path: str) -> Iterator[str]:
    system, name = locate(path)
    with system.open_input_stream(name, compression=None) as raw:
        decoder = codecs.getincrementaldecoder("utf-8")()
        while data := raw.read(READ_CHARS):
            # Never empty, which would end the text: a piece holds more than one character.
            yield decoder.decode(data)
        decoder.decode(b"", final=True)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[str, str]]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                try:
                    # Read through once before any element counts: a bundle is taken whole or not at all.
                    for _ in array_elements(_pieces(path)):
                        pass
                except ValueError:
                    continue
                for text in array_elements(_pieces(path)):
                    yield path, text

    return bounded_batches(rows(), _ELEMENTS)


def read_year_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element of every readable ``<year>.json`` bundle in ``folder``.

    A bundle is one JSON array, of any size: it is read in pieces and split into its
    elements. Empty arrays add nothing, and a truncated or otherwise unreadable
    bundle is dropped whole without failing the job. ``year`` comes from the
    bundle's file name.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder).select("path")
    elements = files.repartition("path").mapInArrow(_split, "path string, text string")
    year = F.regexp_extract("path", r"([0-9]{4})\.json$", 1).cast("int")
    records = elements.select(year.alias("year"), F.from_json("text", schemas.MITRE_RECORD).alias("r"))
    return records.select("year", F.col("r.cveMetadata.cveId").alias("cve_id"), F.col("r.cveMetadata.state").alias("state"))
