"""Feed payloads as delivered by file APIs: base64 envelopes and zip archives."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens import schemas
from vulnlens.sources.files import bounded_batches, locate


def decoded_text(envelopes: DataFrame) -> DataFrame:
    """Envelope ``content`` (base64, line breaks allowed) decoded to UTF-8 text; NULL if not UTF-8."""
    raw = envelopes.withColumn("__bytes", F.unbase64(F.regexp_replace("content", r"\s+", "")))
    text = F.col("__bytes").cast("string")
    return raw.withColumn("text", F.when(F.expr("is_valid_utf8(CAST(__bytes AS STRING))"), text)).drop("__bytes")


def metasploit_ids_from_text(texts: DataFrame) -> DataFrame:
    """CVE ids of a module document: every reference starting with 'CVE-'."""
    doc = texts.select(F.from_json("text", schemas.METASPLOIT_DOCUMENT).alias("doc"))
    refs = doc.select(F.explode(F.map_values("doc")).alias("m")).select(F.explode("m.references").alias("CVE_ID"))
    return refs.where(F.col("CVE_ID").startswith("CVE-"))


def nuclei_ids_from_text(texts: DataFrame) -> DataFrame:
    """CVE ids of a template index in JSON lines: each line's ``ID`` as written."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where(F.trim("line") != "")
    return lines.select(F.from_json("line", schemas.NUCLEI_LINE)["ID"].alias("CVE_ID")).where(
        F.col("CVE_ID").isNotNull()
    )


def decode_blob_envelopes(envelopes: DataFrame) -> DataFrame:
    """(source, CVE_ID) of every envelope, by the module or template feed's rule."""
    texts = decoded_text(envelopes)
    msf = metasploit_ids_from_text(texts.where(F.col("source") == "metasploit")).select(
        F.lit("metasploit").alias("source"), "CVE_ID"
    )
    nuclei = nuclei_ids_from_text(texts.where(F.col("source") == "nuclei")).select(
        F.lit("nuclei").alias("source"), "CVE_ID"
    )
    return msf.unionByName(nuclei).distinct()


_MEMBERS = pa.schema([("archive", pa.string()), ("member", pa.string()), ("text", pa.string())])


def _members(path: str) -> Iterator[tuple[str, str, str | None]]:
    system, name = locate(path)
    with system.open_input_file(name) as file:
        # The zip reader looks for marks before the start of a very small archive, which only a file in memory allows.
        archive = zipfile.ZipFile(file if file.size() > 1000 else io.BytesIO(file.read()))
        for info in archive.infolist():
            if not info.is_dir():
                try:
                    text = archive.read(info).decode("utf-8")
                except UnicodeDecodeError:
                    text = None
                yield name.rsplit("/", 1)[-1], info.filename, text


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return bounded_batches((row for batch in batches for path in batch["path"].to_pylist() for row in _members(path)), _MEMBERS)


def expand_zip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (archive, member) of the ``*.zip`` files in ``folder``, with the member's text.

    The text of a member that is not UTF-8 is NULL. Archives are opened where they
    lie and read one member at a time, so a task never holds a whole archive.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path")
    return files.repartition("path").mapInArrow(_unzip, "archive string, member string, text string")


def member_records(members: DataFrame) -> DataFrame:
    """Number of array elements each member's JSON text holds."""
    return members.select("archive", "member", F.json_array_length("text").cast("bigint").alias("records"))
