"""Readers of the feeds' published formats, shaped like the landed feed tables.

Each reader returns the columns the matching ``feeds.*_ids`` function uses,
so a feed can be taken straight from its download as well as from a landed
table. Every reader declares its schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens import schemas
from vulnlens.sources import envelopes, feeds


def read_kev_document(spark: SparkSession, path: str) -> DataFrame:
    """The known-exploited catalog document (one JSON object with a vulnerabilities list)."""
    doc = spark.read.schema(schemas.KEV_DOCUMENT).option("multiLine", "true").json(path)
    return feeds.kev_document_rows(doc)


def read_epss_csv(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """A daily probability file: gzip CSV, a '#' comment line, then header cve, epss, percentile."""
    rows = (
        spark.read.schema("cve string, epss double, percentile double")
        .option("header", "true")
        .option("comment", "#")
        .csv(path)
    )
    return rows.withColumn("data_date", F.lit(day))


def read_exploitdb_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exploit archive index CSV; only ``codes`` is used.

    Quotes are doubled inside fields and fields may span lines. The columns
    are read by header name (a declared schema would bind them by position,
    and the index's column order has changed over time).
    """
    rows = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )
    return rows.select(F.col("codes").cast("string").alias("codes"))


def read_metasploit_document(spark: SparkSession, path: str) -> DataFrame:
    """The module metadata document: one JSON object keyed by module name."""
    texts = spark.read.text(path, wholetext=True).select(F.col("value").alias("text"))
    doc = texts.select(F.from_json("text", schemas.METASPLOIT_DOCUMENT).alias("doc"))
    modules = doc.select(F.explode("doc").alias("module_key", "m"))
    return modules.select("module_key", F.col("m.references").alias("references"))


def read_project_zero_tree(spark: SparkSession, path: str) -> DataFrame:
    """A repository tree listing (one JSON object with a ``tree`` list of paths)."""
    doc = spark.read.schema(schemas.PROJECT_ZERO_DOCUMENT).option("multiLine", "true").json(path)
    return doc.select(F.explode("tree").alias("t")).select(F.col("t.path").alias("path"))


def read_nuclei_lines(spark: SparkSession, path: str) -> DataFrame:
    """The template index: one JSON object per line; ``ID`` is the template id."""
    return spark.read.schema(schemas.NUCLEI_LINE).json(path).select(F.col("ID").alias("template_id"))


def read_vulncheck_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the known-exploited archives: each zip member holds a JSON array of records."""
    members = envelopes.expand_zip_archives(spark, folder)
    records = members.select(F.explode(F.from_json("text", schemas.VULNCHECK_DOCUMENT)).alias("r"))
    return records.select(F.col("r.cve").alias("cve"))
