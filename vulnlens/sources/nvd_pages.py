"""Land the catalog API's response pages: one row per record, like the landed table.

A pull asks for one page after another and stores each response as a JSON file in
``pull_kind=<full or delta>/pull_time=<yyyyMMddTHHmmss>/``. Every page states where
it starts and how many records the pull has, so a page that is missing, cut off
or stored twice is found before its pull can replace catalog entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnlens import schemas
from vulnlens.operators import nvd as nvd_ops
from vulnlens.sources.landed import landed_path, read_landed

PULL_TIME = "yyyyMMdd'T'HHmmss"
# A landing id is a pull's second and the record's place in the pull, which has fewer records than this.
PULL_RECORDS = 1 << 30

# A page with nothing read of its records but that they are there.
_PAGE_HEADER = "pull_kind string, pull_time string, startIndex long, totalResults long, vulnerabilities array<struct<cve: struct<>>>"


def _pages(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(folder)


def _pulled_at() -> Column:
    return F.to_timestamp_ntz("pull_time", F.lit(PULL_TIME))


def read_nvd_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all response pages below ``folder``, with the columns of the landed table.

    Fails when read if a page is not one complete JSON document. ``configurations``
    keeps its JSON text.
    """
    records = _pages(spark, folder, schemas.NVD_PAGE).select(
        _pulled_at().alias("pulled_at"), "pull_kind", F.col("startIndex").alias("start_index"),
        F.col("totalResults").alias("total_results"), F.posexplode("vulnerabilities").alias("page_pos", "item"))
    landing_id = F.unix_timestamp(F.col("pulled_at").cast("timestamp")) * PULL_RECORDS + nvd_ops.arrival()
    return records.select(
        landing_id.alias("landing_id"), "pulled_at", "pull_kind", "start_index", "total_results", "page_pos",
        F.col("item.cve.id").alias("cve_id"), F.col("item.cve.sourceIdentifier").alias("source_identifier"), "item.cve.published",
        F.col("item.cve.lastModified").alias("last_modified"), F.col("item.cve.vulnStatus").alias("vuln_status"),
        *[f"item.cve.{name}" for name in ("descriptions", "metrics", "references", "weaknesses", "configurations")])


def page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pages of a pull don't follow each other: ``pull_kind, pulled_at, expected, found``.

    ``expected`` is the place at which the next page should start, ``found`` where
    it does, or the pull's number of records after its last page. Counts the
    records without parsing them, and fails if a page is not one complete JSON document.
    """
    pull = ["pull_kind", "pulled_at"]
    headers = _pages(spark, folder, _PAGE_HEADER).withColumn("pulled_at", _pulled_at())
    pages = headers.groupBy(*pull, F.col("startIndex").alias("start_index")).agg(
        F.sum(F.coalesce(F.size("vulnerabilities"), F.lit(0))).alias("n"), F.max("totalResults").alias("total"))
    ends = pages.groupBy(*pull).agg(F.max("total").alias("start_index"), F.lit(0).cast("long").alias("n"))
    after = F.lag(F.col("start_index") + F.col("n")).over(Window.partitionBy(*pull).orderBy("start_index", F.desc("n")))
    placed = pages.select(*pull, "start_index", "n").unionByName(ends).withColumn("expected", F.coalesce(after, F.lit(0)))
    return placed.where("expected != start_index").select(*pull, "expected", F.col("start_index").alias("found"))


def land_nvd_pages(spark: SparkSession, folder: str, tables_dir: str) -> DataFrame:
    """Add the pulls below ``folder`` to the landed table in ``tables_dir`` and return that table.

    Fails, and lands nothing, if a page of any of the pulls is missing or
    repeated. Landing a day's pulls again replaces them.
    """
    gaps = page_gaps(spark, folder).orderBy("pulled_at", "expected").limit(5).collect()
    if gaps:
        places = "; ".join(f"{g.pull_kind} pull of {g.pulled_at}: record {g.expected} expected, {g.found} found" for g in gaps)
        raise RuntimeError(f"pages are missing or repeated: {places}")
    read_nvd_pages(spark, folder).withColumn("pull_date", F.to_date("pulled_at")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("pull_date").parquet(landed_path(tables_dir, "nvd_records"))
    return read_landed(spark, tables_dir, "nvd_records")
