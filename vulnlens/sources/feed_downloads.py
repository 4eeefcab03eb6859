"""Stored downloads of the exploit feeds: each feed's table as any day's file had it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlens import schemas
from vulnlens.operators.mitre import json_object
from vulnlens.sources import feeds


def _epss_ids(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return rows.select(*keep, F.col("cve").alias("CVE_ID")).where("CVE_ID IS NOT NULL")


# Each feed's landed table, and how it names CVE ids.
FEEDS = {
    "kev": ("kev_entries", feeds.kev_ids), "epss": ("epss_scores", _epss_ids), "exploitdb": ("exploitdb_rows", feeds.exploitdb_ids),
    "metasploit": ("msf_modules", feeds.metasploit_ids), "github_poc": ("poc_files", feeds.github_poc_ids),
    "project_zero": ("rca_tree", feeds.project_zero_ids), "nuclei": ("nuclei_templates", feeds.nuclei_ids),
    "vulncheck": ("vulncheck_kev", feeds.vulncheck_ids),
}


def feed_table(downloads: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed's own table, with the ``run_date`` of their file.

    Entries that are not a complete JSON object are left out. Probabilities are
    those of their file's date.
    """
    schema = schemas.landed(FEEDS[feed][0])
    entries = downloads.where((F.col("feed") == feed) & json_object("entry"))
    rows = entries.select("run_date", F.from_json("entry", schema).alias("row")).select("run_date", "row.*")
    return rows.withColumn("data_date", F.col("run_date")) if feed == "epss" else rows


def named_ids(downloads: DataFrame) -> DataFrame:
    """``feed, run_date, CVE_ID`` for every id that an entry names, by the rule of its feed."""
    return reduce(DataFrame.unionByName, [
        ids(feed_table(downloads, feed), keep=("run_date",)).select(F.lit(feed).alias("feed"), "run_date", "CVE_ID")
        for feed, (_, ids) in FEEDS.items()])
