"""The landed sources of one run and the combined exploit-feed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.policy import DEFAULT_POLICY, Policy
from vulnlens.sources import feed_downloads, feeds
from vulnlens.sources.landed import read_landed


# Field of ``Sources`` and the landed table behind it.
TABLES = {
    "nvd": "nvd_records", "mitre_files": "mitre_files", "kev": "kev_entries", "epss": "epss_scores",
    "exploitdb": "exploitdb_rows", "msf": "msf_modules", "poc": "poc_files", "rca": "rca_tree",
    "nuclei": "nuclei_templates", "vulncheck": "vulncheck_kev",
}


class Sources:
    """The landed tables of one folder, each read when first asked for: a job needs only the tables it uses."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark, self._tables_dir = spark, tables_dir

    def __getattr__(self, field: str) -> DataFrame:
        if field not in TABLES:
            raise AttributeError(field)
        table = read_landed(self._spark, self._tables_dir, TABLES[field])
        setattr(self, field, table)
        return table


def load_sources(spark: SparkSession, tables_dir: str) -> Sources:
    """Every landed source of ``tables_dir``, each with its declared schema."""
    return Sources(spark, tables_dir)


def sources_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date) -> Sources:
    """The landed catalogs, with every feed's table as its latest stored download up to ``as_of`` had it."""
    src, downloads = load_sources(spark, tables_dir), read_landed(spark, tables_dir, "feed_downloads")
    fields = {table: field for field, table in TABLES.items()}
    # One row per feed.
    latest = downloads.where(F.col("run_date") <= F.lit(as_of)).groupBy("feed").agg(F.max("run_date").alias("run_date"))
    dates = {row.feed: row.run_date for row in latest.collect()}
    for feed, (table, _) in feed_downloads.FEEDS.items():
        file = downloads.where(F.col("run_date") == F.lit(dates.get(feed)).cast("date"))
        setattr(src, fields[table], feed_downloads.feed_table(file, feed).drop("run_date"))
    return src


def feed_id_frames(src: Sources, as_of: dt.date, max_age: int = 1) -> dict[str, DataFrame]:
    """Per feed, one (feed, CVE_ID) row per mention, ids as each feed defines them."""
    epss = feeds.latest_dated_partition(src.epss, as_of, max_age).select(F.col("cve").alias("CVE_ID"))
    frames = {
        "kev": feeds.kev_ids(src.kev),
        "epss": epss,
        "exploitdb": feeds.exploitdb_ids(src.exploitdb),
        "metasploit": feeds.metasploit_ids(src.msf),
        "github_poc": feeds.github_poc_ids(src.poc),
        "project_zero": feeds.project_zero_ids(src.rca),
        "nuclei": feeds.nuclei_ids(src.nuclei),
        "vulncheck": feeds.vulncheck_ids(src.vulncheck),
    }
    return {name: df.select(F.lit(name).alias("feed"), "CVE_ID") for name, df in frames.items()}


def signal_rows(src: Sources, as_of: dt.date, policy: Policy = DEFAULT_POLICY, max_age: int = 1) -> DataFrame:
    """All feed mentions stacked, each with its own flag columns (others NULL).

    EPSS rows are the chosen day's (``latest_dated_partition``) and carry the
    probability and raw percentile. Reduce with one ``groupBy('CVE_ID')``.
    """
    epss = feeds.latest_dated_partition(src.epss, as_of, max_age).select(
        F.col("cve").alias("CVE_ID"), F.col("epss").alias("EPSS"), F.col("percentile").alias("__epss_percentile")
    )
    parts = [
        feeds.kev_ids(src.kev).drop("data_date"),
        epss,
        feeds.exploitdb_ids(src.exploitdb),
        feeds.metasploit_ids(src.msf),
        feeds.github_poc_ids(src.poc),
        feeds.project_zero_ids(src.rca),
        feeds.nuclei_ids(src.nuclei),
        feeds.vulncheck_ids(src.vulncheck),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


FEED_COLUMNS = (
    "CVE_ID", "KEV", "Ransomware_Affiliation", "ExploitDB", "Metasploit_Module", "POC_In_Github",
    "Google_Project_Zero", "Nuclei", "Vulncheck_KEV", "EPSS", "EPSS_Percentile", "EPSS_Above_Threshold",
)


def exploit_feeds(src: Sources, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per CVE id named by any feed: flags 1 or NULL, EPSS of the chosen day."""
    rows = signal_rows(src, as_of, policy)
    flags = ["KEV", "Ransomware_Affiliation", "ExploitDB", "Metasploit_Module", "POC_In_Github",
             "Google_Project_Zero", "Nuclei", "Vulncheck_KEV"]
    grouped = rows.groupBy("CVE_ID").agg(
        *[F.max(c).alias(c) for c in flags],
        F.max("EPSS").alias("EPSS"),
        F.max_by("__epss_percentile", "EPSS").alias("__p"),
    )
    return grouped.withColumns({
        "EPSS_Percentile": feeds.percent_text(F.col("__p")),
        "EPSS_Above_Threshold": feeds.above_threshold(F.col("EPSS"), policy),
    }).select(*FEED_COLUMNS)
