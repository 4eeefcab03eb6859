"""Exploit-intelligence feeds: CVE ids and flags extracted from each landed feed.

Each ``*_ids`` function returns one row per mention (no dedupe) with the
feed's flag columns, so that several feeds can be combined and reduced in a
single aggregation; ``keep`` names columns to carry along. The ``feed_*`` functions reduce one feed on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.policy import DEFAULT_POLICY, Policy

# Patterns of CVE ids as each feed writes them.
EXPLOITDB_ID = r"CVE-\d{4}-\d{4,7}"
PROJECT_ZERO_ID = r"CVE-\d{4}-\d*"
POC_ID = r"CVE-\d{4}-\d+"
NO_POC_SENTENCE = "No PoCs found on GitHub currently."


def kev_ids(kev: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """CVE_ID, KEV=1, ransomware flag (exactly 'Known') and the catalog's data date."""
    return kev.select(
        *keep,
        F.col("cve_id").alias("CVE_ID"),
        F.lit(1).alias("KEV"),
        F.when(F.col("known_ransomware_campaign_use") == "Known", 1).otherwise(0).alias("Ransomware_Affiliation"),
        F.expr("try_to_date(translate(catalog_version, '.', '-'))").alias("data_date"),
    )


def feed_kev(kev: DataFrame) -> DataFrame:
    return kev_ids(kev).groupBy("CVE_ID").agg(
        F.max("KEV").alias("KEV"),
        F.max("Ransomware_Affiliation").alias("Ransomware_Affiliation"),
        F.max("data_date").alias("data_date"),
    )


def kev_document_rows(doc: DataFrame) -> DataFrame:
    """Landed-table rows from the published KEV document (``schemas.KEV_DOCUMENT``)."""
    return doc.select("catalogVersion", F.explode("vulnerabilities").alias("v")).select(
        F.col("v.cveID").alias("cve_id"),
        F.col("catalogVersion").alias("catalog_version"),
        F.col("v.knownRansomwareCampaignUse").alias("known_ransomware_campaign_use"),
    )


def epss_day(epss: DataFrame, day: dt.date) -> DataFrame:
    """One row per cve of ``day``; on differing rows, the greatest epss with its percentile."""
    return (
        epss.where(F.col("data_date") == F.lit(day))
        .groupBy("cve")
        .agg(F.max("epss").alias("epss"), F.max_by("percentile", "epss").alias("percentile"))
        .withColumn("data_date", F.lit(day))
    )


def feed_epss(epss: DataFrame, day: dt.date) -> DataFrame:
    return epss_day(epss, day).select(
        F.col("cve").alias("CVE_ID"),
        F.col("epss").alias("EPSS"),
        F.col("percentile").alias("EPSS_Percentile"),
        "data_date",
    )


def chosen_epss_date(epss: DataFrame, as_of: dt.date, max_age: int = 1) -> DataFrame:
    """One row: the latest data_date within [as_of - max_age, as_of] that has rows."""
    window = F.col("data_date").between(F.lit(as_of - dt.timedelta(days=max_age)), F.lit(as_of))
    return epss.where(window).agg(F.max("data_date").alias("chosen_date"))


def latest_dated_partition(epss: DataFrame, as_of: dt.date, max_age: int = 1) -> DataFrame:
    """The chosen day's rows, one per cve (exact repeats collapsed).

    The date choice is a one-row global aggregate, broadcast to filter the
    rows; the date-range filter reaches the scan.
    """
    chosen = chosen_epss_date(epss, as_of, max_age)
    window = F.col("data_date").between(F.lit(as_of - dt.timedelta(days=max_age)), F.lit(as_of))
    rows = epss.where(window).join(F.broadcast(chosen), F.col("data_date") == F.col("chosen_date"), "left_semi")
    return rows.groupBy("cve", "data_date").agg(
        F.max("epss").alias("epss"), F.max_by("percentile", "epss").alias("percentile")
    )


def above_threshold(epss: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """1 when epss >= threshold (the threshold itself counts), 0 below, NULL for NULL."""
    return F.when(epss.isNull(), F.lit(None).cast("int")).when(epss >= F.lit(policy.epss_threshold), 1).otherwise(0)


def percent_text(percentile: Column) -> Column:
    """percentile * 100 rounded to two decimals, then '%' (0.975 gives '97.50%')."""
    return F.concat(F.format_number(percentile * F.lit(100.0), 2), F.lit("%"))


def epss_threshold(epss_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return epss_rows.select(
        F.col("cve").alias("CVE_ID"),
        F.col("epss").alias("EPSS"),
        above_threshold(F.col("epss"), policy).alias("EPSS_Above_Threshold"),
        percent_text(F.col("percentile")).alias("EPSS_Percentile"),
    )


def exploitdb_ids(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first CVE id in each codes value; rows without one give nothing."""
    first = F.regexp_substr(F.col("codes"), F.lit(EXPLOITDB_ID))
    return rows.where(F.col("codes").isNotNull()).select(*keep, first.alias("CVE_ID")).where(
        F.col("CVE_ID").isNotNull()
    ).withColumn("ExploitDB", F.lit(1))


def metasploit_ids(modules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every reference starting with 'CVE-', taken whole."""
    refs = modules.select(*keep, F.explode("references").alias("CVE_ID"))
    return refs.where(F.col("CVE_ID").startswith("CVE-")).withColumn("Metasploit_Module", F.lit(1))


def github_poc_ids(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ids of index files that list a code repository for that same id.

    The file sits directly in a four-digit folder and ends in .md; after the
    first '#### Github' heading (any letter case) and its dash, the first
    CVE id equals the file name; the no-PoC sentence appears nowhere.
    """
    stem = F.regexp_extract("path", r"(?:^|/)[0-9]{4}/([^/]+)\.md$", 1)
    first_after_heading = F.regexp_extract(
        "content", r"(?i:#### github)\s*-\s*(?s:.*?)(CVE-\d{4}-\d+)", 1
    )
    counting = files.where(
        F.col("path").rlike(r"(?:^|/)[0-9]{4}/[^/]+\.md$")
        & (first_after_heading == stem)
        & (stem != "")
        & ~F.col("content").contains(NO_POC_SENTENCE)
    )
    return counting.select(*keep, stem.alias("CVE_ID"), F.lit(1).alias("POC_In_Github"))


def project_zero_ids(tree: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first 'CVE-dddd-' match (digits optional) of each non-empty path."""
    first = F.regexp_substr(F.col("path"), F.lit(PROJECT_ZERO_ID))
    return tree.where(F.col("path") != "").select(*keep, first.alias("CVE_ID")).where(
        F.col("CVE_ID").isNotNull()
    ).withColumn("Google_Project_Zero", F.lit(1))


def nuclei_ids(templates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """template_id as written."""
    return templates.select(*keep, F.col("template_id").alias("CVE_ID"), F.lit(1).alias("Nuclei")).where(
        F.col("CVE_ID").isNotNull()
    )


def vulncheck_ids(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every element of every record's cve array; NULL arrays and elements give nothing."""
    return (
        records.select(*keep, F.explode("cve").alias("CVE_ID"))
        .where(F.col("CVE_ID").isNotNull())
        .withColumn("Vulncheck_KEV", F.lit(1))
    )


def distinct_flag(ids: DataFrame, flag: str) -> DataFrame:
    """One row per CVE_ID of a single-flag feed."""
    return ids.groupBy("CVE_ID").agg(F.max(flag).alias(flag))
