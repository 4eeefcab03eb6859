"""NVD catalog operators: pick the metric, flatten records, select delta windows.

All functions take the landed ``nvd_records`` rows (``schemas.NVD_RECORDS``)
and add or select columns with native expressions; none shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.policy import DEFAULT_POLICY, Policy

USABLE_TYPES = "('Primary', 'Secondary')"


def arrival(df: DataFrame | None = None) -> Column:
    """Position of a record within its pull: ``start_index + page_pos``."""
    return (F.col("start_index") + F.col("page_pos")).cast("bigint")


def _metric_lists(policy: Policy) -> list[str]:
    if policy.as_coded:
        # The historical job looked for v4 metrics under ``cvssMetricV4`` only.
        v4 = "metrics.cvssMetricV4"
    else:
        v4 = "concat(coalesce(metrics.cvssMetricV40, array()), coalesce(metrics.cvssMetricV4, array()))"
    return [v4, "metrics.cvssMetricV31", "metrics.cvssMetricV30", "metrics.cvssMetricV2"]


def chosen_metric(policy: Policy = DEFAULT_POLICY) -> Column:
    """The metric entry a record is scored with, or NULL when it has none.

    Version lists are tried from v4.0 down to v2; the first list holding a
    Primary or Secondary entry is used, and within it the first Primary
    entry, else the first Secondary one. Entries of other or NULL type are
    ignored.
    """
    lists = _metric_lists(policy)
    branches = " ".join(
        f"WHEN exists({lst}, x -> x.type IN {USABLE_TYPES}) THEN {lst}" for lst in lists
    )
    chosen = f"(CASE {branches} END)"
    return F.expr(
        f"coalesce(get(filter({chosen}, x -> x.type = 'Primary'), 0),"
        f" get(filter({chosen}, x -> x.type = 'Secondary'), 0))"
    )


def nvd_pick_metric(nvd: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Records with a usable metric, with the chosen version, vector and type."""
    return (
        nvd.withColumn("__metric", chosen_metric(policy))
        .where(F.col("__metric").isNotNull())
        .select(
            "landing_id",
            "cve_id",
            F.col("__metric.cvssData.version").alias("version"),
            F.col("__metric.cvssData.vectorString").alias("vectorString"),
            F.col("__metric.type").alias("metric_type"),
        )
    )


def english_description() -> Column:
    """Value of the first description whose lang is exactly 'en'; '' otherwise."""
    return F.expr("coalesce(get(filter(descriptions, d -> d.lang = 'en'), 0).value, '')")


def reference_urls() -> Column:
    """URL -> tags; the later entry wins on a repeated url; NULL urls left out."""
    return F.expr(
        "map_from_arrays("
        "  array_distinct(transform(filter(coalesce(references, array()), r -> r.url IS NOT NULL), r -> r.url)),"
        "  transform(array_distinct(transform(filter(coalesce(references, array()), r -> r.url IS NOT NULL), r -> r.url)),"
        "    u -> coalesce(element_at(filter(references, r -> r.url = u), -1).tags, array())))"
    )


def patch_flag() -> Column:
    """Any tag of any reference equals PATCH after upper-casing."""
    return F.expr(
        "coalesce(exists(references, r -> exists(coalesce(r.tags, array()), t -> upper(t) = 'PATCH')), false)"
    )


def has_reference() -> Column:
    """The references list has at least one entry."""
    return F.expr("coalesce(size(references), 0) > 0")


def cwes() -> Column:
    """Every weaknesses[].description[].value in order, duplicates kept; never NULL."""
    return F.expr(
        "flatten(transform(coalesce(weaknesses, array()),"
        " w -> transform(filter(coalesce(w.description, array()), d -> d.value IS NOT NULL), d -> d.value)))"
    )


def nvd_english_description(nvd: DataFrame) -> DataFrame:
    return nvd.select("landing_id", "cve_id", english_description().alias("description"))


def nvd_references(nvd: DataFrame) -> DataFrame:
    return nvd.select(
        "landing_id",
        reference_urls().alias("reference_urls"),
        patch_flag().alias("patch"),
        has_reference().alias("has_reference"),
    )


def nvd_cwes(nvd: DataFrame) -> DataFrame:
    return nvd.select("landing_id", cwes().alias("cwes"))


FLAT_COLUMNS = [
    "NVD_CVE_ID", "NVD_Source_Identifier", "NVD_Date_Published", "NVD_Date_Updated",
    "NVD_Vulnerability_Status", "NVD_Description", "NVD_Reference_Urls", "NVD_CPEs", "NVD_CWEs",
    "NVD_Patch", "NVD_has_reference", "NVD_version", "NVD_vectorString",
]


def nvd_flatten(nvd: DataFrame, policy: Policy = DEFAULT_POLICY, keep: tuple[str, ...] = ()) -> DataFrame:
    """The flat NVD catalog row of every record with a usable metric.

    Scalars copy the record as written ('' where NULL); the configuration
    tree passes through as JSON text. ``keep`` names landed columns to carry
    along unchanged (for example the arrival order).
    """
    picked = nvd.withColumn("__metric", chosen_metric(policy)).where(F.col("__metric").isNotNull())
    return picked.select(
        "landing_id",
        *keep,
        F.coalesce("cve_id", F.lit("")).alias("NVD_CVE_ID"),
        F.coalesce("source_identifier", F.lit("")).alias("NVD_Source_Identifier"),
        F.coalesce("published", F.lit("")).alias("NVD_Date_Published"),
        F.coalesce("last_modified", F.lit("")).alias("NVD_Date_Updated"),
        F.coalesce("vuln_status", F.lit("")).alias("NVD_Vulnerability_Status"),
        english_description().alias("NVD_Description"),
        reference_urls().alias("NVD_Reference_Urls"),
        F.col("configurations").alias("NVD_CPEs"),
        cwes().alias("NVD_CWEs"),
        patch_flag().alias("NVD_Patch"),
        has_reference().alias("NVD_has_reference"),
        F.col("__metric.cvssData.version").alias("NVD_version"),
        F.col("__metric.cvssData.vectorString").alias("NVD_vectorString"),
    )


def not_rejected() -> Column:
    """vuln_status, trimmed and ignoring case, is not 'rejected'."""
    return F.coalesce(F.lower(F.trim(F.col("vuln_status"))), F.lit("")) != "rejected"


def modified_at() -> Column:
    """last_modified read as a timestamp; NULL when it cannot be read."""
    return F.expr("try_cast(last_modified AS TIMESTAMP_NTZ)")


def ntz(moment: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def nvd_delta_window(nvd: DataFrame, last_run: dt.date, now: dt.datetime) -> DataFrame:
    """Non-rejected records modified from midnight two days before ``last_run`` through ``now``."""
    start = dt.datetime.combine(last_run - dt.timedelta(days=2), dt.time())
    return nvd.where(
        not_rejected() & modified_at().between(ntz(start), ntz(now))
    )


def in_pull_window() -> Column:
    """A full-pull row always counts; a delta row when modified within its pull's window.

    The window runs from midnight three days before the pull date through
    the pull time: the two-day overlap after the previous day's run.
    """
    pulled_day = F.to_date("pulled_at")
    start = F.date_sub(pulled_day, 3).cast("timestamp_ntz")
    return (F.col("pull_kind") == "full") | modified_at().between(start, F.col("pulled_at"))
