"""Which products and installed versions stay exposed after rescoring, and what each signal adds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.operators import products
from vulnlens.plans import catalog_jobs, report_jobs
from vulnlens.session import materialize

SEVERE = ("HIGH", "CRITICAL")


def _severe(column: str) -> Column:
    return F.count_if(F.coalesce(F.col(column).isin(*SEVERE), F.lit(False)))


def _exposure(*before: Column) -> list[Column]:
    """Counts over distinct CVEs of a group."""
    return [F.count("CVE_ID").alias("cves"), *before, _severe("temporal_severity").alias("severe_after"),
            F.count_if(F.coalesce(F.col("KEV") == 1, F.lit(False))).alias("known_exploited"),
            F.max("temporal_score").alias("max_temporal_score")]


def product_exposure(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per product that the catalog's configurations name as vulnerable, its CVEs before and after rescoring."""
    snapshot = catalog_jobs.nvd_snapshot(spark, tables_dir, as_of, columns=("NVD_CPEs",))
    named = products.vulnerable_products(snapshot).select("CVE_ID", "vendor", "product").distinct()
    return named.join(report_jobs.scores(spark, tables_dir, as_of, also=("KEV",)), "CVE_ID").groupBy("vendor", "product").agg(
        *_exposure(_severe("base_severity").alias("severe_before")))


def installed_exposure(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       installed: DataFrame | None = None) -> DataFrame:
    """Per installed version, the CVEs that affect it and how severe they stay.

    ``installed`` has ``vendor, product, version``; by default, every version that
    the catalog's own records name stands for an installed one. A match affects a
    version inside its bounds if the match names no other version.
    """
    if installed is None:
        installed = products.installed_versions(catalog_jobs.mitre_records(spark, tables_dir))
    # Read twice: to find the matches, and to list versions that nothing affects.
    installed = materialize(installed.select("*", products.version_key(F.col("version")).alias("key")))
    snapshot = catalog_jobs.nvd_snapshot(spark, tables_dir, as_of, columns=("NVD_CPEs",))
    matches = products.vulnerable_products(snapshot).withColumnRenamed("version", "only").distinct()
    fits = (F.coalesce(F.col("only"), F.lit("*")) == "*") | (products.version_key(F.col("only")) == F.col("key"))
    affected = installed.join(matches, ["vendor", "product"]).where(fits & products.in_bounds(F.col("key"))).select(
        "vendor", "product", "version", "CVE_ID").distinct()
    scored = affected.join(report_jobs.scores(spark, tables_dir, as_of, also=("KEV",)), "CVE_ID")
    return installed.drop("key").join(scored, ["vendor", "product", "version"], "left").groupBy("vendor", "product", "version").agg(*_exposure())
