"""Catalog jobs: NVD pulls and MITRE record files to flat, dated catalogs.

Each public function takes ``(spark, tables_dir)`` plus optional run
parameters and returns a DataFrame; jobs that write put their outputs in a
new folder under the session's shared folder (``spark.checkpoint.dir``)
unless ``out`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.operators import catalog
from vulnlens.operators import mitre as mitre_ops
from vulnlens.operators import nvd as nvd_ops
from vulnlens.operators import snapshot as snap
from vulnlens.plans import run
from vulnlens.policy import DEFAULT_POLICY, Policy
from vulnlens.session import materialize, run_folder
from vulnlens.sinks import partitions
from vulnlens.sources.landed import read_landed


def _nvd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "nvd_records")


def _mitre_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "mitre_files")


# --- NVD ---------------------------------------------------------------------

def scan_nvd_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed NVD record, unchanged, with its arrival position in its pull."""
    return _nvd(spark, tables_dir).select(
        "landing_id", "pulled_at", "pull_kind", nvd_ops.arrival().alias("arrival"),
        "cve_id", "last_modified", "vuln_status",
    )


def nvd_pick_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nvd_ops.nvd_pick_metric(_nvd(spark, tables_dir))


def nvd_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nvd_ops.nvd_flatten(_nvd(spark, tables_dir))


def nvd_english_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nvd_ops.nvd_english_description(_nvd(spark, tables_dir))


def nvd_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nvd_ops.nvd_references(_nvd(spark, tables_dir))


def nvd_cwes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nvd_ops.nvd_cwes(_nvd(spark, tables_dir))


def nvd_delta_window(spark: SparkSession, tables_dir: str, last_run: dt.date | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Records a delta pull for the run after ``last_run`` asks for, at ``now``.

    By default the last run is the day before the latest pull and ``now``
    is the scheduled start of the latest run.
    """
    nvd = _nvd(spark, tables_dir)
    if last_run is None or now is None:
        as_of = run.latest_pull_date(nvd)
        last_run = last_run or as_of - dt.timedelta(days=1)
        now = now or run.run_moment(as_of)
    return nvd_ops.nvd_delta_window(nvd, last_run, now).select(
        "landing_id", "cve_id", "last_modified", "vuln_status"
    )


def upsert_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full pull as the old snapshot, every delta row applied onto it."""
    nvd = _nvd(spark, tables_dir).withColumn("arrival", nvd_ops.arrival())
    cols = ["cve_id", "landing_id", "last_modified", "vuln_status", "pulled_at", "arrival"]
    old = nvd.where(F.col("pull_kind") == "full").select(*cols)
    delta = nvd.where(F.col("pull_kind") == "delta").select(*cols)
    return snap.upsert_snapshot(old, delta, "cve_id").select("cve_id", "landing_id", "last_modified", "vuln_status")


def nvd_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                 policy: Policy = DEFAULT_POLICY, columns: tuple[str, ...] = snap.SNAPSHOT_ORDER[4:]) -> DataFrame:
    """The NVD snapshot as of ``as_of``, with these catalog ``columns``, as a lazy plan (no write)."""
    nvd = _nvd(spark, tables_dir)
    return snap.rebuild_snapshot(nvd, run.resolve_as_of(nvd, as_of), policy, columns)


def refresh_catalog(spark: SparkSession, nvd: DataFrame, snapshots: str, as_of: dt.date,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the NVD snapshot for ``as_of`` under ``snapshots`` and return it read back.

    A full rebuild on the first of the month or when yesterday's snapshot is
    missing; otherwise the day's pulls are applied onto yesterday's
    snapshot. A rerun replaces the ``as_of`` partition with the same rows.
    Fails when the snapshot is empty.
    """
    yesterday = as_of - dt.timedelta(days=1)
    previous_path = partitions.partition_path(snapshots, "snapshot_date", yesterday)
    if as_of.day == 1 or not partitions.path_exists(spark, previous_path):
        rows = snap.rebuild_snapshot(nvd, as_of, policy)
    else:
        previous = partitions.read_dated(spark, snapshots, "snapshot_date", yesterday)
        rows = snap.advance_snapshot(previous, nvd, as_of, policy)
    partitions.write_dated(rows, snapshots, "snapshot_date", as_of)
    written = partitions.read_dated(spark, snapshots, "snapshot_date", as_of)
    partitions.require_rows(written, f"NVD snapshot for {as_of}")
    return written


SNAPSHOT_REPORT_COLUMNS = (
    "NVD_CVE_ID", "landing_id", "NVD_Date_Updated", "NVD_Vulnerability_Status", "NVD_Description",
    "NVD_version", "NVD_vectorString", "NVD_Patch", "NVD_has_reference", "NVD_CWEs", "snapshot_date",
)


def nvd_catalog_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                        out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Refresh the NVD catalog for ``as_of`` and write the dated snapshot."""
    nvd = _nvd(spark, tables_dir)
    as_of = run.resolve_as_of(nvd, as_of)
    out = out or run_folder(spark, "nvd-refresh")
    written = refresh_catalog(spark, nvd, f"{out}/nvd_snapshot", as_of, policy)
    return written.select(*SNAPSHOT_REPORT_COLUMNS)


def write_catalog_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                           out: str | None = None) -> DataFrame:
    """Write the snapshot rows under snapshot_date = as_of and read them back."""
    nvd = _nvd(spark, tables_dir)
    as_of = run.resolve_as_of(nvd, as_of)
    root = f"{out or run_folder(spark, 'nvd-snapshot')}/nvd_snapshot"
    partitions.write_dated(snap.rebuild_snapshot(nvd, as_of), root, "snapshot_date", as_of)
    return partitions.read_dated(spark, root, "snapshot_date", as_of).select("NVD_CVE_ID", "landing_id", "snapshot_date")


def replay_daily_refresh(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                         end: dt.date | None = None, out: str | None = None) -> DataFrame:
    """Replay the daily refreshes from ``start`` to ``end`` and report each day's change.

    The counting rows of every pull are flattened once and written by pull
    date. Each day's snapshot is then the previous day's written snapshot
    plus that day's rows (the first of the month, or the first day, is a
    rebuild from all rows up to it), so the loop carries state through
    storage rather than a growing lineage and reads only one day's rows.
    Per day: ids, inserted, replaced (different winning landing id) and
    unchanged, computed for all days in one final job.
    """
    nvd = _nvd(spark, tables_dir)
    if start is None or end is None:
        bounds = nvd.agg(F.min(F.to_date("pulled_at")).alias("s"), F.max(F.to_date("pulled_at")).alias("e")).first()
        start, end = start or bounds["s"], end or bounds["e"]
    folder = out or run_folder(spark, "nvd-replay")
    rows_root, root = f"{folder}/counting_rows", f"{folder}/nvd_snapshot"
    counted = snap.counting_rows(nvd, end + dt.timedelta(days=1)).withColumn("pull_date", F.to_date("pulled_at"))
    counted.write.mode("overwrite").partitionBy("pull_date").parquet(rows_root)
    rows, pulls = spark.read.parquet(rows_root), snap.full_pulls(nvd)
    day = start
    while day <= end:
        if day == start or day.day == 1:
            today = snap.keep_last(rows.where(F.col("pull_date") <= F.lit(day)).drop("pull_date"), "NVD_CVE_ID")
        else:
            previous = partitions.read_dated(spark, root, "snapshot_date", day - dt.timedelta(days=1))
            pulled = rows.where(F.col("pull_date") == F.lit(day)).drop("pull_date")
            columns = list(snap.SNAPSHOT_ORDER)
            today = snap.keep_last(previous.select(*columns).unionByName(pulled.select(*columns)), "NVD_CVE_ID")
        today = snap.still_listed(today.select(*snap.SNAPSHOT_ORDER), snap.newest_full_pull(pulls, day))
        partitions.write_dated(today, root, "snapshot_date", day)
        day += dt.timedelta(days=1)

    days = spark.read.parquet(root).select("NVD_CVE_ID", "landing_id", "snapshot_date")
    before = days.select(
        "NVD_CVE_ID", F.col("landing_id").alias("__before"),
        F.date_add("snapshot_date", 1).alias("snapshot_date"),
    ).where(F.col("snapshot_date") <= F.lit(end))
    joined = days.join(before, ["NVD_CVE_ID", "snapshot_date"], "left")
    return joined.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("cves"),
        F.sum(F.when(F.col("__before").isNull(), 1).otherwise(0)).cast("bigint").alias("inserted"),
        F.sum(F.when(F.col("__before").isNotNull() & (F.col("__before") != F.col("landing_id")), 1).otherwise(0))
        .cast("bigint").alias("replaced"),
        F.sum(F.when(F.col("__before") == F.col("landing_id"), 1).otherwise(0)).cast("bigint").alias("unchanged"),
    )


def nvd_version_history(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each CVE's past statuses and vectors with the days on which they were valid."""
    nvd = _nvd(spark, tables_dir)
    return snap.version_history(nvd, run.resolve_as_of(nvd, as_of))


# --- MITRE -------------------------------------------------------------------

def mitre_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mitre_ops.accepted_records(_mitre_files(spark, tables_dir))


def scan_mitre_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mitre_ops.scanned_records(mitre_records(spark, tables_dir))


def validate_mitre_files(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         out: str | None = None) -> DataFrame:
    """Write the per-file audit (verdict and size of every .json file) and read it back."""
    files = _mitre_files(spark, tables_dir)
    as_of = as_of or files.agg(F.max(F.to_date("modified_at")).alias("d")).first()["d"]
    root = f"{out or run_folder(spark, 'mitre-audit')}/mitre_audit"
    partitions.write_dated(mitre_ops.validate_files(files), root, "audit_date", as_of)
    return partitions.read_dated(spark, root, "audit_date", as_of).select("path", "verdict", "bytes")


def compact_by_year(records: DataFrame, root: str) -> DataFrame:
    """Rewrite accepted records, as written, as one dataset per year folder; per-year counts read back.

    Rows are rebalanced by year before the write, so each year lands in few
    files while a year holding a large share of all records is still split
    across tasks. A rerun replaces all years, so one that is gone leaves nothing
    behind.
    """
    body = records.select("path", "year", F.col("text").alias("record_json"))
    (
        body.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year")
        .parquet(root)
    )
    return records.sparkSession.read.schema(body.schema).parquet(root).groupBy("year").agg(F.count(F.lit(1)).alias("files"))


def compact_mitre_by_year(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    root = f"{out or run_folder(spark, 'mitre-compact')}/mitre_by_year"
    return compact_by_year(mitre_records(spark, tables_dir), root)


def mitre_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mitre_ops.flatten_records(mitre_records(spark, tables_dir), keep=("path", "year"))


def mitre_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mitre_flat(spark, tables_dir).drop("year")


def mitre_pick_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = mitre_ops.with_picked_metric(mitre_records(spark, tables_dir))
    return recs.select(
        "path", F.col("record.cveMetadata.cveId").alias("cve_id"),
        F.col("__cvss.version").alias("version"), F.col("__cvss.vectorString").alias("vectorString"),
    )


def mitre_affected(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = mitre_records(spark, tables_dir)
    return recs.select("path", mitre_ops.impacted_product().alias("product"),
                       mitre_ops.impacted_versions().alias("versions"))


def mitre_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = mitre_records(spark, tables_dir)
    return recs.select("path", mitre_ops.references_text().alias("references"))


def packetstorm_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = mitre_records(spark, tables_dir)
    return recs.select("path", mitre_ops.packetstorm().alias("PacketStorm"))


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One MITRE record per id (first path in byte order) and how many share it."""
    flat = mitre_flat(spark, tables_dir).select(F.col("Mitre_CVE_ID").alias("cve_id"), "path")
    return flat.groupBy("cve_id").agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("copies"))


def prefix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of the flattened MITRE table before and after prefixing."""
    flat = mitre_flat(spark, tables_dir)
    unprefixed = flat.select(
        *[F.col(c).alias(c.removeprefix("Mitre_")) for c in mitre_ops.FLAT_COLUMNS],
        F.lit(None).cast("string").alias("Mitre_note"),
    )
    once = mitre_ops.prefix_columns(unprefixed, "Mitre_")
    twice = mitre_ops.prefix_columns(once, "Mitre_")
    if twice.columns != once.columns:
        raise AssertionError("prefixing is not idempotent")
    pairs = list(zip(unprefixed.columns, once.columns))
    return spark.createDataFrame(pairs, "original string, prefixed string")


def mitre_catalog_build(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                        out: str | None = None) -> DataFrame:
    """Validate files, compact them by year, flatten records and write the dated MITRE snapshot."""
    files = _mitre_files(spark, tables_dir)
    # By default, the run of the morning after the last change.
    as_of = as_of or files.agg(F.max(F.date_add(F.to_date("modified_at"), 1))).first()[0]
    if as_of is None:
        raise RuntimeError("no CVE record files have landed")
    out = out or run_folder(spark, "mitre-build")
    partitions.write_dated(mitre_ops.validate_files(files), f"{out}/mitre_audit", "audit_date", as_of)
    # Parsed once; the compaction and the snapshot both read the written records.
    records = materialize(mitre_ops.accepted_records(files))
    compact_by_year(records, f"{out}/mitre_by_year")
    return write_mitre_snapshot(spark, records, f"{out}/mitre_snapshot", as_of)


def write_mitre_snapshot(spark: SparkSession, records: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    flat = mitre_ops.flatten_records(records, keep=("path", "year"))
    partitions.write_dated(flat, root, "snapshot_date", as_of)
    written = partitions.read_dated(spark, root, "snapshot_date", as_of)
    partitions.require_rows(written, f"MITRE snapshot for {as_of}")
    return written.select(
        "path", "year", "Mitre_CVE_ID", "Mitre_Report_State", "Mitre_Date_Published", "Mitre_Date_Updated",
        "Mitre_Description", "Mitre_References", "Mitre_PacketStorm", "Mitre_version", "Mitre_vectorString",
    )


# --- reconciliation ------------------------------------------------------------

def catalog_outer_join(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return catalog.catalog_outer_join(nvd_snapshot(spark, tables_dir, as_of), mitre_flat(spark, tables_dir))


def catalog_reconcile(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    rec = catalog.catalog_reconcile(nvd_snapshot(spark, tables_dir, as_of), mitre_flat(spark, tables_dir))
    return rec.select("CVE_ID", "CVE_TrueUp_Missing", "has_nvd", "has_mitre", "mitre_path")


def catalog_gap_summary(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Reconciled ids per CVE year and missing-catalog label."""
    from vulnlens.plans.rescore import cve_year

    rec = catalog_reconcile(spark, tables_dir, as_of)
    return rec.groupBy(cve_year().alias("year"), "CVE_TrueUp_Missing").agg(F.count(F.lit(1)).alias("rows"))
