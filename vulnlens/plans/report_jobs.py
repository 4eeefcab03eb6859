"""Report jobs: the daily rescoring run, its reports and the views built on them."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.operators import catalog, rules
from vulnlens.operators import mitre as mitre_ops
from vulnlens.operators import snapshot as snap
from vulnlens.operators.severity_estimate import SEVERITIES, estimate_severity
from vulnlens.plans import catalog_jobs, feed_jobs, inputs, rescore, run
from vulnlens.policy import AS_CODED_POLICY, DEFAULT_POLICY, Policy
from vulnlens.session import materialize, run_folder
from vulnlens.sinks import partitions
from vulnlens.sources import feeds
from vulnlens.sources.landed import read_landed

log = logging.getLogger("vulnlens")


# --- lazy report plans (no writes) ---------------------------------------------

def enriched(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
             policy: Policy = DEFAULT_POLICY, signals: DataFrame | None = None) -> DataFrame:
    """The reconciled catalog with every feed attached, as one lazy plan; ``signals`` replaces the rows of the feeds."""
    src = inputs.load_sources(spark, tables_dir)
    as_of = run.resolve_as_of(src.nvd, as_of)
    snapshot = snap.rebuild_snapshot(src.nvd, as_of, policy)
    flat = mitre_ops.flatten_records(mitre_ops.accepted_records(src.mitre_files))
    return catalog.enrich_with_feeds(snapshot, flat, signals or inputs.signal_rows(src, as_of, policy), policy)


def ruled(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return rescore.apply_rules(enriched(spark, tables_dir, as_of, policy), policy)


def scoring_rows(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY,
                 also: tuple[str, ...] = (), src: inputs.Sources | None = None, signals: DataFrame | None = None) -> DataFrame:
    """The enriched catalog with no more columns than the rules read, and the catalog columns ``also``."""
    src = src or inputs.load_sources(spark, tables_dir)
    as_of = run.resolve_as_of(src.nvd, as_of)
    snapshot = snap.rebuild_snapshot(src.nvd, as_of, policy, (*rules.NVD_INPUTS, *(c for c in also if c.startswith("NVD_"))))
    flat = mitre_ops.flatten_records(mitre_ops.accepted_records(src.mitre_files)).select(
        "Mitre_CVE_ID", "path", *rules.MITRE_INPUTS, *(c for c in also if c.startswith("Mitre_")))
    return catalog.enrich_with_feeds(snapshot, flat, signals or inputs.signal_rows(src, as_of, policy), policy)


def scores(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
           policy: Policy = DEFAULT_POLICY, also: tuple[str, ...] = (), src: inputs.Sources | None = None) -> DataFrame:
    """``CVE_ID`` with base and temporal score and severity, and the columns ``also``; reads no other catalog texts.

    ``src`` replaces the landed tables.
    """
    rows = scoring_rows(spark, tables_dir, as_of, policy, also, src)
    vectors = materialize(rescore.apply_rules(rows, policy).select(*rescore.SCORED_COLUMNS, *also))
    return rescore.score(vectors, policy).select(
        "CVE_ID", "base_score", "base_severity", "temporal_score", "temporal_severity", *also)


def report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The full report (no snapshots written)."""
    as_of, signals = _signals(spark, tables_dir, as_of, policy)
    rows = enriched(spark, tables_dir, as_of, policy, signals)
    narrow = scoring_rows(spark, tables_dir, as_of, policy, signals=signals)
    return rescore.score_report(rows, narrow, policy).select(*rescore.FULL_COLUMNS)


def triage(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The triage report; of the catalog texts, only descriptions are read."""
    as_of, signals = _signals(spark, tables_dir, as_of, policy)
    rows = scoring_rows(spark, tables_dir, as_of, policy, ("NVD_Description", "Mitre_Description"), signals=signals)
    narrow = scoring_rows(spark, tables_dir, as_of, policy, signals=signals)
    return rescore.triage_view(rescore.score_report(rows, narrow, policy))


def _signals(spark: SparkSession, tables_dir: str, as_of: dt.date | None, policy: Policy) -> tuple[dt.date, DataFrame]:
    """The run date, and the rows of all feeds, written once for the two plans that read them."""
    src = inputs.load_sources(spark, tables_dir)
    as_of = run.resolve_as_of(src.nvd, as_of)
    return as_of, materialize(inputs.signal_rows(src, as_of, policy))


def enrich_with_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir).select(
        "CVE_ID", "CVE_TrueUp_Missing", "NVD_vectorString", "Mitre_vectorString", "KEV", "Ransomware_Affiliation",
        "ExploitDB", "Metasploit_Module", "POC_In_Github", "Google_Project_Zero", "Nuclei", "Vulncheck_KEV",
        "Mitre_PacketStorm", "EPSS", "EPSS_Above_Threshold",
    )


def catalog_gap_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir).select("CVE_ID", "CVE_TrueUp_Missing")


def effective_cvss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.effective_cvss(enriched(spark, tables_dir)).select(
        "CVE_ID", "cvss_vector_used", "cvss_version_used", "cvss_report_confidence", "cvss_has_reference"
    )


def count_flagging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    counted = rules.count_flagging_sources(enriched(spark, tables_dir))
    return counted.select("CVE_ID", *DEFAULT_POLICY.signals, "Sum_of_Flagging_Sources")


def strip_temporal_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = rules.effective_cvss(enriched(spark, tables_dir))
    return df.select("CVE_ID", "cvss_vector_used",
                     rules.strip_temporal_metrics(F.col("cvss_vector_used")).alias("stripped_vector"))


def exploit_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ruled(spark, tables_dir)
    return df.select("CVE_ID", "cvss_version_used", "Sum_of_Flagging_Sources", "E")


def exploit_maturity_v4(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ruled(spark, tables_dir)
    return df.select("CVE_ID", "cvss_version_used", "Sum_of_Flagging_Sources", F.col("E_v4").alias("E"))


def remediation_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ruled(spark, tables_dir).select("CVE_ID", "RL")


def report_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ruled(spark, tables_dir).select("CVE_ID", "RC")


def temporal_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ruled(spark, tables_dir).select("CVE_ID", "exploit_maturity", "temporal_vector")


def legacy_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = rules.legacy_policy(rules.effective_cvss(enriched(spark, tables_dir)))
    return df.select("CVE_ID", "legacy_level", "legacy_E")


def cvss_vector_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from vulnlens.functions import cvss

    df = ruled(spark, tables_dir).select("CVE_ID", "stripped_vector", "cvss_version_used")
    df = cvss.with_vector_audit(df, "stripped_vector", "cvss_version_used", "reason")
    return df.withColumn("scorable", F.col("reason").isNull())


def score_mixed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores(spark, tables_dir)


def triage_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage(spark, tables_dir)


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rescore.severity_counts(scores(spark, tables_dir))


def severity_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rescore.severity_shift(scores(spark, tables_dir)).select("severity", "before", "after", "pct_change")


def severity_shift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    rep = scores(spark, tables_dir).withColumn("year", rescore.cve_year())
    return rescore.severity_shift(rep, by=("year",)).select("year", "severity", "before", "after", "pct_change")


def severity_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many CVEs move from each base severity to each temporal severity (NULL is its own group)."""
    rep = scores(spark, tables_dir)
    return rep.groupBy("base_severity", "temporal_severity").agg(F.count(F.lit(1)).alias("rows"))


def source_contribution(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per exploit signal, the CVEs that it flags, flags alone, and that would score differently without it.

    The rules only count the signals, so a CVE without any one of its signals scores
    like one with one signal less, whichever that is.
    """
    counted = rules.count_flagging_sources(rules.effective_cvss(scoring_rows(spark, tables_dir, as_of, policy), policy), policy)
    ruled_rows = rules.temporal_rules(counted, policy).withColumn("with_all", F.col("temporal_vector"))
    less = rules.temporal_rules(ruled_rows.withColumn("Sum_of_Flagging_Sources", F.greatest(F.col("Sum_of_Flagging_Sources") - 1, F.lit(0))), policy)
    rows = materialize(less.withColumn("without_one", F.col("temporal_vector")).select(
        "CVE_ID", "stripped_vector", "cvss_version_used", "with_all", "without_one", *policy.signals))
    full = rescore.score(rows.withColumn("temporal_vector", F.col("with_all")), policy).withColumnsRenamed(
        {"temporal_score": "full_score", "temporal_severity": "full_severity"}).drop("temporal_vector", "base_score", "base_severity")
    both = rescore.score(full.withColumn("temporal_vector", F.col("without_one")), policy)

    flags = {name: F.col(name) == 1 for name in policy.signals}
    alone = sum((F.col(name) for name in policy.signals), F.lit(0)) == 1
    changed = {"score_changed": ~F.col("full_score").eqNullSafe(F.col("temporal_score")),
               "severity_changed": ~F.col("full_severity").eqNullSafe(F.col("temporal_severity"))}
    counts = both.agg(*[F.struct(
        F.lit(name).alias("signal"), F.count_if(flag).alias("flagged"), F.count_if(flag & alone).alias("flagged_alone"),
        *[F.count_if(flag & differs).alias(column) for column, differs in changed.items()]).alias(name) for name, flag in flags.items()])
    return counts.select(F.inline(F.array(*policy.signals)))


def estimate_missing_severity(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each CVE's base severity and, from its description, an estimate for those that no catalog scores."""
    described = scores(spark, tables_dir, as_of, also=("NVD_Description", "Mitre_Description"))
    text = F.when(F.col("NVD_Description").rlike(r"\S"), F.col("NVD_Description")).otherwise(F.col("Mitre_Description"))
    rows = described.select("CVE_ID", text.alias("text"), F.col("base_severity").alias("severity"))
    return estimate_severity(rows, "CVE_ID").select("CVE_ID", F.col("severity").alias("known_severity"), F.col("estimated").alias("estimated_severity"))


def _day(text: str) -> F.Column:
    """The date that a text begins with, if it is a valid one."""
    first = F.substring(text, 1, 10)
    return F.when(first.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), first.try_cast("date"))


def exploit_lead_time(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Days from a CVE's publication to its first public exploit and to its first known exploitation."""
    src = inputs.load_sources(spark, tables_dir)
    snapshot = snap.rebuild_snapshot(src.nvd, run.resolve_as_of(src.nvd, as_of), columns=("NVD_Date_Published",))
    flat = mitre_ops.flatten_records(mitre_ops.accepted_records(src.mitre_files)).select("Mitre_CVE_ID", "path", "Mitre_Date_Published")
    listed = catalog.catalog_reconcile(snapshot, flat).select(
        "CVE_ID", F.coalesce(_day("NVD_Date_Published"), _day("Mitre_Date_Published")).alias("published"))
    exploits = feeds.exploitdb_ids(src.exploitdb, keep=("date_published",)).select("CVE_ID", _day("date_published").alias("exploit_date"))
    exploited = feeds.kev_ids(src.kev, keep=("date_added",)).select("CVE_ID", "date_added").unionByName(
        feeds.vulncheck_ids(src.vulncheck, keep=("date_added",)).select("CVE_ID", "date_added")).select("CVE_ID", _day("date_added").alias("exploited_date"))
    dates = ["published", "exploit_date", "exploited_date"]
    stacked = listed.unionByName(exploits, allowMissingColumns=True).unionByName(exploited, allowMissingColumns=True)
    return stacked.groupBy("CVE_ID").agg(*[F.min(d).alias(d) for d in dates]).where(
        "published IS NOT NULL AND (exploit_date IS NOT NULL OR exploited_date IS NOT NULL)").select(
        "CVE_ID", *dates, F.datediff("exploit_date", "published").alias("days_to_exploit"),
        F.datediff("exploited_date", "published").alias("days_to_exploited"))


# --- the daily run ---------------------------------------------------------------

def run_daily(spark: SparkSession, tables_dir: str, as_of: dt.date, out: str,
              policy: Policy = DEFAULT_POLICY) -> dict[str, str]:
    """The whole daily job for ``as_of``; returns the paths it wrote.

    1. MITRE file audit, then the accepted records (parsed once) compacted
       by year and flattened into the dated MITRE snapshot.
    2. NVD refresh: yesterday's snapshot plus today's pulls, or a rebuild.
    3. Feed health over all ten sources; any empty source fails the run.
    4. The full report, computed once, written; the triage report is
       projected from what was written, so both writes share one computation.
    5. Base and temporal severity counts are logged.

    Every output is a dated partition replaced on rerun.
    """
    src = inputs.load_sources(spark, tables_dir)
    paths = {
        "mitre_audit": f"{out}/mitre_audit",
        "mitre_by_year": f"{out}/mitre_by_year",
        "mitre_snapshot": f"{out}/mitre_snapshot",
        "nvd_snapshot": f"{out}/nvd_snapshot",
        "feed_health": f"{out}/feed_health",
        "full_report": f"{out}/full_report",
        "triage_report": f"{out}/triage_report",
    }
    partitions.write_dated(mitre_ops.validate_files(src.mitre_files), paths["mitre_audit"], "audit_date", as_of)
    # Parsed once; the compaction and the snapshot both read the checkpointed records.
    records = materialize(mitre_ops.accepted_records(src.mitre_files))
    catalog_jobs.compact_by_year(records, paths["mitre_by_year"])
    catalog_jobs.write_mitre_snapshot(spark, records, paths["mitre_snapshot"], as_of)
    mitre_flat = partitions.read_dated(spark, paths["mitre_snapshot"], "snapshot_date", as_of)
    nvd_snapshot = catalog_jobs.refresh_catalog(spark, src.nvd, paths["nvd_snapshot"], as_of, policy)

    health = feed_jobs.feed_health_table(
        spark, src, as_of,
        nvd_ids=nvd_snapshot.select(F.col("NVD_CVE_ID").alias("CVE_ID")),
        mitre_ids=mitre_flat.select(F.col("Mitre_CVE_ID").alias("CVE_ID")),
    )
    feed_jobs.check_health(spark, health, paths["feed_health"], as_of)

    signals = materialize(inputs.signal_rows(src, as_of, policy))
    narrow = catalog.enrich_with_feeds(nvd_snapshot.select("NVD_CVE_ID", "landing_id", *rules.NVD_INPUTS),
                                       mitre_flat.select("Mitre_CVE_ID", "path", *rules.MITRE_INPUTS), signals, policy)
    full = rescore.score_report(catalog.enrich_with_feeds(nvd_snapshot, mitre_flat, signals, policy), narrow, policy).select(
        *rescore.FULL_COLUMNS)
    partitions.write_dated(full, paths["full_report"], "report_date", as_of)
    written = partitions.read_dated(spark, paths["full_report"], "report_date", as_of)
    partitions.write_dated(rescore.triage_view(written), paths["triage_report"], "report_date", as_of)

    for row in rescore.severity_counts(written).orderBy("kind", F.desc("rows")).collect():
        log.info("%s severity %s: %d", row["kind"], row["severity"], row["rows"])
    return paths


def daily_rescore(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                  out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run the daily job and return the triage report it wrote, read back."""
    as_of = run.resolve_as_of(read_landed(spark, tables_dir, "nvd_records"), as_of)
    paths = run_daily(spark, tables_dir, as_of, out or run_folder(spark, "daily"), policy)
    return partitions.read_dated(spark, paths["triage_report"], "report_date", as_of).select(*rescore.TRIAGE_COLUMNS)


def rescore_as_coded(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The triage rows under the historical behaviour, defects included, beside the default scores."""
    coded = triage(spark, tables_dir, as_of, AS_CODED_POLICY)
    intended = scores(spark, tables_dir, as_of, DEFAULT_POLICY).select(
        "CVE_ID",
        F.col("temporal_score").alias("intended_temporal_score"),
        F.col("temporal_severity").alias("intended_temporal_severity"),
    )
    return coded.join(intended, "CVE_ID", "left")


def publish_reports(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                    out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the dated full and triage reports and return the triage report read back.

    The full report is computed once and written; the triage report is
    projected from the written copy. Formats that cannot hold nested values
    (CSV) get them as JSON text. Rewriting a date replaces only that date.
    """
    as_of = run.resolve_as_of(read_landed(spark, tables_dir, "nvd_records"), as_of)
    root = out or run_folder(spark, "reports")
    full = report(spark, tables_dir, as_of)
    options = {}
    if fmt == "csv":
        nested = [f.name for f in full.schema.fields if f.dataType.typeName() in ("array", "map", "struct")]
        full = full.withColumns({c: F.to_json(c) for c in nested})
        options = {
            "header": "true", "escape": '"', "multiLine": "true", "nullValue": "\\N",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        }
    full_schema = full.schema.add("report_date", "date")
    partitions.write_dated(full, f"{root}/full_report", "report_date", as_of, fmt=fmt, options=options)
    written = partitions.read_dated(spark, f"{root}/full_report", "report_date", as_of, fmt=fmt,
                                    schema=full_schema, options=options)
    triage = rescore.triage_view(written)
    triage_schema = triage.schema.add("report_date", "date")
    partitions.write_dated(triage, f"{root}/triage_report", "report_date", as_of, fmt=fmt, options=options)
    back = partitions.read_dated(spark, f"{root}/triage_report", "report_date", as_of, fmt=fmt,
                                 schema=triage_schema, options=options)
    return back.select(*rescore.TRIAGE_COLUMNS)


def rescore_diff(spark: SparkSession, tables_dir: str, before: dt.date | None = None, after: dt.date | None = None) -> DataFrame:
    """How each CVE's temporal severity changed between the runs of two dates, each with the feeds as they were then.

    By default, the last run with stored feed downloads and the run of the day before.
    """
    if after is None:
        after = read_landed(spark, tables_dir, "feed_downloads").agg(F.max("run_date")).first()[0]
        if after is None:
            raise RuntimeError("no feed download has landed")
    before = before or after - dt.timedelta(days=1)

    def run_of(day: dt.date, name: str) -> DataFrame:
        table = scores(spark, tables_dir, day, src=inputs.sources_as_of(spark, tables_dir, day))
        return table.select("CVE_ID", F.col("temporal_severity").alias(f"severity_{name}"), F.col("temporal_score").alias(f"score_{name}"),
                            F.lit(True).alias(f"in_{name}"))

    old, new = [F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col(f"severity_{name}")) for name in ("before", "after")]
    change = (F.when(F.col("in_before").isNull(), "new").when(F.col("in_after").isNull(), "gone").when(new > old, "up").when(new < old, "down")
              .when(old.isNull() & new.isNotNull(), "scored").when(old.isNotNull() & new.isNull(), "unscored").otherwise("same"))
    return run_of(before, "before").join(run_of(after, "after"), "CVE_ID", "full").select(
        "CVE_ID", "severity_before", "severity_after", "score_before", "score_after", change.alias("change"))


# --- look-ups ------------------------------------------------------------------

def normalised_id(column: str) -> F.Column:
    """Typed id with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def lookup_cves(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Ransomware use and probability of each watched id, and whether either feed knows it."""
    epss_rows = read_landed(spark, tables_dir, "epss_scores")
    ids = read_landed(spark, tables_dir, "watchlist").select(normalised_id("cve_text").alias("CVE_ID")).distinct()
    kev = feeds.feed_kev(read_landed(spark, tables_dir, "kev_entries")).select("CVE_ID", "Ransomware_Affiliation", "KEV")
    epss = feeds.feed_epss(epss_rows, run.scored_day(epss_rows, day)).select("CVE_ID", "EPSS", "data_date")
    joined = ids.join(kev, "CVE_ID", "left").join(epss, "CVE_ID", "left")
    return joined.select(
        "CVE_ID", "Ransomware_Affiliation", "EPSS",
        (F.col("KEV").isNotNull() | F.col("data_date").isNotNull()).alias("found"),
    )


def watchlist_triage(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per watchlist row, the current triage verdict of the id it follows."""
    watch = read_landed(spark, tables_dir, "watchlist").withColumn("CVE_ID", normalised_id("cve_text"))
    followed = ruled(spark, tables_dir, as_of).join(watch.select("CVE_ID").distinct(), "CVE_ID", "left_semi").select(
        *rescore.SCORED_COLUMNS, "KEV", "EPSS")
    triage = rescore.score(materialize(followed)).select(
        "CVE_ID", "base_severity", "temporal_severity", "temporal_score", "KEV", "EPSS"
    ).withColumn("__found", F.lit(True))
    joined = watch.join(triage, "CVE_ID", "left")
    return joined.select(
        "watch_id", "team", "cve_text", "CVE_ID", F.coalesce("__found", F.lit(False)).alias("found"),
        "base_severity", "temporal_severity", "temporal_score", "KEV", "EPSS",
    )
