"""Feed jobs: per-feed ids, the combined signal table, feed health and estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlens.plans import inputs, run
from vulnlens.policy import DEFAULT_POLICY, Policy
from vulnlens.session import run_folder
from vulnlens.sinks import partitions
from vulnlens.sources import feeds
from vulnlens.sources.landed import read_landed


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_landed(spark, tables_dir, name)


def _as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | None) -> dt.date:
    return run.resolve_as_of(_t(spark, tables_dir, "nvd_records"), as_of)


def feed_kev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_kev(_t(spark, tables_dir, "kev_entries"))


def feed_epss(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    epss = _t(spark, tables_dir, "epss_scores")
    return feeds.feed_epss(epss, run.scored_day(epss, day))


def feed_exploitdb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.distinct_flag(feeds.exploitdb_ids(_t(spark, tables_dir, "exploitdb_rows")), "ExploitDB")


def feed_metasploit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.distinct_flag(feeds.metasploit_ids(_t(spark, tables_dir, "msf_modules")), "Metasploit_Module")


def feed_github_poc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.distinct_flag(feeds.github_poc_ids(_t(spark, tables_dir, "poc_files")), "POC_In_Github")


def feed_project_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.distinct_flag(feeds.project_zero_ids(_t(spark, tables_dir, "rca_tree")), "Google_Project_Zero")


def feed_nuclei(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.distinct_flag(feeds.nuclei_ids(_t(spark, tables_dir, "nuclei_templates")), "Nuclei")


def feed_vulncheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.distinct_flag(feeds.vulncheck_ids(_t(spark, tables_dir, "vulncheck_kev")), "Vulncheck_KEV")


def latest_epss_partition(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                          max_age: int = 1) -> DataFrame:
    """The run date's EPSS rows, or the previous day's when the run date's file is missing.

    By default this checks the morning after the latest run, when that
    day's probability file may not have landed yet. Fails when no date
    within ``max_age`` days has rows.
    """
    if as_of is None:
        as_of = run.scored_day(_t(spark, tables_dir, "epss_scores"), None) + dt.timedelta(days=1)
    rows = feeds.latest_dated_partition(_t(spark, tables_dir, "epss_scores"), as_of, max_age)
    partitions.require_rows(rows, f"EPSS data within {max_age} day(s) of {as_of}")
    return rows.select("cve", "data_date", "epss", "percentile")


def epss_threshold(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    epss = _t(spark, tables_dir, "epss_scores")
    return feeds.epss_threshold(feeds.epss_day(epss, run.scored_day(epss, day)), policy)


def distinct_feed_ids(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """(feed, CVE_ID) for every id a feed names; EPSS ids of the run date."""
    src = inputs.load_sources(spark, tables_dir)
    as_of = run.scored_day(src.epss, as_of)
    frames = inputs.feed_id_frames(src, as_of, max_age=0)
    stacked = None
    for frame in frames.values():
        stacked = frame if stacked is None else stacked.unionByName(frame)
    return stacked.distinct()


def exploit_feeds_load(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                       out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The signal table of the eight feeds; writes the feed health first and fails on an empty feed."""
    src = inputs.load_sources(spark, tables_dir)
    as_of = run.scored_day(src.epss, as_of)
    health = feed_health_table(spark, src, as_of, include_catalogs=False)
    check_health(spark, health, f"{out or run_folder(spark, 'feeds')}/feed_health", as_of)
    return inputs.exploit_feeds(src, as_of, policy)


def feed_health_table(spark: SparkSession, src: inputs.Sources, as_of: dt.date, include_catalogs: bool = True,
                      nvd_ids: DataFrame | None = None, mitre_ids: DataFrame | None = None) -> DataFrame:
    """Per source: distinct ids, data date, is_empty and is_current (one row even when empty).

    Ids of all sources are stacked and counted with two small aggregations;
    the fixed list of sources (ten rows) is joined on so an empty source
    still gets its row.
    """
    from vulnlens.operators import mitre as mitre_ops
    from vulnlens.operators import snapshot as snap

    frames = inputs.feed_id_frames(src, as_of)
    names = list(frames)
    if include_catalogs:
        if nvd_ids is None:
            nvd_ids = snap.rebuild_snapshot(src.nvd, as_of).select(F.col("NVD_CVE_ID").alias("CVE_ID"))
        if mitre_ids is None:
            flat = mitre_ops.flatten_records(mitre_ops.accepted_records(src.mitre_files))
            mitre_ids = flat.select(F.col("Mitre_CVE_ID").alias("CVE_ID"))
        frames = {"nvd": nvd_ids.select(F.lit("nvd").alias("feed"), "CVE_ID"),
                  "mitre": mitre_ids.select(F.lit("mitre").alias("feed"), "CVE_ID"), **frames}
        names = ["nvd", "mitre", *names]
    stacked = None
    for frame in frames.values():
        stacked = frame if stacked is None else stacked.unionByName(frame)
    counts = stacked.select("feed", "CVE_ID").distinct().groupBy("feed").agg(F.count(F.lit(1)).alias("ids"))

    dates = [
        src.kev.select(F.lit("kev").alias("feed"), F.expr("try_to_date(translate(catalog_version, '.', '-'))").alias("d")),
        feeds.chosen_epss_date(src.epss, as_of).select(F.lit("epss").alias("feed"), F.col("chosen_date").alias("d")),
    ]
    if include_catalogs:
        dates += [
            src.nvd.select(F.lit("nvd").alias("feed"), F.to_date("pulled_at").alias("d")),
            src.mitre_files.select(F.lit("mitre").alias("feed"), F.to_date("modified_at").alias("d")),
        ]
    stacked_dates = dates[0]
    for frame in dates[1:]:
        stacked_dates = stacked_dates.unionByName(frame)
    latest = stacked_dates.groupBy("feed").agg(F.max("d").alias("data_date"))

    listed = spark.createDataFrame([(n,) for n in names], "feed string")
    table = (
        listed.join(F.broadcast(counts), "feed", "left")
        .join(F.broadcast(latest), "feed", "left")
        .select(
            F.col("feed").alias("source"),
            F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
            F.when(F.col("feed").isin("kev", "epss", "nvd", "mitre"), F.col("data_date"))
            .otherwise(F.lit(as_of)).alias("data_date"),
        )
    )
    return table.withColumns({
        "is_empty": F.col("ids") == 0,
        "is_current": F.coalesce(F.col("data_date") == F.lit(as_of), F.lit(False)),
    })


def check_health(spark: SparkSession, health: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Write the health table for ``as_of``, read it back, and fail if any source is empty."""
    partitions.write_dated(health, root, "run_date", as_of)
    written = partitions.read_dated(spark, root, "run_date", as_of).drop("run_date")
    empty = [r["source"] for r in written.where(F.col("is_empty")).select("source").collect()]
    if empty:
        raise RuntimeError(f"empty source(s) for {as_of}: {', '.join(sorted(empty))}")
    return written


def feed_health(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                out: str | None = None) -> DataFrame:
    """Health of all ten sources for ``as_of``; written, then checked (fails on an empty one)."""
    src = inputs.load_sources(spark, tables_dir)
    as_of = _as_of(spark, tables_dir, as_of)
    health = feed_health_table(spark, src, as_of)
    return check_health(spark, health, f"{out or run_folder(spark, 'health')}/feed_health", as_of).select(
        "source", "ids", "data_date", "is_empty", "is_current"
    )


def approx_distinct_flagged_cves(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct ids per feed (HyperLogLog++, relative error ``rsd``); EPSS over all dates."""
    src = inputs.load_sources(spark, tables_dir)
    frames = inputs.feed_id_frames(src, dt.date.max, max_age=0)
    frames["epss"] = src.epss.select(F.lit("epss").alias("feed"), F.col("cve").alias("CVE_ID"))
    stacked = None
    for frame in frames.values():
        stacked = frame if stacked is None else stacked.unionByName(frame)
    return stacked.groupBy("feed").agg(F.approx_count_distinct("CVE_ID", rsd).cast("double").alias("approx_ids"))


def approx_epss_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of epss per data_date (rank error about 1/accuracy of the rows)."""
    epss = _t(spark, tables_dir, "epss_scores")
    rows = epss.groupBy("cve", "data_date").agg(F.max("epss").alias("epss"))
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_day = rows.groupBy("data_date").agg(F.percentile_approx("epss", qs, accuracy).alias("values"))
    return per_day.select(
        "data_date", F.posexplode("values").alias("i", "value")
    ).select("data_date", ((F.col("i") + 1) / F.lit(10.0)).alias("q"), "value")


def epss_day_over_day(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per cve on both of the last two days: before, after, delta and threshold crossing."""
    epss = _t(spark, tables_dir, "epss_scores")
    after_day = run.scored_day(epss, as_of)
    before_day = after_day - dt.timedelta(days=1)
    pivot = (
        epss.where(F.col("data_date").isin(before_day, after_day))
        .groupBy("cve")
        .agg(
            F.max(F.when(F.col("data_date") == F.lit(before_day), F.col("epss"))).alias("epss_before"),
            F.max(F.when(F.col("data_date") == F.lit(after_day), F.col("epss"))).alias("epss_after"),
        )
        .where(F.col("epss_before").isNotNull() & F.col("epss_after").isNotNull())
    )
    t = F.lit(policy.epss_threshold)
    return pivot.select(
        "cve", "epss_before", "epss_after", (F.col("epss_after") - F.col("epss_before")).alias("delta"),
        F.when((F.col("epss_before") < t) & (F.col("epss_after") >= t), "up")
        .when((F.col("epss_after") < t) & (F.col("epss_before") >= t), "down")
        .otherwise("none").alias("crossed"),
    )
