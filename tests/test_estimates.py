"""Estimates and summaries checked against brute-force answers over the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from vulnlens.plans import catalog_jobs, feed_jobs, inputs, report_jobs
from vulnlens.sources.landed import read_landed


def test_distinct_estimates_within_two_percent(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    approx = {r.feed: r.approx_ids for r in feed_jobs.approx_distinct_flagged_cves(spark, sf).collect()}
    src = inputs.load_sources(spark, sf)
    import datetime as dt

    exact = {f: df.select("CVE_ID").distinct().count() for f, df in inputs.feed_id_frames(src, dt.date(2024, 3, 31)).items()}
    exact["epss"] = src.epss.select("cve").distinct().count()
    assert set(approx) == set(exact)
    for feed, n in exact.items():
        assert abs(approx[feed] - n) <= 0.02 * n, feed


def test_deciles_within_rank_error(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    got = feed_jobs.approx_epss_quantiles(spark, sf).collect()
    values = {}
    for r in read_landed(spark, sf, "epss_scores").groupBy("cve", "data_date").agg(F.max("epss").alias("e")).collect():
        values.setdefault(r.data_date, []).append(r.e)
    for row in got:
        xs = sorted(values[row.data_date])
        n = len(xs)
        low = sum(1 for x in xs if x < row.value) + 1
        high = sum(1 for x in xs if x <= row.value)
        target = row.q * n
        assert low - 0.01 * n <= target or high + 0.01 * n >= target
        assert min(abs(r - target) for r in range(low, high + 1)) <= 0.01 * n + 1, (row.data_date, row.q)
    by_day = {}
    for row in sorted(got, key=lambda r: (r.data_date, r.q)):
        by_day.setdefault(row.data_date, []).append(row.value)
    assert all(vals == sorted(vals) and len(vals) == 9 for vals in by_day.values())


def test_summaries_add_up(spark, tiny):
    rec = catalog_jobs.catalog_reconcile(spark, tiny).count()
    gaps = catalog_jobs.catalog_gap_summary(spark, tiny).agg(F.sum("rows")).first()[0]
    assert gaps == rec
    shift = report_jobs.severity_shift_report(spark, tiny).collect()
    total = report_jobs.report(spark, tiny).count()
    assert sum(r.before for r in shift) == total and sum(r.after for r in shift) == total
    by_year = report_jobs.severity_shift_by_year(spark, tiny).agg(F.sum("before"), F.sum("after")).first()
    assert tuple(by_year) == (total, total)
