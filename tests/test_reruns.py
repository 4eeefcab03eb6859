"""Reruns replace their output, streams read tables that are folders, and reports read back unchanged."""

import datetime as dt
import os

import pytest

from vulnlens.plans import catalog_jobs, feed_jobs, report_jobs
from vulnlens.policy import Policy
from vulnlens.sources.landed import read_landed

DAY = dt.date(2024, 3, 31)


def test_an_emptied_source_fails_the_rerun(spark, tiny, tmp_path):
    nvd = read_landed(spark, tiny, "nvd_records")
    assert catalog_jobs.refresh_catalog(spark, nvd, f"{tmp_path}/nvd", DAY).count() > 0
    with pytest.raises(RuntimeError, match="empty"):
        catalog_jobs.refresh_catalog(spark, nvd.limit(0), f"{tmp_path}/nvd", DAY)


def test_a_year_that_is_gone_is_dropped(spark, tiny, tmp_path):
    records = catalog_jobs.mitre_records(spark, tiny)
    years = {r.year for r in catalog_jobs.compact_by_year(records, f"{tmp_path}/years").collect()}
    left = catalog_jobs.compact_by_year(records.where("year = 2024"), f"{tmp_path}/years").collect()
    assert len(years) > 1 and len(left) == 1
    assert catalog_jobs.compact_by_year(records.limit(0), f"{tmp_path}/years").count() == 0


def test_probability_queries_need_their_own_table_only(spark, tiny, tmp_path):
    read_landed(spark, tiny, "epss_scores").write.parquet(f"{tmp_path}/epss_scores.parquet")
    for query in (feed_jobs.feed_epss, feed_jobs.epss_threshold, feed_jobs.latest_epss_partition):
        assert query(spark, str(tmp_path)).count() == query(spark, tiny).count() > 0


def test_csv_reports_equal_parquet_reports(spark, tiny):
    def rows(fmt):
        return sorted(map(repr, report_jobs.publish_reports(spark, tiny, fmt=fmt).collect()))

    assert rows("csv") == rows("parquet")


def test_the_policy_sets_the_probability_threshold(spark, tiny):
    def above(threshold):
        table = report_jobs.report(spark, tiny, DAY, Policy(epss_threshold=threshold))
        return table.where("EPSS_Above_Threshold = 1").count()

    assert above(0.0) > above(0.4) > above(1.1) == 0
