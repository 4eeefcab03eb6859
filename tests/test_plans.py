"""Physical plans: no Python evaluation in the report, one keyed reduction to reconcile, filters at the scans."""

import datetime as dt
import re

from vulnlens.plans import catalog_jobs, report_jobs

AS_OF = dt.date(2024, 3, 31)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_runs_without_python(spark, tiny):
    text = plan_text(report_jobs.report(spark, tiny, AS_OF)) + plan_text(report_jobs.enriched(spark, tiny, AS_OF))
    assert not any(node in text for node in PYTHON_NODES)


def test_reconcile_is_one_keyed_reduction_without_joins(spark, tiny):
    text = plan_text(report_jobs.enriched(spark, tiny, AS_OF))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    # The snapshot's keep-last and the reconciling aggregate are the only CVE-keyed exchanges.
    assert text.count("hashpartitioning(CVE_ID") == 1


def test_snapshot_filter_reaches_the_scan(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    text = plan_text(catalog_jobs.nvd_snapshot(spark, tiny, AS_OF))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    # From the newest full pull up to the run date.
    (pushed,) = re.findall(r"PushedFilters: (.*?)\]", text)
    assert "LessThan(pulled_at,2024-04-01T00:00)" in pushed and "GreaterThanOrEqual(pulled_at,2024-03-01T02:" in pushed
    assert text.count("Exchange hashpartitioning") == 1


def test_severity_counts_read_no_catalog_texts(spark, tiny, monkeypatch):
    seen = []
    monkeypatch.setattr(report_jobs, "materialize", lambda df: seen.append(df) or df)
    report_jobs.severity_counts(spark, tiny)
    text = plan_text(seen[0])
    schema = next(line for line in text.splitlines() if "nvd_records.parquet" in line)
    assert "vuln_status" in schema and "descriptions" not in schema and "configurations" not in schema
