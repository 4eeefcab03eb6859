"""End-to-end properties of the daily job over the smallest landed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vulnlens.operators import mitre as mitre_ops
from vulnlens.operators import snapshot as snap
from vulnlens.plans import catalog_jobs, inputs, report_jobs, rescore
from vulnlens.policy import AS_CODED_POLICY
from vulnlens.session import run_folder
from vulnlens.sources.landed import read_landed

AS_OF = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def daily(spark, tiny):
    out = run_folder(spark, "test-daily")
    report_jobs.daily_rescore(spark, tiny, AS_OF, out=out)
    full = spark.read.parquet(f"{out}/full_report")
    triage = spark.read.parquet(f"{out}/triage_report")
    return out, full, triage


def test_one_row_per_id_and_all_ids_present(spark, tiny, daily):
    _, full, triage = daily
    assert full.count() == full.select("CVE_ID").distinct().count()
    src = inputs.load_sources(spark, tiny)
    ids = snap.rebuild_snapshot(src.nvd, AS_OF).select(F.col("NVD_CVE_ID").alias("CVE_ID"))
    ids = ids.union(mitre_ops.flatten_records(mitre_ops.accepted_records(src.mitre_files)).select("Mitre_CVE_ID"))
    ids = ids.union(inputs.signal_rows(src, AS_OF).select("CVE_ID"))
    expected = {r.CVE_ID for r in ids.distinct().collect()}
    assert {r.CVE_ID for r in triage.select("CVE_ID").collect()} == expected


def test_triage_columns_and_signals(daily):
    _, full, triage = daily
    assert triage.drop("report_date").columns == list(rescore.TRIAGE_COLUMNS)
    signals = ["KEV", "Ransomware_Affiliation", "EPSS_Above_Threshold", "ExploitDB", "Metasploit_Module",
               "POC_In_Github", "Google_Project_Zero", "Nuclei", "Vulncheck_KEV", "PacketStorm"]
    bad = triage.where(" OR ".join(f"{c} IS NULL OR {c} NOT IN (0, 1)" for c in signals)).count()
    assert bad == 0
    total = triage.where(F.col("Sum_of_Flagging_Sources") != sum(F.col(c) for c in signals)).count()
    assert total == 0


def test_temporal_never_above_base(daily):
    _, full, _ = daily
    assert full.where("temporal_score > base_score").count() == 0
    versions = full.where("base_score IS NOT NULL").select("cvss_version_used").distinct().count()
    assert versions >= 3


def test_rerun_replaces_the_date(spark, tiny, daily):
    out, _, triage = daily
    before = sorted(triage.drop("report_date").collect())
    report_jobs.daily_rescore(spark, tiny, AS_OF, out=out)
    after = sorted(spark.read.parquet(f"{out}/triage_report").drop("report_date").collect())
    assert after == before


def test_advance_equals_rebuild(spark, tiny):
    nvd = read_landed(spark, tiny, "nvd_records")
    for day in (dt.date(2024, 3, 2), dt.date(2024, 3, 17), AS_OF):
        previous = snap.rebuild_snapshot(nvd, day - dt.timedelta(days=1))
        advanced = snap.advance_snapshot(previous, nvd, day)
        rebuilt = snap.rebuild_snapshot(nvd, day)
        cols = ["NVD_CVE_ID", "landing_id"]
        assert sorted(advanced.select(*cols).collect()) == sorted(rebuilt.select(*cols).collect())


def test_replay_matches_independent_rebuilds(spark, tiny):
    stats = {r.snapshot_date: r for r in catalog_jobs.replay_daily_refresh(spark, tiny).collect()}
    nvd = read_landed(spark, tiny, "nvd_records")
    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 15), AS_OF):
        assert stats[day].cves == snap.rebuild_snapshot(nvd, day).count()
        r = stats[day]
        assert r.inserted + r.replaced + r.unchanged == r.cves


def test_as_coded_never_assigns_official_fix(spark, tiny):
    coded = report_jobs.ruled(spark, tiny, AS_OF, AS_CODED_POLICY)
    assert coded.where(F.col("RL").isin("RL:O", "RL:OF")).count() == 0
    intended = report_jobs.ruled(spark, tiny, AS_OF)
    assert intended.where(F.col("RL").isin("RL:O", "RL:OF")).count() > 0


def test_severity_transitions_add_up(spark, tiny):
    moves = report_jobs.severity_transitions(spark, tiny).collect()
    counts = {(r.kind, r.severity): r.rows for r in report_jobs.severity_counts(spark, tiny).collect()}
    total = sum(r.rows for r in moves)
    assert total == sum(v for (k, _), v in counts.items() if k == "base")
    for sev in {r.base_severity for r in moves}:
        assert sum(r.rows for r in moves if r.base_severity == sev) == counts[("base", sev)]
