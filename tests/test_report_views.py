"""Views on the report by value: what each signal adds, estimated severities, and days to exploitation."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vulnlens.operators import rules
from vulnlens.operators.severity_estimate import estimate_severity
from vulnlens.plans import catalog_jobs, report_jobs, rescore
from vulnlens.policy import SIGNALS
from vulnlens.sources.landed import read_landed


def test_source_contribution_equals_scoring_without_each_signal(spark, data_root):
    tables = f"{data_root}/sf0.01"
    enriched = report_jobs.scoring_rows(spark, tables).persist()

    def scored(rows):
        table = rescore.apply_rules(rows).select(*rescore.SCORED_COLUMNS)
        return {r.CVE_ID: (r.temporal_score, r.temporal_severity) for r in rescore.score(table).collect()}

    flags = {r.CVE_ID: r for r in rules.count_flagging_sources(enriched).collect()}
    full, expected = scored(enriched), {}
    for signal in ("KEV", "EPSS_Above_Threshold", "Mitre_PacketStorm"):
        without = scored(enriched.withColumn(signal, F.lit(0)))
        mine = [c for c, r in flags.items() if r[signal] == 1]
        expected[signal] = (len(mine), sum(flags[c].Sum_of_Flagging_Sources == 1 for c in mine),
                            sum(full[c][0] != without[c][0] for c in full), sum(full[c][1] != without[c][1] for c in full))
    found = {r.signal: tuple(r)[1:] for r in report_jobs.source_contribution(spark, tables).collect()}
    assert list(found) == list(SIGNALS) and {s: found[s] for s in expected} == expected and found["KEV"][2] > 0


def test_estimates_follow_telling_words_only(spark):
    rng = random.Random(7)
    severities = ["HIGH"] * 5 + ["LOW"] * 3 + ["CRITICAL"] * 2
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(3000):
        severity = rng.choice(severities)
        text = " ".join(rng.choices(words, k=25)) + (f" Tell-{severity}!" if i < 1500 else "")
        rows.append((i, text, severity if i % 10 else None))
    odd = [(5000, None, "LOW"), (5001, " \n", "LOW"), (5002, "!?", None), (5003, "new words only", None)]
    found = {r.id: r for r in estimate_severity(spark.createDataFrame(rows + odd, "id long, text string, severity string"), "id").collect()}
    assert len(found) == 3004 and [found[i].estimated for i in range(5000, 5004)] == [None, None, "HIGH", "HIGH"]
    assert all(found[i].estimated.lower() == text.split("Tell-")[1][:-1].lower() for i, text, _ in rows[:1500])
    assert Counter(found[i].estimated for i in range(1500, 3000))["HIGH"] > 1450


def test_a_text_needs_another_one_of_known_severity(spark):
    def estimates(*rows):
        table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, text string, severity string")
        return [r.estimated for r in estimate_severity(table, "id").orderBy("id").collect()]

    assert estimates(("a", "LOW"), ("b", None), (None, "HIGH")) == [None, "LOW", None]
    assert estimates(("a", "LOW"), ("a", "HIGH")) == ["HIGH", "LOW"]


def test_estimated_severities_of_the_report(spark, data_root):
    rows = report_jobs.estimate_missing_severity(spark, f"{data_root}/sf0.01").collect()
    both = [(r.known_severity, r.estimated_severity) for r in rows if r.known_severity and r.estimated_severity]
    commonest = Counter(k for k, _ in both).most_common(1)[0][1]
    assert sum(k == e for k, e in both) >= commonest - 0.05 * len(both) and any(r.estimated_severity and not r.known_severity for r in rows)


def day(text):
    try:
        return dt.date.fromisoformat(text[:10]) if text and len(text) >= 10 and text[4] == "-" else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exploit_lead_time(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    nvd = {r.NVD_CVE_ID: r.NVD_Date_Published for r in catalog_jobs.nvd_snapshot(spark, tables).collect()}
    mitre = {}
    for r in catalog_jobs.mitre_flat(spark, tables).orderBy("path").collect():
        mitre.setdefault(r.Mitre_CVE_ID, r.Mitre_Date_Published)
    exploits, exploited = {}, {}
    for r in read_landed(spark, tables, "exploitdb_rows").select(F.regexp_substr("codes", F.lit(r"CVE-\d{4}-\d{4,7}")).alias("i"), "date_published").collect():
        exploits.setdefault(r.i, []).append(day(r.date_published))
    for r in read_landed(spark, tables, "kev_entries").collect():
        exploited.setdefault(r.cve_id, []).append(day(r.date_added))
    for r in read_landed(spark, tables, "vulncheck_kev").collect():
        for i in r.cve or []:
            exploited.setdefault(i, []).append(day(r.date_added))
    expected = {}
    for i in nvd.keys() | mitre.keys():
        published = day(nvd.get(i)) or day(mitre.get(i))
        first = [min((d for d in dates.get(i, []) if d), default=None) for dates in (exploits, exploited)]
        if published and any(first):
            expected[i] = (published, *first, *[d and (d - published).days for d in first])
    found = {r.CVE_ID: tuple(r)[1:] for r in report_jobs.exploit_lead_time(spark, tables).collect()}
    assert found == expected and found
