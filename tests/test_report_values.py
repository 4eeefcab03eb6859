"""Report views and temporal grids by value, from the published weights and the landed rows."""

import datetime as dt
import math
from fractions import Fraction

import pytest

from vulnlens.plans import feed_jobs, report_jobs
from vulnlens.sources.landed import read_landed

AS_OF = dt.date(2024, 3, 31)
# Percent weights of exploitability, remediation level and report confidence, as the standards publish them.
V2 = {"E": {"U": 85, "POC": 90, "F": 95, "H": 100}, "RL": {"OF": 87, "TF": 90, "W": 95, "U": 100}, "RC": {"UC": 90, "UR": 95, "C": 100}}
V3 = {"E": {"U": 91, "P": 94, "F": 97, "H": 100}, "RL": {"O": 95, "T": 96, "W": 97, "U": 100}, "RC": {"U": 92, "R": 96, "C": 100}}


def temporal(version, base, e, rl, rc):
    """The temporal score in tenths: v2 rounds half up, v3 rounds up."""
    weights = V2 if version == 2 else V3
    tenths = Fraction(round(base * 10)) * weights["E"][e] * weights["RL"][rl] * weights["RC"][rc] / 100**3
    return math.floor(tenths + Fraction(1, 2)) if version == 2 else math.ceil(tenths)


def severity(version, tenths):
    if version == 2:
        return "LOW" if tenths < 40 else "MEDIUM" if tenths < 70 else "HIGH"
    return "NONE" if tenths == 0 else "LOW" if tenths < 40 else "MEDIUM" if tenths < 70 else "HIGH" if tenths < 90 else "CRITICAL"


def test_historical_scores_follow_their_vectors(spark, tiny):
    """Each row's temporal score is that of the vector beside it; the intended one is the default report's."""
    default = {r.CVE_ID: (r.temporal_score, r.temporal_severity) for r in report_jobs.triage_view(spark, tiny).collect()}
    rows = report_jobs.rescore_as_coded(spark, tiny).collect()
    assert {r.CVE_ID: (r.intended_temporal_score, r.intended_temporal_severity) for r in rows} == default
    scored = 0
    for r in rows:
        if r.temporal_score is not None and r.cvss_version_used[0] in "23":
            metrics = dict(part.split(":") for part in r.temporal_vector.split("/")[-3:])
            wanted = temporal(int(r.cvss_version_used[0]), r.base_score, metrics["E"], metrics["RL"], metrics["RC"])
            assert round(r.temporal_score * 10) == wanted, r
            scored += 1
    assert scored > 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_watchlist_shows_the_triage_row_of_each_typed_id(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    triage = {r.CVE_ID: r for r in report_jobs.triage_view(spark, tables).collect()}
    watched = {r.watch_id: r.cve_text for r in read_landed(spark, tables, "watchlist").collect()}
    rows = {r.watch_id: r for r in report_jobs.watchlist_triage(spark, tables).collect()}
    assert rows.keys() == watched.keys()
    shown = ("base_severity", "temporal_severity", "temporal_score", "KEV", "EPSS")
    for watch_id, text in watched.items():
        row, match = rows[watch_id], triage.get(text and text.strip().upper())
        assert row.found == (match is not None) and [row[c] for c in shown] == [match and match[c] for c in shown]
    assert any(r.found for r in rows.values())


def test_feed_health_counts_ids_and_dates(spark, tiny):
    rows = {r.source: r for r in feed_jobs.feed_health(spark, tiny, AS_OF).collect()}
    assert len(rows) == 10 and not any(r.is_empty for r in rows.values())
    kev = read_landed(spark, tiny, "kev_entries").collect()
    epss = read_landed(spark, tiny, "epss_scores").collect()
    day = max(r.data_date for r in epss if r.data_date <= AS_OF)
    vulncheck = {i for r in read_landed(spark, tiny, "vulncheck_kev").collect() for i in r.cve or [] if i}
    version = dt.date(*map(int, max(r.catalog_version for r in kev).split(".")))
    assert (rows["kev"].ids, rows["kev"].data_date) == (len({r.cve_id for r in kev}), version)
    assert (rows["epss"].ids, rows["epss"].data_date) == (len({r.cve for r in epss if r.data_date == day}), day)
    assert rows["vulncheck"].ids == len(vulncheck)
    assert all(r.is_current == (r.data_date == AS_OF) for r in rows.values())
