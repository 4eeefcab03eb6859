"""The feeds from run to run: changed ids from a stream, and changed severities between two reports."""

import datetime as dt
import json

from vulnlens.plans import feed_jobs, inputs, report_jobs


def changes(runs):
    """Ids that came or went between consecutive runs ``{(feed, date): ids}``."""
    out = set()
    for (feed, day), ids in runs.items():
        earlier = [d for f, d in runs if f == feed and d < day]
        if earlier:
            before = runs[feed, max(earlier)]
            out |= {(feed, day, max(earlier), i, "appeared") for i in ids - before}
            out |= {(feed, day, max(earlier), i, "disappeared") for i in before - ids}
    return out


def test_the_last_files_hold_the_feed_tables(spark, tiny):
    day = dt.date(2024, 3, 31)
    stored = inputs.exploit_feeds(inputs.sources_as_of(spark, tiny, day), day)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, feed_jobs.exploit_feeds_load(spark, tiny, day).collect()))


def test_rescore_diff(spark, data_root):
    tiny = f"{data_root}/sf0.01"
    days = [dt.date(2024, 3, 30), dt.date(2024, 3, 31)]
    before, after = [{r.CVE_ID: r for r in report_jobs.scores(spark, tiny, day, src=inputs.sources_as_of(spark, tiny, day)).collect()}
                     for day in days]
    order = ["NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"]
    found = report_jobs.rescore_diff(spark, tiny).collect()
    assert {r.CVE_ID for r in found} == before.keys() | after.keys() and len(found) == len({r.CVE_ID for r in found})
    for r in found:
        old, new = [getattr(t.get(r.CVE_ID), "temporal_severity", None) for t in (before, after)]
        assert (r.severity_before, r.severity_after) == (old, new)
        if r.CVE_ID not in before or r.CVE_ID not in after:
            assert r.change == ("gone" if r.CVE_ID in before else "new")
        elif old and new:
            assert r.change == ("same", "up", "down")[(order.index(new) > order.index(old)) - (order.index(new) < order.index(old))]
        else:
            assert r.change == ("unscored" if old else "scored" if new else "same")
    assert len({r.change for r in found}) > 1
    assert report_jobs.scores(spark, tiny, days[1]).exceptAll(
        report_jobs.scores(spark, tiny, days[1], src=inputs.sources_as_of(spark, tiny, days[1]))).count() == 0
