"""Operators on small hand-built rows, odd cases included. All rows are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vulnlens import schemas
from vulnlens.operators import catalog
from vulnlens.operators import mitre as mitre_ops
from vulnlens.operators import nvd as nvd_ops
from vulnlens.operators import snapshot as snap
from vulnlens.sources import feeds


def metric(kind, version, vector):
    return {"source": "s", "type": kind, "cvssData": None if version is None else {"version": version, "vectorString": vector}}


def nvd_row(landing_id, cve, **kw):
    row = {
        "landing_id": landing_id, "pulled_at": kw.get("pulled_at", dt.datetime(2024, 3, 1, 2, 0)),
        "pull_kind": kw.get("pull_kind", "full"), "start_index": kw.get("start_index", 0), "total_results": 10,
        "page_pos": kw.get("page_pos", landing_id), "cve_id": cve, "source_identifier": "cna@example.org",
        "published": "2024-01-02T03:04:05.000", "last_modified": kw.get("last_modified", "2024-02-01T00:00:00.000"),
        "vuln_status": kw.get("vuln_status", "Analyzed"), "descriptions": kw.get("descriptions", []),
        "metrics": kw.get("metrics"), "references": kw.get("references"), "weaknesses": kw.get("weaknesses"),
        "configurations": None,
    }
    return row


def nvd_df(spark, rows):
    return spark.createDataFrame(rows, schemas.landed("nvd_records"))


def test_pick_metric_priority_and_types(spark):
    v31 = "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H"
    rows = [
        nvd_row(1, "CVE-2024-0001", metrics={"cvssMetricV31": [metric("Secondary", "3.1", "sec"), metric("Primary", "3.1", v31)],
                                             "cvssMetricV2": [metric("Primary", "2.0", "v2")]}),
        nvd_row(2, "CVE-2024-0002", metrics={"cvssMetricV40": [metric(None, "4.0", "x"), metric("Other", "4.0", "y")],
                                             "cvssMetricV30": [metric("Secondary", "3.0", "v30")]}),
        nvd_row(3, "CVE-2024-0003", metrics={"cvssMetricV4": [metric("Primary", "4.0", "v4")]}),
        nvd_row(4, "CVE-2024-0004", metrics=None),
        nvd_row(5, "CVE-2024-0005", metrics={"cvssMetricV2": [metric("Primary", None, None)]}),
        nvd_row(6, "CVE-2024-0006", metrics={"cvssMetricV31": []}),
    ]
    got = {r.landing_id: (r.version, r.vectorString, r.metric_type)
           for r in nvd_ops.nvd_pick_metric(nvd_df(spark, rows)).collect()}
    assert got == {1: ("3.1", v31, "Primary"), 2: ("3.0", "v30", "Secondary"), 3: ("4.0", "v4", "Primary"),
                   5: (None, None, "Primary")}


def test_description_references_cwes(spark):
    refs = [
        {"url": "https://example.org/a", "source": "s", "tags": ["Vendor"]},
        {"url": None, "source": "s", "tags": ["patch"]},
        {"url": "https://example.org/a", "source": "s", "tags": None},
        {"url": "https://example.org/b", "source": "s", "tags": ["Exploit"]},
    ]
    weak = [{"source": "a", "type": "Primary", "description": [{"lang": "en", "value": "CWE-787"}]},
            {"source": "b", "type": "Secondary", "description": []},
            {"source": "c", "type": "Secondary", "description": [{"lang": "en", "value": "CWE-787"},
                                                                   {"lang": "en", "value": None}]}]
    rows = [
        nvd_row(1, "CVE-2024-0001", descriptions=[{"lang": "es", "value": "Desbordamiento"}, {"lang": "en", "value": "Overflow"},
                                                    {"lang": "en", "value": "second"}], references=refs, weaknesses=weak),
        nvd_row(2, "CVE-2024-0002", descriptions=[{"lang": "EN", "value": "upper"}], references=[], weaknesses=None),
        nvd_row(3, "CVE-2024-0003", descriptions=None, references=None),
    ]
    df = nvd_df(spark, rows)
    desc = {r.landing_id: r.description for r in nvd_ops.nvd_english_description(df).collect()}
    assert desc == {1: "Overflow", 2: "", 3: ""}
    refs_out = {r.landing_id: r for r in nvd_ops.nvd_references(df).collect()}
    assert refs_out[1].reference_urls == {"https://example.org/a": [], "https://example.org/b": ["Exploit"]}
    assert refs_out[1].patch is True and refs_out[1].has_reference is True
    assert (refs_out[2].patch, refs_out[2].has_reference, refs_out[2].reference_urls) == (False, False, {})
    assert (refs_out[3].patch, refs_out[3].has_reference) == (False, False)
    cw = {r.landing_id: r.cwes for r in nvd_ops.nvd_cwes(df).collect()}
    assert cw == {1: ["CWE-787", "CWE-787"], 2: [], 3: []}


def test_delta_window_bounds(spark):
    rows = [
        nvd_row(1, "A", last_modified="2024-03-28T00:00:00.000"),
        nvd_row(2, "B", last_modified="2024-03-27T23:59:59.999"),
        nvd_row(3, "C", last_modified="2024-03-31T02:30:00.000"),
        nvd_row(4, "D", last_modified="2024-03-31T02:30:00.001"),
        nvd_row(5, "E", last_modified="not a time"),
        nvd_row(6, "F", last_modified="2024-03-29T00:00:00.000", vuln_status=" REJECTED "),
    ]
    out = nvd_ops.nvd_delta_window(nvd_df(spark, rows), dt.date(2024, 3, 30), dt.datetime(2024, 3, 31, 2, 30))
    assert sorted(r.cve_id for r in out.collect()) == ["A", "C"]


def test_keep_last_survives_a_hot_key(spark):
    # One id holds most rows; the winner is the greatest arrival order whatever the timestamps say.
    rows = [(i % 3 if i % 10 else 7, i, dt.datetime(2024, 3, 1 + (i % 5)), i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, landing_id long, pulled_at timestamp_ntz, arrival long")
    got = {r.k: r.landing_id for r in snap.keep_last(df, "k").collect()}
    expected = {}
    for k, lid, pulled, arr in rows:
        if k not in expected or (pulled, arr, lid) > expected[k][0]:
            expected[k] = ((pulled, arr, lid), lid)
    assert got == {k: v[1] for k, v in expected.items()}


def test_upsert_is_idempotent_and_replaces_whole_row(spark):
    cols = "cve_id string, landing_id long, last_modified string, vuln_status string, pulled_at timestamp_ntz, arrival long"
    old = spark.createDataFrame([("A", 1, "2024-03-05", "Analyzed", dt.datetime(2024, 3, 1), 0),
                                 ("B", 2, "2024-03-05", "Analyzed", dt.datetime(2024, 3, 1), 1)], cols)
    delta = spark.createDataFrame([("A", 3, "2024-01-01", "Modified", dt.datetime(2024, 3, 2), 0),
                                   ("C", 4, "2024-03-02", "Received", dt.datetime(2024, 3, 2), 1)], cols)
    once = snap.upsert_snapshot(old, delta, "cve_id")
    twice = snap.upsert_snapshot(once, delta, "cve_id")
    as_rows = lambda d: sorted(tuple(r) for r in d.select("cve_id", "landing_id", "last_modified").collect())
    assert as_rows(once) == [("A", 3, "2024-01-01"), ("B", 2, "2024-03-05"), ("C", 4, "2024-03-02")]
    assert as_rows(twice) == as_rows(once)


def mitre_files(spark, files):
    return spark.createDataFrame(
        [(p, c if isinstance(c, bytes) else c.encode(), dt.datetime(2024, 3, 30)) for p, c in files],
        schemas.landed("mitre_files"),
    )


RECORD = {
    "cveMetadata": {"cveId": "CVE-2024-10001", "state": "PUBLISHED"},
    "containers": {"cna": {
        "descriptions": [{"value": "Overflow in widget"}],
        "references": [{"url": "https://packetstorm.example/files/1/x.html"}, {"name": "no url"}],
        "affected": [{"product": "widget", "versions": [{"version": "1.0", "status": "affected"}, {}]}],
        "metrics": [{"other": {}},
                    {"cvssV2_0": {"version": "2.0", "vectorString": "AV:N/AC:L/Au:N/C:P/I:P/A:P"}},
                    {"cvssV3_1": {"version": "3.1", "vectorString": "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H"}}]}},
}


def test_mitre_acceptance_and_validation(spark):
    good = json.dumps(RECORD)
    files = [
        ("cves/2024/10xxx/CVE-2024-10001.json", good),
        ("cves/2024/CVE-2024-10002.json", json.dumps({"cveMetadata": {"cveId": "CVE-2024-10002"}, "a": 1, "a": 2}).replace('"a": 2', '"a": 2, "a": 3')),
        ("cves/delta.json", good),
        ("cves/tmp/2024/CVE-2024-10003.json", good),
        ("cves/2024/10xxx/CVE-2024-10004.json", good[:40]),
        ("cves/2024/10xxx/CVE-2024-10005.json", b"\xff\xfe" + good.encode()),
        ("cves/2024/10xxx/CVE-2024-10006.json", good + " trailing"),
        ("cves/2024/10xxx/CVE-2024-10007.json", good + good),
        ("cves/2024/10xxx/CVE-2024-10008.json", "[1, 2]"),
        ("cves/2024/README.md", "not json"),
        ("cves/2024/10xxx/CVE-2024-10009.json", "\n  " + good + "  \n"),
    ]
    df = mitre_files(spark, files)
    verdicts = {r.path.rsplit("/", 1)[-1]: r.verdict for r in mitre_ops.validate_files(df).collect()}
    assert verdicts == {
        "CVE-2024-10001.json": "ok", "CVE-2024-10002.json": "ok", "delta.json": "ok", "CVE-2024-10003.json": "ok",
        "CVE-2024-10004.json": "json_error", "CVE-2024-10005.json": "utf8_error", "CVE-2024-10006.json": "json_error",
        "CVE-2024-10007.json": "json_error", "CVE-2024-10008.json": "ok", "CVE-2024-10009.json": "ok",
    }
    accepted = sorted(r.path.rsplit("/", 1)[-1] for r in mitre_ops.accepted_records(df).collect())
    assert accepted == ["CVE-2024-10001.json", "CVE-2024-10002.json", "CVE-2024-10009.json"]


def test_mitre_flatten_defaults(spark):
    bare = {"cveMetadata": {"state": "REJECTED"}, "containers": {"cna": {"affected": [{"versions": []}]}}}
    no_versions = {"cveMetadata": {"cveId": "CVE-2024-1"}, "containers": {"cna": {"affected": [{"product": "p"}],
                   "descriptions": [], "problemTypes": [{"descriptions": [{"description": "CWE-79 XSS"}]}],
                   "references": [{"url": "https://packetstorm.example/advisories/exploit"},
                                  {"url": "https://packetstorm.example/a"}, {"url": "https://x.example/files/exploit"}]}}}
    df = mitre_files(spark, [("cves/2024/x/a.json", json.dumps(RECORD)), ("cves/2023/x/b.json", json.dumps(bare)),
                             ("cves/2022/x/c.json", json.dumps(no_versions))])
    rows = {r.path[-6:]: r for r in mitre_ops.flatten_records(mitre_ops.accepted_records(df)).collect()}
    a, b, c = rows["a.json"], rows["b.json"], rows["c.json"]
    assert (a.Mitre_version, a.Mitre_PacketStorm) == ("2.0", True)
    assert a.Mitre_Impacted_Product_Versions == "1.0 (affected); Unspecified (No status)"
    assert a.Mitre_Assigner_Org == "Unknown Assigner Org" and a.Mitre_References == "https://packetstorm.example/files/1/x.html"
    assert (b.Mitre_CVE_ID, b.Mitre_Date_Published, b.Mitre_Report_State) == ("Unknown CVE_ID", "Unknown Date Published", "REJECTED")
    assert (b.Mitre_Impacted_Product, b.Mitre_Impacted_Product_Versions, b.Mitre_Description) == ("Unknown Product", "", "")
    assert b.Mitre_version is None and b.Mitre_PacketStorm is False
    assert (c.Mitre_Impacted_Product, c.Mitre_Impacted_Product_Versions) == ("p", "No versions available")
    assert c.Mitre_Problem_Description == "CWE-79 XSS" and c.Mitre_PacketStorm is False


def test_prefix_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2)], "CVE_ID int, Mitre_note int")
    once = mitre_ops.prefix_columns(df, "Mitre_")
    assert once.columns == ["Mitre_CVE_ID", "Mitre_note"]
    assert mitre_ops.prefix_columns(once, "Mitre_").columns == once.columns


def test_feed_rules(spark):
    kev = spark.createDataFrame(
        [("CVE-1", "2024.03.30", "Known"), ("CVE-1", "2024.03.30", "Unknown"), ("CVE-2", "2024.03.30", "known"),
         ("CVE-3", "2024.03.30", "Known "), ("CVE-4", "2024.03.30", None)],
        "cve_id string, catalog_version string, known_ransomware_campaign_use string")
    got = {r.CVE_ID: (r.KEV, r.Ransomware_Affiliation, r.data_date) for r in feeds.feed_kev(kev).collect()}
    day = dt.date(2024, 3, 30)
    assert got == {"CVE-1": (1, 1, day), "CVE-2": (1, 0, day), "CVE-3": (1, 0, day), "CVE-4": (1, 0, day)}

    epss = spark.createDataFrame(
        [("A", 0.4, 0.975), ("B", 0.39999, 0.5), ("C", None, None), ("D", 0.123456, 0.00125)],
        "cve string, epss double, percentile double")
    out = {r.CVE_ID: (r.EPSS_Above_Threshold, r.EPSS_Percentile) for r in feeds.epss_threshold(epss).collect()}
    # 0.00125 * 100 is exactly 0.125 in binary: an exact tie rounds half to even.
    assert out == {"A": (1, "97.50%"), "B": (0, "50.00%"), "C": (None, None), "D": (0, "0.12%")}

    codes = spark.createDataFrame([("OSVDB-1;CVE-2024-10002;CVE-2024-10003",), ("CVE-2021-12345678",), (None,), ("EDB-1",)],
                                  "codes string")
    assert sorted(r.CVE_ID for r in feeds.exploitdb_ids(codes).collect()) == ["CVE-2021-1234567", "CVE-2024-10002"]

    tree = spark.createDataFrame([("rca/2021/CVE-2021-.md",), ("rca/cve-2022-1.md",), ("",), ("x/CVE-2020-77/CVE-2020-8.md",)],
                                 "path string")
    assert sorted(r.CVE_ID for r in feeds.project_zero_ids(tree).collect()) == ["CVE-2020-77", "CVE-2021-"]

    poc = spark.createDataFrame([
        ("2024/CVE-2024-1.md", "# x\n#### GitHub\n- https://example.org/CVE-2024-1\n"),
        ("2024/CVE-2024-2.md", "#### github -  CVE-2024-3 then CVE-2024-2"),
        ("2024/CVE-2024-4.md", "#### Github\n- CVE-2024-4\nNo PoCs found on GitHub currently."),
        ("misc/CVE-2024-5.md", "#### Github\n- CVE-2024-5"),
        ("2024/CVE-2024-6.md", "CVE-2024-6 #### Github - nothing after"),
        ("2024/CVE-2024-7.md", "#### Github\n-\n\nsee https://example.org/CVE-2024-7"),
    ], "path string, content string")
    assert sorted(r.CVE_ID for r in feeds.github_poc_ids(poc).collect()) == ["CVE-2024-1", "CVE-2024-7"]

    vc = spark.createDataFrame([(["CVE-1", "CVE-2"],), (None,), ([],), (["CVE-1", None],)], "cve array<string>")
    assert sorted(r.CVE_ID for r in feeds.distinct_flag(feeds.vulncheck_ids(vc), "Vulncheck_KEV").collect()) == ["CVE-1", "CVE-2"]


def test_reconcile_labels_and_keeps_first_path(spark):
    nvd = spark.createDataFrame([("CVE-1", 10), ("CVE-2", 11)], "NVD_CVE_ID string, landing_id long")
    for c in nvd_ops.FLAT_COLUMNS[1:]:
        nvd = nvd.withColumn(c, F.lit(None).cast("string") if c not in ("NVD_Patch", "NVD_has_reference") else F.lit(False))
    nvd = nvd.withColumn("NVD_Reference_Urls", F.create_map().cast("map<string,array<string>>")).withColumn(
        "NVD_CWEs", F.array().cast("array<string>"))
    mitre = spark.createDataFrame([("b/2", "CVE-2"), ("a/3", "CVE-3"), ("z/3", "CVE-3"), ("c/u", "Unknown CVE_ID")],
                                  "path string, Mitre_CVE_ID string")
    for c in mitre_ops.FLAT_COLUMNS[1:]:
        mitre = mitre.withColumn(c, F.lit(False) if c == "Mitre_PacketStorm" else F.lit(None).cast("string"))
    feed_rows = spark.createDataFrame([("CVE-9", 1), ("CVE-9", 1), ("CVE-1", 1)], "CVE_ID string, KEV int")
    out = {r.CVE_ID: r for r in catalog.enrich_with_feeds(nvd, mitre, feed_rows).collect()}
    assert {k: v.CVE_TrueUp_Missing for k, v in out.items()} == {
        "CVE-1": "MITRE", "CVE-2": "", "CVE-3": "NVD", "Unknown CVE_ID": "NVD", "CVE-9": None}
    assert out["CVE-3"].mitre_path == "a/3" and out["CVE-3"].mitre_copies == 2
    assert out["CVE-9"].KEV == 1 and out["CVE-2"].KEV is None
