"""Products and versions in configuration trees, on small trees and against plain Python over the landed tables."""

import json
import re

import pytest
from pyspark.sql import functions as F

from vulnlens.operators import products
from vulnlens.plans import catalog_jobs, exposure_jobs, report_jobs


def tree(*matches):
    return json.dumps([{"nodes": [{"cpeMatch": list(matches)}, {}]}, {}])


def test_products_of_configurations(spark):
    def match(criteria, vulnerable=True, **bounds):
        return {"vulnerable": vulnerable, "criteria": criteria, **bounds}

    texts = [None, "", "[", "{}", "[]", tree(match("cpe:2.3:a:v\\:x:p:1.0:*"), match("cpe:2.3:a:v:q:*", False), match("cpe:2.3:a:v")),
             tree(match("cpe:2.3:o:v:p", versionEndExcluding="2")), tree(match("cpe:2.3:a:v:p:*"))[:-1]]
    snapshot = spark.createDataFrame([(f"C{i}", t) for i, t in enumerate(texts)], "NVD_CVE_ID string, NVD_CPEs string")
    found = sorted(products.vulnerable_products(snapshot).select("CVE_ID", "vendor", "product", "version", "versionEndExcluding").collect())
    assert list(map(tuple, found)) == [("C5", "v\\:x", "p", "1.0", None), ("C6", "v", "p", None, "2")]


@pytest.mark.parametrize("version, bounds, inside", [
    ("1.9", {"versionEndExcluding": "1.10"}, True), ("1.0", {"versionStartIncluding": "1"}, True), ("1", {"versionStartExcluding": "1.0.0"}, False),
    ("10", {"versionEndIncluding": "9"}, False), ("2", {"versionStartIncluding": "1", "versionEndExcluding": "2"}, False),
    ("0", {"versionEndExcluding": "0.0.1"}, True), ("2", {"versionEndIncluding": "3-rc1"}, False), ("007", {"versionEndIncluding": "7"}, True),
    ("1", {"versionEndIncluding": "99999999999999999999999"}, True), ("1", {}, True)])
def test_versions_compare_part_by_part(spark, version, bounds, inside):
    row = spark.range(1).select(F.lit(version).alias("v"), *[F.lit(bounds.get(b)).cast("string").alias(b) for b in products.BOUNDS])
    assert row.select(products.in_bounds(products.version_key(F.col("v")))).first()[0] is inside


def matches(spark, tiny):
    """(CVE, criteria fields, match) of every vulnerable match in the snapshot."""
    out = []
    for row in catalog_jobs.nvd_snapshot(spark, tiny, columns=("NVD_CPEs",)).collect():
        try:
            items = json.loads(row.NVD_CPEs or "")
        except ValueError:
            continue
        for item in items:
            for node in item.get("nodes", []):
                for match in node.get("cpeMatch", []):
                    fields = re.split(r"(?<!\\):", match["criteria"])
                    if match["vulnerable"] is True and len(fields) >= 5:
                        out.append((row.NVD_CVE_ID, fields, match))
    return out


def exposure(rows):
    severe = ("HIGH", "CRITICAL")
    after = (sum(r.temporal_severity in severe for r in rows), sum(r.KEV == 1 for r in rows),
             max((r.temporal_score for r in rows if r.temporal_score is not None), default=None))
    return len(rows), sum(r.base_severity in severe for r in rows), *after


@pytest.fixture(scope="module")
def triage(spark, tiny):
    return {r.CVE_ID: r for r in report_jobs.triage_view(spark, tiny).collect()}


def test_product_exposure(spark, tiny, triage):
    named = {}
    for cve, fields, _ in matches(spark, tiny):
        named.setdefault((fields[3], fields[4]), set()).add(cve)
    found = {(r.vendor, r["product"]): tuple(r)[2:] for r in exposure_jobs.product_exposure(spark, tiny).collect()}
    assert found == {key: exposure([triage[c] for c in cves]) for key, cves in named.items()} and found


def test_installed_exposure(spark, tiny, triage):
    def key(version):
        if version is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)*", version):
            return None
        parts = [int(p) for p in version.split(".")]
        while len(parts) > 1 and parts[-1] == 0:
            parts.pop()
        return parts

    inventory = set()
    for row in catalog_jobs.mitre_records(spark, tiny).select("text").collect():
        for item in ((json.loads(row.text).get("containers") or {}).get("cna") or {}).get("affected") or []:
            for version in item.get("versions") or []:
                entry = (item.get("vendor"), item.get("product"), version.get("version"))
                if all(isinstance(x, str) for x in entry) and key(entry[2]):
                    inventory.add(entry)
    named = matches(spark, tiny)
    expected = {}
    for vendor, name, version in inventory:
        cves = set()
        for cve, fields, match in named:
            own = key(version)
            only = fields[5] if len(fields) > 5 else "*"
            checks = {"versionStartIncluding": lambda b, own=own: b <= own, "versionStartExcluding": lambda b, own=own: b < own,
                      "versionEndIncluding": lambda b, own=own: own <= b, "versionEndExcluding": lambda b, own=own: own < b}
            bounds = all(match.get(n) is None or (key(match[n]) and check(key(match[n]))) for n, check in checks.items())
            if (fields[3], fields[4]) == (vendor, name) and (only == "*" or key(only) == own) and bounds:
                cves.add(cve)
        cves, _, *after = exposure([triage[c] for c in cves])
        expected[vendor, name, version] = (cves, *after)
    found = {(r.vendor, r["product"], r.version): tuple(r)[3:] for r in exposure_jobs.installed_exposure(spark, tiny).collect()}
    assert found == expected and found
