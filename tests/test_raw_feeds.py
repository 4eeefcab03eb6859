"""Feed readers over small files in the published formats. All file contents are made up for the tests."""

import datetime as dt
import gzip
import json
import os
import tempfile
import zipfile

from vulnlens.sources import feeds, raw_feeds


def write(folder, name, data, mode="w"):
    path = os.path.join(folder, name)
    with open(path, mode) as fh:
        fh.write(data)
    return path


def test_published_formats(spark):
    folder = tempfile.mkdtemp(prefix="vulnlens-feeds-")
    kev = write(folder, "kev.json", json.dumps({"catalogVersion": "2024.02.01", "vulnerabilities": [
        {"cveID": "CVE-2024-10001", "knownRansomwareCampaignUse": "Known"},
        {"cveID": "CVE-2024-10002", "knownRansomwareCampaignUse": "Unknown"}]}, indent=2))
    got = {r.CVE_ID: (r.Ransomware_Affiliation, r.data_date) for r in feeds.feed_kev(raw_feeds.read_kev_document(spark, kev)).collect()}
    assert got == {"CVE-2024-10001": (1, dt.date(2024, 2, 1)), "CVE-2024-10002": (0, dt.date(2024, 2, 1))}

    epss_path = os.path.join(folder, "epss.csv.gz")
    with gzip.open(epss_path, "wt") as fh:
        fh.write("#model_version:v2024.01.01,score_date:2024-03-31T00:00:00+0000\ncve,epss,percentile\n"
                 "CVE-2024-10001,0.4,0.975\nCVE-2024-10002,0.39999,0.5\n")
    epss = raw_feeds.read_epss_csv(spark, epss_path, dt.date(2024, 3, 31))
    flags = {r.CVE_ID: (r.EPSS_Above_Threshold, r.EPSS_Percentile) for r in feeds.epss_threshold(epss).collect()}
    assert flags == {"CVE-2024-10001": (1, "97.50%"), "CVE-2024-10002": (0, "50.00%")}

    edb = write(folder, "files_exploits.csv",
                'id,file,description,codes\n1,a.txt,"says ""hi""\nacross lines",OSVDB-1;CVE-2024-10002;CVE-2024-10003\n'
                '2,b.txt,plain,\n')
    ids = sorted(r.CVE_ID for r in feeds.exploitdb_ids(raw_feeds.read_exploitdb_csv(spark, edb)).collect())
    assert ids == ["CVE-2024-10002"]

    msf = write(folder, "modules.json", json.dumps({
        "module_a": {"references": ["CVE-2024-10001", "URL-https://example.org"], "rank": 600}, "module_b": {}}))
    assert [r.CVE_ID for r in feeds.metasploit_ids(raw_feeds.read_metasploit_document(spark, msf)).collect()] == ["CVE-2024-10001"]

    tree = write(folder, "tree.json", json.dumps({"tree": [{"path": "rca/2024/CVE-2024-10002.md"}, {"path": "index.md"}]}))
    assert [r.CVE_ID for r in feeds.project_zero_ids(raw_feeds.read_project_zero_tree(spark, tree)).collect()] == ["CVE-2024-10002"]

    nuclei = write(folder, "templates.jsonl", json.dumps({"ID": "CVE-2024-10002", "Info": {"Name": "probe"}, "file_path": "x.yaml"}) + "\n")
    assert [r.CVE_ID for r in feeds.nuclei_ids(raw_feeds.read_nuclei_lines(spark, nuclei)).collect()] == ["CVE-2024-10002"]

    zips = tempfile.mkdtemp(prefix="vulnlens-zips-")
    with zipfile.ZipFile(os.path.join(zips, "kev.zip"), "w") as archive:
        archive.writestr("vulncheck_kev.json", json.dumps([{"cve": ["CVE-2024-10002", "CVE-2024-10003"]}, {"cve": []},
                                                          {"cve": ["CVE-2024-10002"]}]))
    ids = feeds.distinct_flag(feeds.vulncheck_ids(raw_feeds.read_vulncheck_archives(spark, zips)), "Vulncheck_KEV")
    assert sorted(r.CVE_ID for r in ids.collect()) == ["CVE-2024-10002", "CVE-2024-10003"]
