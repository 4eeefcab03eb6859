"""The version history against the snapshots of single days, and checkouts landed from disk."""

import datetime as dt
import os
import tempfile

from pyarrow import fs
from pyspark.sql import functions as F

from vulnlens.operators import snapshot as snap
from vulnlens.sources import checkouts
from vulnlens.sources.checkouts import land_poc_checkout, land_record_checkout
from vulnlens.sources.landed import read_landed

AS_OF = dt.date(2024, 3, 31)


def test_rows_valid_on_a_day_are_its_snapshot(spark, tiny):
    nvd = read_landed(spark, tiny, "nvd_records")
    rows = [tuple(r) for r in snap.version_history(nvd, AS_OF).collect()]
    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 9), dt.date(2024, 3, 20), AS_OF):
        expected = [tuple(r) for r in snap.rebuild_snapshot(nvd, day).select("NVD_CVE_ID", *snap.HISTORY_COLUMNS).collect()]
        valid = [(r[0], *r[3:]) for r in rows if r[1] <= day and (r[2] is None or day <= r[2])]
        assert sorted(valid, key=repr) == sorted(expected, key=repr)
    by_id = sorted(rows, key=lambda r: r[:2])
    assert all(a[3:] != b[3:] for a, b in zip(by_id, by_id[1:]) if a[0] == b[0])


def test_a_new_full_pull_ends_what_it_no_longer_lists(spark, tiny):
    """An entry rejected between two full pulls is in no snapshot from the second on, however that is built."""
    landed = read_landed(spark, tiny, "nvd_records").where("pull_kind = 'full'")
    last = snap.rebuild_snapshot(landed, dt.date(2024, 3, 1)).agg(F.max("NVD_CVE_ID")).first()[0]
    again = landed.withColumn("pulled_at", F.expr("pulled_at + INTERVAL 9 DAYS")).withColumn("landing_id", F.col("landing_id") + 10**9).withColumn(
        "vuln_status", F.when(F.col("cve_id") == last, "Rejected").otherwise(F.col("vuln_status")))
    nvd = landed.unionByName(again)
    ninth, tenth = dt.date(2024, 3, 9), dt.date(2024, 3, 10)
    before, after = snap.rebuild_snapshot(nvd, ninth), snap.rebuild_snapshot(nvd, tenth)
    assert {r[0] for r in before.select("NVD_CVE_ID").collect()} - {r[0] for r in after.select("NVD_CVE_ID").collect()} == {last}
    rows = [sorted(t.select("NVD_CVE_ID", "landing_id", "NVD_vectorString").collect()) for t in (after, snap.advance_snapshot(before, nvd, tenth))]
    assert rows[0] == rows[1]


def test_checkout_files_are_landed_as_they_are(spark):
    root = tempfile.mkdtemp(prefix="vulnlens-checkout-")
    files = {"2024/CVE-2024-1.md": b"a\r\n\n", "2024/deep er/x%20y.txt": "\u00e9\n".encode(), "top.json": b" ", "2024/bad.json": b"\xff{",
             ".git/config": b"[core]", "_x/.hidden": b"h", "2024/1/2/3/empty.json": b"", "_top": b""}
    for path, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
        with open(os.path.join(root, path), "wb") as file:
            file.write(content)
    rows = land_record_checkout(spark, root + "/")
    assert {r.path: bytes(r.content) for r in rows.collect()} == files
    assert rows.where(F.col("modified_at").isNull()).count() == 0
    assert {r.path: r.content for r in land_poc_checkout(spark, root).where("path != '2024/bad.json'").collect()} == {
        p: c.decode() for p, c in files.items() if p != "2024/bad.json"}


def test_a_checkout_is_listed_folder_by_folder(tmp_path):
    """So that a task's memory depends on the largest folder, not on the whole checkout."""
    for i in range(40):
        (tmp_path / f"{i % 8}xxx" / "in").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"{i % 8}xxx" / "in" / f"{i}.json").write_text("")
    held = []

    class Watched:
        def get_file_info(self, selector):
            held.append(fs.LocalFileSystem().get_file_info(selector))
            return held[-1]

    paths = [path for path, _ in checkouts._files_below(Watched(), str(tmp_path))]
    assert sorted(paths) == sorted(str(p) for p in tmp_path.rglob("*.json")) and max(map(len, held)) == 8
