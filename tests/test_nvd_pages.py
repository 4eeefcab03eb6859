"""Response pages of a catalog pull, made up for the test."""

import datetime as dt
import json

import pytest

from vulnlens.sources.nvd_pages import land_nvd_pages


def write_page(root, pull, start, ids, total):
    folder = root / f"pull_kind={pull[0]}" / f"pull_time={pull[1]}"
    folder.mkdir(parents=True, exist_ok=True)
    records = [{"cve": {"id": i, "vulnStatus": "Analyzed", "configurations": [{"nodes": []}], "unknown": 1}} for i in ids]
    page = {"resultsPerPage": len(ids), "startIndex": start, "totalResults": total, "vulnerabilities": records}
    (folder / f"{start}.json").write_text(json.dumps(page, indent=1))


FULL, DELTA = ("full", "20240301T021708"), ("delta", "20240302T021849")


def test_pages_land_in_order_of_arrival(spark, tmp_path):
    write_page(tmp_path / "in", FULL, 0, ["A", "B"], 3)
    write_page(tmp_path / "in", FULL, 2, ["C"], 3)
    write_page(tmp_path / "in", DELTA, 0, ["B"], 1)
    for _ in range(2):
        landed = land_nvd_pages(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("landing_id").collect()
        assert [(r.pull_kind, r.cve_id, r.start_index, r.page_pos) for r in landed] == [
            ("full", "A", 0, 0), ("full", "B", 0, 1), ("full", "C", 2, 0), ("delta", "B", 0, 0)]
    assert landed[0].pulled_at == dt.datetime(2024, 3, 1, 2, 17, 8) and json.loads(landed[0].configurations) == [{"nodes": []}]
    # Another day's pull joins those that have landed.
    write_page(tmp_path / "next", ("delta", "20240303T020000"), 0, ["D"], 1)
    assert land_nvd_pages(spark, str(tmp_path / "next"), str(tmp_path / "out")).count() == 5


@pytest.mark.parametrize("starts, found", [([1, 2], "record 0 expected, 1 found"), ([0, 2], "record 1 expected, 2 found"),
                                           ([0, 1], "record 2 expected, 3 found")])
def test_a_missing_page_lands_nothing(spark, tmp_path, starts, found):
    write_page(tmp_path / "in", DELTA, 0, ["B"], 1)
    for start in starts:
        write_page(tmp_path / "in", FULL, start, [f"id {start}"], 3)
    with pytest.raises(RuntimeError, match=found):
        land_nvd_pages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_page_stored_twice_or_cut_off_fails(spark, tmp_path):
    write_page(tmp_path / "in", FULL, 0, ["A", "B"], 2)
    page = tmp_path / "in" / "pull_kind=full" / "pull_time=20240301T021708" / "0.json"
    (page.parent / "again.json").write_text(page.read_text())
    with pytest.raises(RuntimeError, match="repeated"):
        land_nvd_pages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    (page.parent / "again.json").write_text(page.read_text()[:50])
    with pytest.raises(Exception, match="MALFORMED|alformed"):
        land_nvd_pages(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_a_page_without_its_records_lands_nothing(spark, tmp_path):
    write_page(tmp_path / "in", FULL, 0, [], 2)
    with pytest.raises(RuntimeError, match="record 0 expected, 2 found"):
        land_nvd_pages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    # A pull of a day without changes has one empty page.
    write_page(tmp_path / "quiet", DELTA, 0, [], 0)
    write_page(tmp_path / "quiet", FULL, 0, ["A"], 1)
    assert [r.cve_id for r in land_nvd_pages(spark, str(tmp_path / "quiet"), str(tmp_path / "out")).collect()] == ["A"]
