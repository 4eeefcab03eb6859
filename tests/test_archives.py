"""Large files are read in pieces: JSON arrays by element, zip archives by member; and joins with a hot key."""

import json
import zipfile

import pytest

from vulnlens.operators import catalog
from vulnlens.sources.bundles import array_elements, read_year_bundles
from vulnlens.sources.envelopes import expand_zip_archives


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_elements_of_an_array_in_pieces(size):
    values = [1, 12345, {"a": [1, "],"]}, 'x"y\\', None, [], {}, -1.5e3, "é" * 50]
    text = json.dumps(values, indent=1, ensure_ascii=False)
    pieces = [text[i: i + size] for i in range(0, len(text), size)]
    assert [json.loads(e) for e in array_elements(iter(pieces))] == values


@pytest.mark.parametrize("text", ["", "[", "[1,]", "[1 2]", "{}", "[1]x", "[1", "[,1]", '["a', "[1,"])
def test_anything_but_one_whole_array_fails(text):
    with pytest.raises(ValueError):
        list(array_elements(iter([text] if text else [])))


def test_bundles_are_taken_whole_or_not_at_all(spark, tmp_path):
    def record(i):
        return {"cveMetadata": {"cveId": f"CVE-{i}", "state": "PUBLISHED"}, "filler": "x" * 1000}

    (tmp_path / "2020.json").write_text(json.dumps([record(i) for i in range(3000)]))
    (tmp_path / "2021.json").write_text(json.dumps([record(i) for i in range(3000)])[:-1])
    (tmp_path / "2022.json").write_bytes(b'["\xff"]')
    (tmp_path / "2023.json").write_text(" []\n")
    rows = read_year_bundles(spark, str(tmp_path)).collect()
    assert len(rows) == 3000 and {r.year for r in rows} == {2020} and {r.cve_id for r in rows} == {f"CVE-{i}" for i in range(3000)}


def test_zip_members(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("x.json", "[1, 2]")
        archive.writestr("folder/", "")
        archive.writestr("folder/bad.json", b"\xff\xfe")
    with zipfile.ZipFile(tmp_path / "empty.zip", "w"):
        pass
    rows = {tuple(r) for r in expand_zip_archives(spark, str(tmp_path)).collect()}
    assert rows == {("a.zip", "x.json", "[1, 2]"), ("a.zip", "folder/bad.json", None)}


def test_outer_join_keeps_every_row_of_both_sides(spark):
    snapshot = spark.createDataFrame([("A", 1), ("B", 2), ("hot", 3)], "NVD_CVE_ID string, landing_id long")
    flat = spark.createDataFrame([("A", "a"), ("C", "c"), *(("hot", f"h{i}") for i in range(500))], "Mitre_CVE_ID string, path string")
    rows = [tuple(r) for r in catalog.catalog_outer_join(snapshot, flat).collect()]
    assert sorted(rows, key=str) == sorted([("A", 1, "a"), ("B", 2, None), ("C", None, "c"), *(("hot", 3, f"h{i}") for i in range(500))], key=str)
