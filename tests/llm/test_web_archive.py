"""Archives: exact round trip of payloads and revisits."""

import gzip
import hashlib
import io

from vulnlens.llm import web_archive as wa


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(wa, "FILE_BYTES", 2000)
    same = "é" * 50
    html = [None, "", "<p>x</p>", same, "<p>x</p>", same, "\r\n\r\nWARC/1.1\r\n" * 30, same, "\x00" * 300_000]
    rows = [(i + 10, "http://a.b/ü \n" if i else None, h) for i, h in enumerate(html)] + [(None, None, same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS refers_to", "2 AS path").repartition(3)
    got = {r.page_id: tuple(r)[1:] for r in wa.read_archives(wa.write_archives(pages)).collect()}
    for page_id, _, text in rows:
        payload = (text or "").encode()
        revisit = page_id in (15, 17)
        assert got[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 13 if revisit else None)
    assert wa.read_archives(wa.write_archives(pages.limit(0))).count() == 0


def test_rows_that_share_an_id_keep_their_payloads(spark):
    a, b, c = "a" * 200, "b" * 200, "c" * 200
    pages = spark.createDataFrame([(1, "", a), (2, "", a), (2, "", b), (3, "", b), (3, "", c)], "page_id long, url string, html string")
    got = sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in wa.read_archives(wa.write_archives(pages)).collect())
    digest = {x: hashlib.sha256(x.encode()).hexdigest() for x in (a, b, c)}
    assert got == sorted([(1, digest[a], 0), (2, digest[a], 1), (2, digest[b], 0), (3, digest[b], 2), (3, digest[c], 0)])


def test_records_are_separate_gzip_members():
    page = {"page_id": 1, "url": "http://a", "html": "<p>é", "payload_digest": "0", "refers_to": None}
    raw = wa.warc_record(page, "2024-01-01T00:00:00Z")
    (one, block), (two, _) = wa.read_records(io.BytesIO(gzip.compress(raw) * 2))
    assert one == two and block == wa.HTTP_HEAD + "<p>é".encode() and raw.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
