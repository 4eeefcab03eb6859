"""Secret spans against Python's own matching; every credential here is made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from vulnlens.llm.secret_scan import scan_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_spans_equal_python(documents):
    rng = random.Random(6)
    parts = ["token", "=", '"', " : ", "API_key", "é", "🙂", "\n", " ", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789", "secret", "x.-_", "Passwd"]
    texts = [None, "", "password: token = abcdefghijklmnop", "token=secret=abcdefghijkl", "AKIA" * 9]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    docs = documents(texts).selectExpr("*", "1 AS base", "2 AS spans", "3 AS owner")
    rows = scan_secrets(docs, F.col("source"), F.col("lang")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[r.doc_id]
        assert r.n_assign == expected.count("assign") and r.n_access == expected.count("access") and r.n_hex == expected.count("hex")
        assert set(filter(None, expected.split(","))) <= set(r.spans.split(","))


def test_shared_examples_are_not_added(documents):
    owned, example = "Zx9" + "aB3dE5" * 5, "Ex1" + "pL3kE7" * 5
    docs = documents([f"a {owned}", f"b {example}", f"c {example}", f"d {example}", f"é key {owned}"],
                     {0: "one", 1: "one", 2: "two", 3: "three", 4: "one"})
    rows = {r.doc_id: (r.spans, r.n_live, r.n_examples) for r in scan_secrets(docs, F.col("source"), F.col("lang")).collect()}
    assert rows[0] == ("mixed:2:35", 1, 0) and rows[4] == ("mixed:6:39", 1, 0) and rows[1] == rows[2] == rows[3] == ("", 0, 1)


def test_a_value_in_many_repositories_of_one_owner_is_an_example(documents):
    copied, owned = "Ex1" + "pL3kE7" * 5, "Zx9" + "aB3dE5" * 5
    docs = documents([f"a {copied}"] * 5 + [f"a {owned}"] * 5, dict.fromkeys(range(10), "one"))
    repository = F.when(F.col("doc_id") < 5, F.col("doc_id")).otherwise(F.col("doc_id") % 2)
    rows = {r.doc_id: (r.n_live, r.n_examples) for r in scan_secrets(docs, F.col("source"), repository).collect()}
    assert rows == {i: (0, 1) if i < 5 else (1, 0) for i in range(10)}
