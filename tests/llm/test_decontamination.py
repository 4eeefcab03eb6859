"""Benchmark passages against brute force over all windows."""

import random
from collections import Counter

from vulnlens.llm import decontamination as dc


def shingles(words):
    return Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))


def brute_force(text, item):
    text, item = (text or "").lower().split(), item.lower().split()
    wanted, best = shingles(item), 0
    for i in range(max(1, len(text) - len(item) + 1)):
        window = shingles(text[i: i + len(item)])
        both = sum((window & wanted).values())
        best = max(best, both / max(1, sum(window.values()) + sum(wanted.values()) - both))
    return best


def test_edited_passages_are_found(spark, documents):
    """Passages with up to three changed words, made up for the test, in texts of other words."""
    rng = random.Random(7)

    def prose(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = [prose(rng.randrange(14, 70)) for _ in range(30)] + [prose(400), ["too", "short"]]
    texts = [None, "", "w1", " ".join(prose(12_000))]
    for i in range(120):
        passage = list(items[i % 30])
        for _ in range(i // 30):
            passage[rng.randrange(len(passage))] = "x"
        texts.append("\n".join([" ".join(prose(rng.randrange(0, 90))), " ".join(passage).upper(), " ".join(prose(rng.randrange(0, 90)))]))
    texts.append(" ".join(items[30]))
    docs = documents(texts).selectExpr("*", "1 AS item_id", "2 AS hashes", "3 AS block")
    benchmark = spark.createDataFrame(
        [(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (None, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in dc.judge_contamination(docs, benchmark).collect()}
    expected = {i: {j for j, item in enumerate(items[:30]) if brute_force(t, " ".join(item)) >= 0.75} for i, t in enumerate(texts[:-1])}
    got = {i: set(r.item_ids or []) for i, r in rows.items() if i in expected}
    missed = sum(len(expected[i] - got[i]) for i in expected)
    assert not any(got[i] - expected[i] for i in expected) and missed <= 0.01 * sum(map(len, expected.values()))
    assert rows[len(texts) - 1].item_ids == [30] and len(rows) == len(texts)
    clean = dc.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, r in rows.items() if r.kept}
    assert dc.judge_contamination(docs.limit(0), benchmark).count() == 0
