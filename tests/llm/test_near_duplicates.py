"""Near-duplicate components against brute force over all pairs."""

import random
import re

from vulnlens.llm import near_duplicates as nd


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in range(len(texts))}


def made_up_texts():
    """Chains of edited copies, exact copies, short and blank texts, made up for the test."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = [None, "", " \n\t", "one two", "ONE  two", "one two three", "x", "a\x0bb\x0cc d e", "A b c D e"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(6, 150))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(base))
            for _ in range(rng.randrange(0, 4)):
                base = list(base)
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(30_000)))
    return texts


def test_components_equal_brute_force(documents):
    texts = made_up_texts()
    rows = nd.near_duplicate_classes(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(texts)
    assert len(rows) == len(texts)


def test_small_tiles_find_the_same(documents, monkeypatch):
    monkeypatch.setattr(nd, "TILE_ROWS", 2)
    test_components_equal_brute_force(documents)


def test_one_of_each_stays_with_its_columns(spark, documents):
    docs = documents(["a b c d e f"] * 3 + [None, "z"]).selectExpr("*", "'x' AS signature", "1 AS hi", "2 AS root")
    unnamed = docs.where("doc_id = 4").selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:])
    kept = nd.keep_one_of_each(docs.unionByName(docs.where("doc_id = 0")).unionByName(unnamed))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 3), (False, 4), (True, 0)]
    assert nd.near_duplicate_classes(docs.limit(0)).count() == 0
