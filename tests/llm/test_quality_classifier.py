"""The co-trained classifier's accuracy on documents whose labels it has not seen."""

import random

from vulnlens.llm.quality_classifier import score_quality


def test_held_out_accuracy(spark):
    """Good documents are prose, bad ones shout; sources differ in how many bad ones they hold. All texts are made up."""
    rng = random.Random(8)
    rows, truth = [], {}
    for i in range(900):
        source = rng.randrange(6)
        truth[i] = int(rng.random() > (0.8 if source == 0 else 0.15))
        words = [rng.choice(["alpha", "beta", "gamma", "delta", "été"]) for _ in range(rng.randrange(5, 80))]
        text = " ".join(words) if truth[i] else " ".join(w.upper() + "!!" if rng.random() < 0.4 else w for w in words)
        rows.append((i, text, f"s{source}", "en", len(text)))
    rows += [(None, None, None, None, None), (2000, "", None, "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").selectExpr("*", "1 AS score", "2 AS quality")
    labels = spark.createDataFrame([(i, truth[i]) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality long")
    scored = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored.values())
    right = sum(scored[i].kept == bool(truth[i]) for i in range(300, 900)) / 600
    assert right >= 0.95
    unlabelled = score_quality(docs, labels.limit(0)).collect()
    assert len(unlabelled) == 902 and all(r.kept and r.score is None for r in unlabelled)


def test_a_rare_source_is_learned_from_documents_without_labels(spark):
    """Its documents are the only ones without labels; their texts tell the metadata view what the source is like."""
    rng = random.Random(5)
    good, bad = "abcdefgh", "0123456789#$%"

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=6)) for _ in range(60))

    rows = [(i, text(good if i % 2 else bad), f"s{i % 7}", "en", 400) for i in range(2000)]
    rows += [(i, text(bad), "rare", "en", 400) for i in range(2000, 2060)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2000)], "doc_id long, quality int")
    scores = {r.doc_id: r.metadata_score for r in score_quality(docs, labels).collect()}
    assert max(scores[i] for i in range(2000, 2060)) < 0.2 < min(scores[i] for i in range(2000))
