"""Estimate a text's severity from the words that texts of known severity use.

A naive Bayes classifier as two aggregations. Words are hashed into a fixed
number of buckets, so the table of counts has a known size, however many words
there are. A text's own severity is taken out of all counts before it is
estimated. Only words whose severities clearly differ from those of all texts
count, so that texts without such words get the commonest severity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.session import materialize

SEVERITIES = ("NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL")
WORD_BUCKETS = 1 << 18
# A word counts if a severity is this many standard deviations, and as many texts, from its expected number.
CLEAR = 4


def _words(text: Column) -> Column:
    """The distinct word buckets of a text."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")))


def estimate_severity(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (``key``, ``text``, ``severity``) as ``key, severity, estimated``.

    ``key`` is unique. The estimate is NULL if the text is NULL or blank, or if no other
    row with a text has a known severity.
    """
    known = [F.coalesce(F.col("severity") == s, F.lit(False)) for s in SEVERITIES]
    texts = materialize(rows.select(key, "severity", F.when(F.col("text").rlike(r"\S"), _words(F.col("text"))).alias("words")))
    totals = texts.where("words IS NOT NULL").agg(*[F.count_if(k) for k in known]).first()
    counts = texts.select("severity", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(k).alias(f"n{i}") for i, k in enumerate(known)])

    # All counts without the text's own.
    own = [F.when(k, 1).otherwise(0) for k in known]
    of_severity = [F.lit(total) - o for total, o in zip(totals, own)]
    with_word = [F.coalesce(f"n{i}", F.lit(0)) - F.when(F.col("word").isNull(), 0).otherwise(o) for i, o in enumerate(own)]
    texts_known, word_known = reduce(Column.__add__, of_severity), reduce(Column.__add__, with_word)
    share = [n / F.greatest(texts_known, F.lit(1)) for n in of_severity]
    clear = reduce(Column.__or__, [F.abs(c - word_known * p) > CLEAR * (1 + F.sqrt(word_known * p * (1 - p))) for c, p in zip(with_word, share)])
    usual = (word_known + 1) / (texts_known + 2)
    evidence = [F.sum(F.when(clear, F.log((c + usual) / (n + 1))).otherwise(0.0)).alias(f"e{i}") for i, (c, n) in enumerate(zip(with_word, of_severity))]

    # Few enough rows to send to every task: one per bucket at most.
    held = texts.where("words IS NOT NULL").select(key, "severity", F.explode_outer("words").alias("word")).join(F.broadcast(counts), "word", "left")
    summed = held.groupBy(key, "severity").agg(*evidence)
    candidates = [F.when(n > 0, F.struct((F.log(n.cast("double")) + F.col(f"e{i}")).alias("score"), F.lit(s).alias("severity")))
                  for i, (s, n) in enumerate(zip(SEVERITIES, of_severity))]
    estimated = summed.select(key, F.greatest(*candidates)["severity"].alias("estimated"))
    return texts.select(key, "severity").join(estimated, key, "left")
