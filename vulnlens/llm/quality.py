"""Quality rules: text statistics and lines that many documents of one host repeat.

The line rule hashes every normalised line and counts, per host, the distinct
documents that hold it. Lines above the limit are boilerplate: they are removed,
and a document left with too little text of its own is rejected.

Copies of one document must not make its lines look like boilerplate. Each
document therefore counts under a sketch, the least hash of five words in a row in
its own lines; own lines are those that few documents hold. Copies mostly share
the sketch, even if some words were edited; documents that only have a menu, a
notice or common phrases in common do not. A copy with hardly any lines of its own
counts under the least hash in all of its lines. A line is boilerplate if enough sketches hold it and they are at
least half as many as the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.tables import saved, words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
# A line is boilerplate from this many distinct documents of its host on.
LINE_DOCUMENTS = 10
# A document is more than an edited copy if this share of its other lines, or of their words, is its own.
DIFFERENT_PERCENT = 25
# A document needs this many words, and this share of its words, outside boilerplate lines.
OWN_WORDS = 5
OWN_PERCENT = 10
# Copies of a table of lines over which a very frequent line's documents are spread.
SALTS = 8


def _doubled(hashes: Column, size: int) -> Column:
    """From the hashes of all runs of ``size`` words, those of all runs of twice as many (the last ones are cut short)."""
    return F.zip_with(hashes, F.slice(hashes, size + 1, F.greatest(F.size(hashes) - size, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _again(windows: Column) -> Column:
    """From sorted ``(hash, position)`` pairs, the sorted positions of hashes that come more than once."""
    def equals(x: Column, j: Column) -> Column:
        return F.coalesce(F.get(windows, j)["h"] == x["h"], F.lit(False))

    marked = F.transform(windows, lambda x, j: F.when(equals(x, j - 1) | equals(x, j + 1), x["i"]))
    return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))


def _covered(positions: Column) -> Column:
    """Words covered by the windows that begin at these positions."""
    start = F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_WINDOW).alias("last"))
    return F.aggregate(
        positions, start,
        lambda x, i: F.struct((x["total"] + F.least(F.lit(REPEAT_WINDOW), i - x["last"])).alias("total"), i.alias("last")),
        lambda x: x["total"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over its whole ``text`` (null: no words) and whether the base rules reject it.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    counted = (
        docs.withColumn("_words", words(F.col("text")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("_lines", filled)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_windows", F.transform("_words", lambda w: F.xxhash64(w)))
    )
    for size in (1, 2, 4):
        counted = counted.withColumn("_windows", _doubled(F.col("_windows"), size))
    counted = counted.withColumn("_windows", F.slice("_windows", 1, F.greatest(F.size("_windows") - REPEAT_WINDOW + 1, F.lit(0))))
    # Most texts repeat no window; only the others need their windows put in order.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (
        counted.withColumn("_placed", F.when(repeats, placed))
        .withColumn("n_repeat_words", F.coalesce(_covered(_again(F.col("_placed"))), F.lit(0)).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .drop("_words", "_lines", "_windows", "_placed")
    )


def _normal(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(" \t\x0b\x0c\r")))


def _least_shingle(hashes: Column) -> Column:
    """The least hash of five words in a row, from the hashes of a line's words; that of its last words if it has fewer."""
    fours = _doubled(_doubled(hashes, 1), 2)
    fives = F.zip_with(fours, F.slice(hashes, 5, F.greatest(F.size(hashes) - 4, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    return F.array_min(F.slice(fives, 1, F.greatest(F.size(hashes) - 4, F.lit(1))))


def _line_words(docs: DataFrame, host: str) -> DataFrame:
    """One row per non-blank line: document, host, hash of the line, the least one of its shingles, and its words."""
    normal = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _normal)
    hashed = F.transform(F.filter(normal, lambda line: line != ""), lambda line: F.struct(
        F.xxhash64(line).alias("line"), F.transform(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)).alias("words")))
    lines = F.transform(hashed, lambda x: F.struct(
        x["line"].alias("line"), _least_shingle(x["words"]).alias("least"), F.size(x["words"]).cast("long").alias("n")))
    # The outer form keeps Spark from adding a filter that would hash every line again.
    return docs.select("doc_id", F.col(host).alias("host"), F.inline_outer(lines)).where("line IS NOT NULL")


def _marked(lines: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """``lines`` joined with ``chosen`` lines of each host; those get a true ``chosen``."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    keys = chosen.select(F.xxhash64("host", "line").alias("key"), salts, F.lit(True).alias("chosen"))
    return lines.withColumn("key", F.xxhash64("host", "line")).withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(
        keys, ["key", "salt"], how)


def _sketched(lines: DataFrame) -> DataFrame:
    """``doc_id, host, line, n, sketch`` for each line that at least ``LINE_DOCUMENTS`` documents of its host hold."""
    frequent = lines.groupBy("host", "line").agg(F.count_distinct("doc_id").alias("documents")).where(F.col("documents") >= LINE_DOCUMENTS)
    own = F.col("chosen").isNull()
    held = _marked(lines, frequent, "left").groupBy("doc_id", "host").agg(
        F.min("least").alias("least"), F.min(F.when(own, F.col("least"))).alias("least_own"), F.max("n").alias("n"),
        F.count("*").alias("all_lines"), F.count_if(own).alias("own_lines"),
        F.sum("n").alias("all_words"), F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own_words"),
        F.collect_list(F.when(~own, F.struct("line", "n"))).alias("frequent"))
    different = ((100 * F.col("own_lines") >= DIFFERENT_PERCENT * (F.col("all_lines") - 1))
                 | (100 * F.col("own_words") >= DIFFERENT_PERCENT * (F.col("all_words") - F.col("n"))))
    sketch = F.coalesce(F.when(different, F.col("least_own")), "least").alias("sketch")
    return held.select("doc_id", "host", sketch, F.inline("frequent"))


def boilerplate(docs: DataFrame, host: str = "source") -> DataFrame:
    """Lines that many documents of the same ``host`` repeat: ``doc_id, boilerplate_words, boilerplate_lines``.

    Gives the words in a document's boilerplate lines, and the lines' hashes. Documents
    without such lines get no row. A null host counts as one host.
    """
    lines = saved(_sketched(saved(_line_words(docs, host), "lines")), "frequent-lines")
    held = lines.groupBy("host", "line", "sketch").agg(F.count_distinct("doc_id").alias("documents"))
    common = held.groupBy("host", "line").agg(F.count("*").alias("sketches"), F.sum("documents").alias("documents")).where(
        (F.col("sketches") >= LINE_DOCUMENTS) & (2 * F.col("sketches") >= F.col("documents")))
    return _marked(lines, common, "inner").groupBy("doc_id").agg(
        F.sum("n").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate_lines"))


def _judged(docs: DataFrame, host: str) -> DataFrame:
    statistics = text_statistics(docs.select("doc_id", "text")).drop("text")
    own = F.col("n_words") - F.col("boilerplate_words")
    return (
        statistics.join(boilerplate(docs, host), "doc_id", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)).cast("long"))
        .withColumn("kept", ~F.col("base_failed") & ((F.col("boilerplate_words") == 0)
                                                    | (own >= OWN_WORDS) & (100 * own >= OWN_PERCENT * F.col("n_words"))))
    )


def judge_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: the text statistics, its boilerplate words, and whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; nulls are
    allowed in each. An empty text fails the base rules. Rows that share an id
    share its boilerplate words.
    """
    return _judged(docs, host).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                                      "kept", "boilerplate_words")


def _own_lines(text: Column, boilerplate_lines: Column) -> Column:
    """``text`` without the lines whose hashes are given; as it is if there are none."""
    own = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(boilerplate_lines, F.xxhash64(_normal(line))))
    return F.when(boilerplate_lines.isNull(), text).otherwise(F.array_join(own, "\n"))


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns, and ``text`` without boilerplate lines.

    Rows that share an id, or have none, stay together: all of them if one is good.
    """
    # Written first: a filter on the verdict would move into the scan and work out the statistics many times over.
    verdicts = saved(_judged(docs, host).select("doc_id", "kept", "boilerplate_lines"), "verdicts")
    good = verdicts.where("kept").groupBy("doc_id").agg(F.any_value("boilerplate_lines").alias("boilerplate_lines"))
    text = _own_lines(docs["text"], good["boilerplate_lines"]).alias("text")
    return docs.join(good, docs["doc_id"].eqNullSafe(good["doc_id"])).select(
        *[text if name == "text" else docs[f"`{name}`"] for name in docs.columns])
