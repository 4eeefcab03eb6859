"""Find benchmark passages in documents by SimHash windows and a multi-index Hamming search.

A document window of a benchmark item's size gets a 64-bit SimHash over its
words. Fingerprints are cut into five blocks; two that differ in at most
``RADIUS`` bits differ in at most ``RADIUS // 5`` bits of some block. The index
holds every item under all block values that near, so an equality join on blocks
finds all fingerprints within the radius. A candidate counts if its five-word
shingles, each weighted by its number of occurrences, are similar enough.

A window that similar shares a shingle with the item. So only windows around a
shingle of some benchmark item get a fingerprint; this drops no match.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.tables import saved, words

SHINGLE = 5
SIMILARITY = 0.75
# At the threshold, fingerprints differ in 11 bits on average, with a standard deviation of 3.
RADIUS = 19
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
# A longer item is searched for in parts of about this many words.
PART_WORDS = 150


def _word_hashes(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def _pairs(left: Column, right: Column, shift: int) -> Column:
    """Hashes of each element of ``left`` with that of ``right`` ``shift`` places on; the last ones are cut short."""
    return F.zip_with(left, F.slice(right, shift + 1, F.greatest(F.size(right) - shift, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _with_shingles(table: DataFrame) -> DataFrame:
    """Adds ``shingles``: the hashes of all runs of five words of ``hashes``, in text order."""
    twos = table.withColumn("_two", _pairs(F.col("hashes"), F.col("hashes"), 1))
    fours = twos.withColumn("_four", _pairs(F.col("_two"), F.col("_two"), 2))
    fives = fours.withColumn("shingles", _pairs(F.col("_four"), F.col("hashes"), 4))
    last = F.greatest(F.size("hashes") - SHINGLE + 1, F.lit(0))
    return fives.withColumn("shingles", F.slice("shingles", 1, last)).drop("_two", "_four")


def fingerprint(hashes: Column) -> Column:
    """The SimHash of a list of word hashes: each bit is the one that most of the words have."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return 2 * ones > F.size(hashes)

    one = F.lit(1).cast("long")
    bits = [F.when(majority(F.lit(b)), F.shiftleft(one, b)).otherwise(F.lit(0).cast("long")) for b in range(64)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _block_values(print_: Column) -> list[Column]:
    return [F.shiftrightunsigned(print_, start).bitwiseAND(F.lit((1 << width) - 1)) for start, width in BLOCKS]


def _near_blocks(print_: Column) -> Column:
    """``(block, value)`` of every block value within the radius's share of bits."""
    def near(number: int, width: int, value: Column) -> Column:
        flips = [sum(1 << i for i in bits) for n in range(RADIUS // len(BLOCKS) + 1) for bits in combinations(range(width), n)]
        return F.transform(F.lit(flips).cast("array<long>"),
                           lambda flip: F.struct(F.lit(number).alias("block"), value.bitwiseXOR(flip).alias("value")))

    return F.concat(*[near(k, BLOCKS[k][1], value) for k, value in enumerate(_block_values(print_))])


def benchmark_parts(benchmark: DataFrame) -> DataFrame:
    """Items as ``item_id, hashes, shingles``; long ones in parts. Items of under five words say too little and are left out."""
    hashed = benchmark.select("item_id", _word_hashes(F.col("text")).alias("all")).where(F.size("all") >= SHINGLE)
    n_parts = F.ceil(F.size("all") / PART_WORDS).cast("int")
    length = F.ceil(F.size("all") / n_parts).cast("int")
    cut = hashed.select("item_id", "all", length.alias("length"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"))
    return _with_shingles(cut.select("item_id", F.slice("all", F.col("part") * F.col("length") + 1, F.col("length")).alias("hashes"))
                          ).where(F.size("shingles") > 0)


def _windows(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """Item-sized windows of the documents around shingles that some item has: ``doc_id, hashes, shingles``."""
    places = saved(parts.select(F.size("hashes").alias("length"), F.posexplode("shingles").alias("offset", "shingle"))
                   .distinct(), "places")
    shingled = _with_shingles(docs.select("doc_id", _word_hashes(F.col("text")).alias("hashes")))
    # The outer form keeps Spark from adding a filter that would hash every text again.
    hits = shingled.select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle")).join(places, "shingle")
    begins = hits.select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length").distinct()
    found = saved(begins.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("windows")), "windows")
    texts = docs.join(found, "doc_id").select("doc_id", "windows", _word_hashes(F.col("text")).alias("all"))
    cut = texts.select("doc_id", "all", F.inline("windows")).select(
        "doc_id", F.slice("all", F.col("start") + 1, F.col("length")).alias("hashes"))
    return _with_shingles(cut.distinct())


def similarity(a: Column, b: Column) -> Column:
    """Weighted similarity of two shingle lists: occurrences in common over all occurrences."""
    def times(shingles: Column, x: Column) -> Column:
        return F.size(F.filter(shingles, lambda y: y == x))

    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity`` of every document that holds a benchmark item, or a part of a long one.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Null and short texts match nothing; rows without ``doc_id`` are not
    searched. Letter case and white space make no difference.
    """
    parts = saved(benchmark_parts(benchmark), "parts")
    windows = saved(_windows(docs.where("doc_id IS NOT NULL"), parts), "prints").withColumn("print", fingerprint(F.col("hashes")))
    index = saved(parts.select("item_id", F.col("shingles").alias("wanted"), fingerprint(F.col("hashes")).alias("item_print"))
                  .select("item_id", "wanted", "item_print", F.inline(_near_blocks(F.col("item_print")))), "index")
    blocks = F.array(*[F.struct(F.lit(k).alias("block"), v.alias("value")) for k, v in enumerate(_block_values(F.col("print")))])
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    looked_up = saved(windows, "windows").select("doc_id", "shingles", "print", F.inline(blocks))
    pairs = looked_up.join(index, (looked_up["block"] == index["block"]) & (looked_up["value"] == index["value"]) & near)
    scored = pairs.select("doc_id", "item_id", "shingles", "wanted").distinct().withColumn(
        "similarity", similarity(F.col("shingles"), F.col("wanted")))
    return scored.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def judge_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: the benchmark items that it holds, the highest similarity, and whether it is kept."""
    found = contaminated(docs, benchmark).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("item_ids").isNull().alias("kept"), "item_ids", "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")
