"""Near-duplicate documents by b-bit MinHash.

Every document's distinct five-word shingles are reduced to ``HASHES`` minima.
Their ``BITS`` low bits, packed as bit planes, are its signature; bands of
``ROWS`` whole minima say which documents to compare. Two signatures estimate
the similarity by bit counts, corrected for low bits that agree by chance, and
pairs near or above the threshold are confirmed on their full shingle sets.

Work stays linear in a group of copies: equal sets count as one class, and the
least class of a bucket is its hub. Each class is first compared with the few hubs
that share most of its buckets only, and what this links needs no further
comparison. Only buckets that still hold unlinked classes
are compared in full, in tiles of bounded size, so no link between different
texts is lost to a cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.components import components
from vulnlens.llm.shingles import mix, shingle_sets, text_chunks
from vulnlens.llm.tables import saved

SIMILARITY_PERCENT = 75
HASHES = 512
BITS = 4
# A pair at the threshold shares no band of six minima, out of 53, with a chance of 3e-5.
ROWS = 6
BANDS = 53
# The estimate's standard deviation is 0.02 at the threshold; pairs within four of them are confirmed exactly.
MARGIN = 0.08
# Hubs with which a class is compared before any other.
FIRST_HUBS = 3
TILE_ROWS = 2048
GROUP_ROWS = 20_000

_FACTORS = np.random.default_rng(20240331).integers(0, 2**32, (HASHES, 2), dtype=np.uint32) | np.uint32(1)
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _minima(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """``HASHES`` minima for each non-empty set, one row per hash function."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    hashed, out = np.empty_like(short), np.empty((HASHES, len(begin)), np.uint32)
    for i, (factor, shift) in enumerate(_FACTORS):
        np.multiply(short, factor, out=hashed)
        hashed += shift
        np.minimum.reduceat(hashed, begin, out=out[i])
    return out


def _signatures(minima: np.ndarray) -> np.ndarray:
    """Low bits of the minima as packed bit planes, one row per document."""
    low = mix(minima.astype(np.uint64))
    planes = [np.packbits(((low >> np.uint64(j)) & np.uint64(1)).astype(np.uint8).T, axis=1) for j in range(BITS)]
    return np.concatenate(planes, axis=1)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = []
    for band in range(BANDS):
        key = np.full(minima.shape[1], band + 1, np.uint64)
        for row in minima[band * ROWS: (band + 1) * ROWS]:
            key = mix(key ^ row)
        keys.append(key)
    return np.stack(keys, axis=1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch["text"]):
            values, first = shingle_sets(data, offsets)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
            mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(values))])
            signatures: list = [None] * (end - row)
            bands: list = [None] * (end - row)
            if len(full):
                minima = _minima(values, first[:-1][full])
                packed, keys = _signatures(minima), _band_keys(minima).view(np.int64)
                for i, doc in enumerate(full.tolist()):
                    signatures[doc], bands[doc] = packed[i].tobytes(), keys[i]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][row:end].cast(pa.int64()), pa.array(counts),
                 pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                 pa.array((mixed[first[1:]] - mixed[first[:-1]]).view(np.int64)),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, HASHES * BITS // 64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of signature rows: the share of equal low bits, less those equal by chance."""
    planes = (a ^ b).reshape(len(a), BITS, HASHES // 64)
    same = 1 - np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1) / HASHES
    return (same - 2.0**-BITS) / (1 - 2.0**-BITS)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = SIMILARITY_PERCENT / 100 - MARGIN
    for batch in batches:
        if batch.num_rows:
            near = estimate(_matrix(batch["sig_hi"]), _matrix(batch["sig_lo"])) >= least
            yield batch.select(["hi", "lo"]).filter(pa.array(near))


def _tile_pairs(table: pa.Table) -> pa.Table:
    """Pairs of one tile's classes, from different components, whose signatures look similar.

    Rows are sorted by tile; step ``d`` compares each row with the ``d``-th
    after it, for all tiles at once. A pair that shares several buckets comes
    from the first of them only.
    """
    table = table.combine_chunks().sort_by([("tile", "ascending")])
    tile, doc, root, side = (table[c].to_numpy() for c in ("tile", "id", "root", "side"))
    crossing, signatures = table["crossing"].to_numpy(), _matrix(table["signature"])
    band, bands = table["band"].to_numpy(), pc.list_flatten(table["bands"]).to_numpy().reshape(-1, BANDS)
    his, los, step = [], [], 1
    while step < len(tile):
        same = np.flatnonzero(tile[step:] == tile[:-step])
        if not len(same):
            break
        a, b = same, same + step
        open_ = (root[a] != root[b]) & (~crossing[a] | (side[a] != side[b]))
        a, b = a[open_], b[open_]
        near = estimate(signatures[a], signatures[b]) >= SIMILARITY_PERCENT / 100 - MARGIN
        a, b = a[near], b[near]
        first = (bands[a] == bands[b]).argmax(axis=1)
        here = bands[a, first] == band[a]
        his.append(np.maximum(doc[a[here]], doc[b[here]]))
        los.append(np.minimum(doc[a[here]], doc[b[here]]))
        step += 1
    empty = [np.zeros(0, np.int64)]
    return pa.table({"hi": np.concatenate(his or empty), "lo": np.concatenate(los or empty)})


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(batch.num_rows, dtype=bool)
        for row, end, data, offsets in text_chunks(batch["text_hi"]):
            values, first = shingle_sets(data, offsets)
            others = batch["text_lo"][row:end]
            for low, high, more, cuts in text_chunks(others):
                other, begin = shingle_sets(more, cuts)
                for i in range(low, high):
                    a, b = values[first[i]: first[i + 1]], other[begin[i - low]: begin[i - low + 1]]
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    linked[row + i] = 100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both)
        yield batch.select(["hi", "lo"]).filter(pa.array(linked))


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("hi"), F.col("text").alias("text_hi")), "hi")
        .join(texts.select(F.col("doc_id").alias("lo"), F.col("text").alias("text_lo")), "lo")
        .select("hi", "lo", "text_hi", "text_lo").mapInArrow(_confirm, "hi long, lo long")
    )


def _short(key: Column) -> Column:
    """The high half of a band key, which is enough to compare the bands of two classes."""
    return F.shiftright(key, 32).cast("int")


def _tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of the buckets that still hold unlinked classes, dealt to tiles of bounded size.

    A bucket's classes in the hub's component (its head) are compared with the
    rest, and the rest with itself. Each part is cut into blocks of about
    ``TILE_ROWS`` rows; a tile is a pair of blocks.
    """
    placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    hub_root = roots.select(F.col("id").alias("hub"), F.col("root").alias("hub_root"))
    placed = placed.join(hub_root, "hub", "left").withColumn(
        "head", F.col("root") == F.coalesce("hub_root", "hub")).drop("hub_root")
    sizes = placed.groupBy("key").agg(F.sum(F.col("head").cast("long")).alias("n_head"), F.count("*").alias("n")).where("n > n_head")
    sizes = sizes.select("key", F.ceil(F.col("n_head") / TILE_ROWS).alias("heads"),
                         F.ceil((F.col("n") - F.col("n_head")) / TILE_ROWS).alias("rests"))
    block = F.pmod(F.xxhash64("id"), F.when(F.col("head"), F.col("heads")).otherwise(F.col("rests")))
    dealt = placed.join(sizes, "key").withColumn("block", block)
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.when(F.col("head"), F.col("rests")).otherwise(F.col("heads")) - 1),
                         lambda i: F.struct(F.when(F.col("head"), F.xxhash64("key", F.lit(0), "block", i)).otherwise(
                             F.xxhash64("key", F.lit(0), i, "block")).alias("tile"), F.lit(True).alias("crossing"),
                             F.when(F.col("head"), F.lit(-1).cast("long")).otherwise(F.lit(-2).cast("long")).alias("side")))
    within = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1),
                         lambda i: F.struct(F.xxhash64("key", F.lit(1), F.least(i, "block"), F.greatest(i, "block")).alias("tile"),
                                            (i != F.col("block")).alias("crossing"), F.col("block").alias("side")))
    every = F.when(F.col("head"), across).otherwise(F.concat(across, within))
    return dealt.withColumn("band", _short(F.col("key"))).select("id", "root", "band", F.inline(every))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its set size, component and whether it stays.

    Columns ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the
    least ``doc_id`` reachable over links of at least ``SIMILARITY_PERCENT``
    percent similar shingle sets, itself included; ``kept`` marks that document.
    Null, empty and blank texts have no shingles and link with nothing. A row
    without ``doc_id`` links with nothing, has a null component and is kept.
    Rows with the same id and text are returned as often as they come.
    """
    sketches = saved(docs.select("doc_id", "text").mapInArrow(_sketch, _SKETCH), "sketches")
    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(named.groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
    least = named.join(classes.select(F.col("id").alias("doc_id"), *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"])
    keyed = saved(least.select(F.col("doc_id").alias("id"), "signature", "bands"), "signatures")

    members = keyed.select("id", F.explode("bands").alias("key"))
    hubs = members.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    members = saved(members.join(hubs, "key"), "members")
    signed = keyed.select("id", "signature")
    shared = members.where("id > hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
    nearest = F.sort_array(F.collect_list(F.struct("n", "hub")), asc=False)
    stars = shared.groupBy(F.col("id").alias("hi")).agg(F.slice(nearest, 1, FIRST_HUBS).alias("hubs")).select("hi", F.explode("hubs.hub").alias("lo"))
    likely = (
        stars.join(signed.toDF("hi", "sig_hi"), "hi").join(signed.toDF("lo", "sig_lo"), "lo")
        .mapInArrow(_likely, "hi long, lo long")
    )
    links = saved(_linked(likely, docs), "links")
    roots = components(links)

    tiles = saved(_tiles(members, roots), "tiles")
    n_groups = max(1, -(-tiles.count() // GROUP_ROWS))
    pairs = (
        tiles.join(keyed.select("id", "signature", F.transform("bands", _short).alias("bands")), "id")
        .groupBy(F.pmod("tile", F.lit(n_groups)).alias("part")).applyInArrow(_tile_pairs, "hi long, lo long")
    )
    bridges = saved(_linked(pairs, docs), "bridges")
    if bridges.take(1):
        roots = components(links.unionByName(bridges))

    found = classes.join(roots, "id", "left").select(*same, F.coalesce("root", "id").alias("component_id"))
    return (
        sketches.join(found, same, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without its near duplicates: of each component the document with the least id stays.

    All columns are returned. Of rows with the same id one stays.
    """
    kept = near_duplicate_classes(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
