"""Merge conversations that begin alike into one weighted prefix trie.

Training on each distinct prefix once saves the tokens that conversations share.
A node of the trie is a distinct sequence of first turns; the root has none.

Identical conversations are collapsed first: one of them stands for all, with
their number as its weight and a digest of their ids. Sequences that are a proper
prefix of another are told apart from the leaves by an anti-join. Everything about
a node is then a sum over the weighted sequences that pass through it. Prefixes are
compared by 128-bit hashes, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vulnlens.llm.tables import saved

# Ids of a block are joined to one text, so that even the ids of a very common conversation are few rows.
ID_BLOCK = 100

_KEY = ["key1", "key2"]
_SEQUENCES = "key1 long, key2 long, conv_id long, weight long, total long, ends_sha256 string"


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _hashed_turns(turns: DataFrame, *others: Column) -> DataFrame:
    """``conv_id``, the keys that order its turns, the length of each turn's text, and ``others``."""
    return turns.select(
        "conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), _text("role").alias("role"),
        F.xxhash64(_text("role"), _text("text")).alias("hash1"), F.xxhash64(F.lit("turn"), _text("text"), _text("role")).alias("hash2"),
        F.length(_text("text")).cast("long").alias("chars"), *others)


def _in_order() -> WindowSpec:
    """A conversation's rows: the root, then its turns, null first."""
    return Window.partitionBy("conv_id").orderBy("kind", "turn", "role", "hash1", "hash2")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: the prefix that ends there, its parent, and the characters before its last turn."""
    roots = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.lit(0).cast("long").alias("hash1"), F.lit(0).cast("long").alias("hash2"), F.lit(0).cast("long").alias("chars"))
    order = _in_order()
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = _hashed_turns(turns).unionByName(roots).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    # Each turn is hashed with its place; the exclusive or of a conversation's first hashes stands for that prefix.
    keyed = (placed.withColumn("key1", F.bit_xor(F.xxhash64("depth", "hash1", "hash2")).over(upto))
             .withColumn("key2", F.bit_xor(F.xxhash64("hash2", "hash1", "depth")).over(upto)))
    return keyed.select(
        "conv_id", "depth", *_KEY, F.lag("key1").over(order).alias("parent1"), F.lag("key2").over(order).alias("parent2"),
        (F.sum("chars").over(upto) - F.col("chars")).alias("before"), "chars", F.lead("depth").over(order).isNull().alias("is_end"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each sequence, whose blocks come in order, without ever holding all of them."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key1, key2, _, first, ids, weight, total in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current[:2] != [key1, key2]:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = [key1, key2, first, 0, total], hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
            current[3] += weight
        yield _sequence_rows(done)
    if current:
        yield _sequence_rows([(*current, digest.hexdigest())])


def _sequence_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _SEQUENCES.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "ends_sha256" else pa.int64()) for n, c in zip(names, columns)], names)


def distinct_sequences(prefixes: DataFrame) -> DataFrame:
    """Identical conversations as one row: the least ``conv_id``, their number as ``weight``, and a digest of all their ids."""
    blocks = prefixes.where("is_end").groupBy(*_KEY, F.expr(f"conv_id DIV {ID_BLOCK}").alias("block")).agg(
        F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        F.count("*").alias("weight"), F.max(F.col("before") + F.col("chars")).alias("total"))
    return blocks.repartition(*_KEY).sortWithinPartitions(*_KEY, "block", "first").mapInArrow(_digest_ends, _SEQUENCES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists the ``conv_id`` of all conversations, if some have no
    turns. Turns are ordered by ``turn``, null first; those that share a number by
    role, then by a hash of their text. Repeated rows are turns of their own. A null role or text counts as
    empty; ``conv_id`` is never null.

    A node is named by ``depth`` and the least ``conv_id`` that begins with it. Columns:
    ``parent_conv_id``; ``n_convs`` that begin with it; ``n_children``; ``n_leaves`` below
    or at it; ``saved_tokens``, the characters of repeated last turns in its subtree;
    ``ends_sha256``, the digest of the comma-joined ids of the conversations that end there.
    """
    prefixes = saved(_prefixes(turns, turns if conversations is None else conversations), "prefixes")
    sequences = saved(distinct_sequences(prefixes), "sequences")
    paths = saved(prefixes.join(sequences.select("conv_id", "weight", "total"), "conv_id"), "paths")
    nodes = saved(paths.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "parent1", "parent2", "before")]), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2")).agg(
        F.count("*").alias("n_children"))
    leaves = sequences.join(children, _KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # The nodes named by one conversation, if any, are the lower end of its path. Counted there alone, each node counts once.
    tops = nodes.groupBy("conv_id").agg(F.min("before").alias("top"))
    every_turn = F.col("weight") * (F.col("total") - F.col("before"))
    each_node_once = F.col("total") - F.greatest("before", F.coalesce("top", "total"))
    sums = paths.join(tops, "conv_id", "left").join(leaves, "conv_id", "left").groupBy(*_KEY).agg(
        F.count("leaf").alias("n_leaves"), F.sum(every_turn - each_node_once).alias("saved_tokens"))

    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, _KEY).join(children, _KEY, "left").join(sequences.select(*_KEY, "ends_sha256"), _KEY, "left")
        .join(parents, ["parent1", "parent2"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )


def node_turns(trie: DataFrame, turns: DataFrame) -> DataFrame:
    """``trie`` with the ``role`` and ``text`` of each node's last turn; both null for the root."""
    numbered = _hashed_turns(turns, _text("text").alias("text")).select(
        "conv_id", F.row_number().over(_in_order()).cast("long").alias("depth"), "role", "text")
    return trie.join(numbered, ["conv_id", "depth"], "left")
