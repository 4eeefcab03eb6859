import hashlib
import random

from vulnlens.llm.conversation_trie import node_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """The trie of ``{conv_id: [(role, text), ...]}`` by walking every node."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        leaves = [n for n in below if not any(len(o) == len(n) + 1 and o[:-1] == n for o in below)]
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(other) == len(node) + 1 for other in below), len(leaves),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def as_rows(trie):
    return sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                  for r in trie.collect())


def test_equals_a_walk_over_all_nodes(spark):
    rng = random.Random(3)
    # Made-up chats: few different turns, so that many of them begin alike or are the same.
    conversations = {i: [(rng.choice("ua"), rng.choice(["", "yes", "no", "é"])) for _ in range(rng.randrange(5))] for i in range(250)}
    conversations |= {1000 + i: [("u", "the same"), ("a", "answer")] for i in range(400)}
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = as_rows(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids))
    assert found == sorted(brute_force(conversations))


def test_nulls_ties_and_repeated_rows(spark):
    # Made-up chats with a null turn, null texts and a repeated row.
    rows = [(1, None, None, None, ""), (1, 2, "u", "b", ""), (2, None, "", "", ""), (2, 5, "u", "b", ""), (3, 0, "u", "b", ""), (3, 0, "u", "b", "")]
    expected = brute_force({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b")], 3: [("u", "b"), ("u", "b")]})
    turns = spark.createDataFrame(rows, SCHEMA)
    trie = prefix_trie(turns)
    assert as_rows(trie) == sorted(expected)
    texts = {(r.conv_id, r.depth): (r.role, r.text) for r in node_turns(trie, turns.drop("depth")).collect()}
    assert texts == {(1, 0): (None, None), (1, 1): ("", ""), (1, 2): ("u", "b"), (3, 1): ("u", "b"), (3, 2): ("u", "b")}


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    trie = as_rows(prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7,), (12,), (7,)], "conv_id long")))
    assert trie == sorted(brute_force({7: [], 12: []}))
