import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vulnlens.llm.packing import balanced_sequences, pack_documents, piece_cost
from vulnlens.llm.tokens import TOKENIZER_FILE


@pytest.mark.parametrize("lengths", [[], [1], [16], [15, 1], [9, 9, 9], [3] * 40, [15, 14, 1, 1, 0, 7], [2, 2, 2, 2, 31]])
def test_pieces_are_covered_once_and_need_no_padding(lengths):
    sequences = balanced_sequences(lengths, 16)
    tokens = [(piece, first + i) for sequence in sequences for piece, first, n in sequence for i in range(n)]
    assert sorted(tokens) == [(piece, i) for piece, n in enumerate(lengths) for i in range(n)]
    sizes = [sum(n for *_, n in sequence) for sequence in sequences]
    assert sizes[: sum(lengths) // 16] == [16] * (sum(lengths) // 16)
    assert all(n & (n - 1) == 0 for n in sizes)


def test_costs_are_closer_than_in_order_of_arrival():
    rng = random.Random(1)
    lengths = [rng.choice([700, 90, 40, 300]) for _ in range(4000)]

    def spread(sequences):
        costs = [sum(piece_cost(n, 1 / 600) for *_, n in sequence) for sequence in sequences]
        return np.std(costs)

    in_order, room = [[]], 1024
    for piece, n in enumerate(lengths):
        while n:
            part = min(n, room)
            in_order[-1].append((piece, 0, part))
            n, room = n - part, room - part
            if not room:
                in_order.append([])
                room = 1024
    whole = sum(lengths) // 1024
    assert spread(balanced_sequences(lengths, 1024, 1 / 600)[:whole]) < 0.75 * spread(in_order[:whole])


def test_sequences_hold_every_token_of_every_document(spark, documents):
    texts = [None, "", "one", "a b  c\n d", "word " * 5000, "é ü 你好 \x1c x", *[f"text {i} " * (i % 40) for i in range(300)], "one"]
    docs = documents(texts).withColumnRenamed("lang", "ids").repartition(3)
    rows = pack_documents(docs, 128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    found, sequences = {}, {}
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        found.setdefault(row.doc_id, []).append((row.start, ids, row.doc_tokens))
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(ids)))
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(found[doc_id])
        assert [i for _, ids, _ in pieces for i in ids] == expected
        assert [start for start, *_ in pieces] == np.cumsum([0, *[len(ids) for _, ids, _ in pieces]])[:-1].tolist()
        assert {n for *_, n in pieces} == {len(expected)}
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == np.cumsum([0, *[n for _, n in pieces]])[:-1].tolist()
        assert (total := sum(n for _, n in pieces)) <= 128 and total & (total - 1) == 0


def test_no_documents_give_no_sequences(spark, documents):
    assert pack_documents(documents(["x"]).limit(0)).count() == 0


def test_the_length_must_be_a_power_of_two(documents):
    with pytest.raises(ValueError):
        pack_documents(documents(["x"]), 1000)
