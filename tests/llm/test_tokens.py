"""Token files: exact round trip against encoding whole texts."""

import io
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from vulnlens.llm import token_codes, tokens


def test_any_token_can_be_read_alone():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, high, 5000) for high in (200, 60_000, 2**32 - 1)]).astype(np.uint32)
    rng.shuffle(ids)
    out = io.BytesIO()
    token_codes.write_codes(out, ids, [5, None, 7], np.array([0, 0, 9000, len(ids)]))
    file = token_codes.TokenFile(out)
    assert all(file.token(i) == ids[i] for i in [0, 1, 4095, 4096, 4097, 8192, *range(0, len(ids), 97), len(ids) - 1])
    assert (file.tokens(0, len(ids)) == ids).all() and (file.tokens(4000, 9001) == ids[4000:9001]).all()
    assert file.doc_ids() == [5, None, 7] and file.starts().tolist() == [0, 0, 9000, len(ids)]


def made_up_texts():
    rng = random.Random(11)
    parts = ["word", "Éa", "12", "'s", "'ll", "--", "\n", "\t", " ", "  ", " ", "　", "\x1c", "\x85", "ß!", "<|endoftext|>", "🙂", "don't"]
    texts = [None, "", " ", "  ", " a", "a ", "a  ", "\n a", " \n b", "a \n  b"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 80))) for _ in range(400)]
    return [*texts, " ".join(f"w{rng.randrange(10**5)}" for _ in range(60_000))]


def test_files_hold_the_ids_of_whole_texts(documents, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 500)
    texts = made_up_texts()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    docs = documents(texts).selectExpr("*", "1 AS part", "'x' AS path")
    rows = sorted(tokens.token_digests(tokens.write_token_files(docs)).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:200]
        start += len(ids)
    assert tokens.token_digests(tokens.write_token_files(docs.limit(0))).count() == 0
