"""Encode documents to token ids, write them as directly addressable codes and read them back.

Byte-level BPE never joins two words, so a text is cut before each space that a
word follows, and each distinct piece is encoded once by the tokenizer and then
looked up. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlens.llm.files import locate, new_file
from vulnlens.llm.shingles import CHUNK_BYTES
from vulnlens.llm.tables import saved
from vulnlens.llm.token_codes import TokenFile, write_codes
from vulnlens.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
# Tokens after which a file is closed, so that a task's memory stays bounded.
FILE_TOKENS = 8_000_000
KNOWN_PIECES = 800_000
READ_TOKENS = 1_000_000
JOINED_PIECES = 64
# How byte-level vocabularies write a space.
SPACE = "\u0120"

_MANIFEST = "part long, number long, path string, n_tokens long"


class PieceEncoder(dict):
    """Encodes texts through a table of pieces that have come before.

    Keys are the pieces after a space, the first piece of a text as a tuple, and
    None for the end of a document. Values are places in the table of ids.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._has_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._has_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self[None] = 0
        self._new: list[str] = []  # in the order of their places
        self._ids, self._begin = np.array([END_OF_DOCUMENT], np.uint32), np.array([0, 1])

    def __missing__(self, piece: str | tuple[str]) -> int:
        if isinstance(piece, tuple):
            text = piece[0]
        elif not piece or piece[0].isspace():
            return -1  # the space before belongs to a run of white space
        else:
            text = " " + piece
        self[piece] = place = len(self)
        self._new.append(text)
        return place

    def _pieces(self, text: str) -> list:
        pieces = text.split(" ")
        if "" in pieces or re.search(r" \s", text):
            pieces = re.split(r" (?=\S)", text)
        pieces[0] = (pieces[0],)
        pieces.append(None)
        return pieces

    def _learn(self) -> None:
        """Encode the new pieces.

        Those with no space but the first are joined and encoded together, which takes
        a fraction of the time and memory of one call each. Each begins at the only
        kind of token with a space in front. The other pieces are encoded alone.
        """
        found, lengths = [], []
        for is_word, run in groupby(self._new, lambda piece: piece.rfind(" ") == 0):
            pieces, step = list(run), JOINED_PIECES if is_word else 1
            for at in range(0, len(pieces), step):
                ids = self._tokenizer.encode_batch_fast(["".join(pieces[at: at + step])], add_special_tokens=False)[0].ids
                found.append(np.array(ids, np.uint32))
                begin = np.flatnonzero(self._has_space[found[-1]]) if is_word else [0]
                lengths.append(np.diff(begin, append=len(ids)))
        self._begin = np.concatenate([self._begin, self._begin[-1] + np.cumsum(np.concatenate(lengths))])
        self._ids = np.concatenate([self._ids, *found])
        self._new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end of document, and the number of each."""
        if len(self) > KNOWN_PIECES:
            self._forget()
        pieces, counts = [], []
        for text in texts:
            own = self._pieces(text)
            pieces += own
            counts.append(len(own))
        places = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        if self._new:
            self._learn()
        lengths = self._begin[places + 1] - self._begin[places]
        upto = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._begin[places] - upto + lengths, lengths) + np.arange(int(upto[-1]))]
        ends = upto[np.cumsum(counts) - 1]
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this process; its table serves all tasks that run here one after another."""
    return PieceEncoder(tokenizer_json)


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str | None = None) -> Broadcast:
    """The text of a tokenizer file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _written(folder: str, tokenizer_json):
    """A task function that encodes its documents into files and returns one manifest row for each."""
    def flush(number: int, doc_ids: list, ids: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        path = new_file(folder, ".tokens")
        system, name = locate(path)
        with system.open_output_stream(name) as out:
            write_codes(out, np.concatenate(ids), doc_ids, starts)
        part = TaskContext.get().partitionId()
        return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path], "n_tokens": [int(starts[-1])]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, doc_ids, ids, lengths, size = piece_encoder(tokenizer_json.value), 0, [], [], [], 0
        for names, texts in text_runs(batches):
            found, counts = encoder.encode(texts)
            doc_ids += names
            ids.append(found)
            lengths.append(counts)
            size += len(found)
            if size >= FILE_TOKENS:
                yield flush(number, doc_ids, ids, lengths)
                number, doc_ids, ids, lengths, size = number + 1, [], [], [], 0
        if doc_ids:
            yield flush(number, doc_ids, ids, lengths)

    return write


def write_token_files(docs: DataFrame, tokenizer_path: str | None = None, order: Sequence[Column] = ()) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files, in ascending ``order`` or else by ``doc_id``.

    Returns the manifest: ``path``, ``n_tokens`` and ``start``, the tokens of all
    files before. A null text counts as empty. By ``doc_id``, a null comes first,
    and rows with the same id are ordered by text. Each document ends with id 0.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    keys = [key.alias(f"key{i}") for i, key in enumerate(order)]
    by = [f"key{i}" for i in range(len(keys))] or ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text", *keys).repartitionByRange(*by).sortWithinPartitions(*by).select("doc_id", "text")
    files = saved(ordered.mapInArrow(_written(run_folder(spark, "token-files"), tokenizer), _MANIFEST), "manifest")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            system, name = locate(path)
            with system.open_input_file(name) as source:
                file = TokenFile(source)
                starts, sums, block, at = file.starts(), [], np.zeros(0, "<u4"), 0
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    if b > at + len(block):
                        block, at = file.tokens(a, max(b, min(file.n_tokens, a + READ_TOKENS))), a
                    sums.append(zlib.crc32(block[a - at: b - at]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.doc_ids(), pa.int64()), "start": pa.array(starts[:-1] + start),
                    "n_tokens": pa.array(np.diff(starts)), "ids_crc32": pa.array(sums, pa.int64())})


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read token files: ``doc_id, start, n_tokens, ids_crc32`` for each document, from its decoded ids."""
    manifest = saved(manifest, "files")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        _read_back, "doc_id long, start long, n_tokens long, ids_crc32 long")
