"""Score documents by two classifiers that teach each other.

One classifier sees a document's text, the other its metadata. Both start from
the labelled documents. In each round, both judge all unlabelled documents, and
each teaches the other with those that it is sure of. Held-out labels then
calibrate both and weigh them into one score, which all documents get.

Models are logistic regressions, fitted on the driver to bounded samples, chosen
by the hash of the id: ``SAMPLE_DOCUMENTS`` of the labelled documents, and
``TAUGHT_DOCUMENTS`` of those that a classifier is sure of in a round.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.shingles import text_chunks, word_hashes
from vulnlens.llm.tables import saved

SAMPLE_DOCUMENTS = 8000
TAUGHT_DOCUMENTS = 4000
ROUNDS = 3
# How sure a classifier has to be of a document to teach the other.
SURE = 0.95
TEXT_FEATURES, METADATA_BUCKETS = 259, 128
RIDGE = 1e-3


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text: the share of each byte value, and how many words it has and how many of them differ."""
    rows = []
    for first, end, data, offsets in text_chunks(texts):
        hashes, begin = word_hashes(data, offsets)
        for i in range(end - first):
            size, words = max(1, int(offsets[i + 1] - offsets[i])), hashes[begin[i]: begin[i + 1]]
            share = np.sqrt(np.bincount(data[offsets[i]: offsets[i + 1]], minlength=256) / size)
            rows.append(np.concatenate([share, [np.log1p(len(words)) / 10, len(np.unique(words)) / max(1, len(words)), size / max(1, len(words)) / 20]]))
    return np.array(rows, np.float32).reshape(-1, TEXT_FEATURES)


def metadata_features(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Hashed source, language and order of magnitude of the length, each with its own weight. Nulls are values too."""
    out = np.zeros((len(source), METADATA_BUCKETS), np.float32)
    for i, (s, language, n) in enumerate(zip(source.to_pylist(), lang.to_pylist(), n_chars.to_pylist())):
        for value in (f"source {s}", f"language {language}", f"length {None if n is None else max(0, n).bit_length()}"):
            out[i, zlib.crc32(value.encode()) % METADATA_BUCKETS] += 1
    return out


class Logistic:
    """Logistic regression with a ridge penalty, by Newton steps."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, y = self._prepared(features), labels.astype(float)
        self.weights = np.zeros(x.shape[1])
        penalty = np.full(x.shape[1], RIDGE * len(x))
        penalty[-1] = 1e-6
        for _ in range(15):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * self.weights)
            self.weights += step
            if np.abs(step).max() < 1e-4:
                break

    def _prepared(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([(features - self.mean) / self.scale, np.ones(len(features))])

    def logit(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self._prepared(features) @ self.weights, -30, 30)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(features)))


class CoTrained:
    """Two views that teach each other over ``ROUNDS`` rounds, and their calibrated combination.

    ``teach`` takes both models and returns, for each, the features and labels of the
    documents that the other is sure of.
    """

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, teach: Callable[[list[Logistic]], list[tuple[np.ndarray, np.ndarray]]]):
        held_out = np.arange(len(labels)) % 4 == 0
        known = labels[~held_out]
        self.views = [Logistic(view[~held_out], known) for view in views]
        for _ in range(ROUNDS):
            self.views = [Logistic(np.concatenate([view[~held_out], features]), np.concatenate([known, given]))
                          for view, (features, given) in zip(views, teach(self.views))]
        self.weighing = Logistic(self._logits([v[held_out] for v in views]), labels[held_out])

    def _logits(self, views: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([model.logit(view) for model, view in zip(self.views, views)])

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The combined score and each view's own."""
        views = [text, metadata]
        return (self.weighing.probability(self._logits(views)), *(m.probability(v) for m, v in zip(self.views, views)))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_features(batch["text"]), metadata_features(batch["source"], batch["lang"], batch["n_chars"])


def _features(rows: DataFrame, *labels: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Both views of a bounded number of documents, and their ``labels``, -1 for null."""
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [pa.array([x.tobytes() for x in view], pa.binary()) for view in _views(batch)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in labels), *views], [*labels, "text", "metadata"])

    schema = ", ".join([*(f"{name} int" for name in labels), "text binary", "metadata binary"])
    table = rows.select("text", "source", "lang", "n_chars", *labels).mapInArrow(featured, schema).toArrow()
    table = table.sort_by([(name, "ascending") for name in (*labels, "text", "metadata")])
    views = [np.frombuffer(b"".join(table[name].to_pylist()), np.float32).reshape(len(table), width)
             for name, width in (("text", TEXT_FEATURES), ("metadata", METADATA_BUCKETS))]
    return views, [table[name].fill_null(-1).to_numpy() for name in labels]


def _teacher(docs: DataFrame, marked: DataFrame) -> Callable[[list[Logistic]], list[tuple[np.ndarray, np.ndarray]]]:
    """Judges all documents without a label, and takes the views of a sample of those that a model is sure of."""
    def teach(models: list[Logistic]) -> list[tuple[np.ndarray, np.ndarray]]:
        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    found = [model.probability(view) for model, view in zip(models, _views(part))]
                    labels = [pa.array(p >= 0.5, mask=np.maximum(p, 1 - p) < SURE).cast(pa.int32()) for p in found]
                    yield pa.RecordBatch.from_arrays([part["doc_id"], *labels], ["doc_id", "by_text", "by_metadata"])

        judged = docs.where("doc_id IS NOT NULL").mapInArrow(judge, "doc_id long, by_text int, by_metadata int").where(
            "by_text IS NOT NULL OR by_metadata IS NOT NULL").join(marked, "doc_id", "left_anti")
        judged = saved(judged, "sure")
        sure = [judged.where(f"{name} IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TAUGHT_DOCUMENTS).select("doc_id", name)
                for name in ("by_text", "by_metadata")]
        # At most twice TAUGHT_DOCUMENTS rows.
        chosen = sure[0].join(sure[1], "doc_id", "full").dropDuplicates(["doc_id"])
        (text, metadata), (by_text, by_metadata) = _features(docs.join(F.broadcast(chosen), "doc_id"), "by_text", "by_metadata")
        return [(text[by_metadata >= 0], by_metadata[by_metadata >= 0]), (metadata[by_text >= 0], by_text[by_text >= 0])]

    return teach


def fit(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Fit to samples. ``labels`` has ``doc_id`` and ``quality`` (0 or 1); None if it lacks either value."""
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    some = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    docs = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text", "source", "lang", "n_chars")
    views, (quality,) = _features(docs.join(F.broadcast(some), "doc_id"), "quality")
    if len(set(quality[::4])) < 2 or len(set(quality)) < 2:
        return None
    return CoTrained(views, quality, _teacher(docs, marked))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, score, text_score, metadata_score, kept`` for every row of ``docs``.

    ``docs`` has ``doc_id, text, source, lang, n_chars``; nulls are allowed in
    each. ``kept`` marks a score of ``least`` or more. Without labels of both
    values, scores are null and all documents are kept.
    """
    model = fit(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = model.scores(*_views(part)) if model else [[None] * part.num_rows] * 3
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(x, pa.float64()) for x in found)],
                                                 ["doc_id", "score", "text_score", "metadata_score"])

    scored = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text", "source", "lang", "n_chars").mapInArrow(
        score, "doc_id long, score double, text_score double, metadata_score double")
    return scored.withColumn("kept", F.coalesce(F.col("score") >= least, F.lit(True)))
