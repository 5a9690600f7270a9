"""Toxicity scores from subword embeddings.

A text is the bag of its distinct words, and a word the bag of its character n-grams. The
n-grams' vectors are averaged and fed to a linear softmax; vectors and softmax are trained
together. Misspelt or inflected words that the training never saw share most n-grams with
words it saw, and so their vectors.

The model is fitted on a bounded sample of labelled texts, whose n-gram counts come from the
executors. After training each n-gram's vector is only needed as its share of the logit,
which makes one number per hash bucket: that table goes to every executor for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of n-grams, as a power of two.
BUCKET_BITS = 20
#: Lengths of n-grams in bytes, word boundaries included.
LENGTHS = (4, 5, 6)
#: Most training texts of each label.
MAX_TOXIC, MAX_CLEAN = 1000, 2500
#: Texts scored together; their letters are held in one array of about this many characters.
CHUNK_CHARS = 2_000_000

_LETTERS = bytes(i if 48 <= i < 58 or 97 <= i < 123 or i >= 128 else 32 for i in range(256))


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, text number)`` of every n-gram of the distinct words of each text."""
    bags = [b" " + b" ".join(sorted(set((t or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()))) + b" " for t in texts]
    letters = np.frombuffer(b"".join(bags), np.uint8)
    owner = np.repeat(np.arange(len(bags), dtype=np.int32), [len(b) for b in bags])
    blanks = np.concatenate([[0], np.cumsum(letters == 32, dtype=np.int32)])
    buckets, owners = [], []
    rolled = letters.astype(np.uint32)
    for n in range(2, max(LENGTHS) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + letters[n - 1:]
        if n in LENGTHS and len(rolled):
            # A blank may only be the first or last letter.
            inside = blanks[n - 1: n - 1 + len(rolled)] == blanks[1: 1 + len(rolled)]
            mixed = (rolled[inside] ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
            buckets.append(mixed >> np.uint32(32 - BUCKET_BITS))
            owners.append(owner[: len(rolled)][inside])
    if not buckets:
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``weight``: how much each n-gram counts in the average; ``logit``: that times its part of the logit."""

    weight: np.ndarray
    logit: np.ndarray
    bias: float
    padding: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        bucket, owner = subwords(texts)
        total = np.bincount(owner, self.weight[bucket], minlength=len(texts)) + self.padding
        z = np.bincount(owner, self.logit[bucket], minlength=len(texts)) / total + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            buckets, counts = np.unique(subwords([text])[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "label": pa.array([label], pa.int32()), "buckets": [buckets.astype(np.uint32).tobytes()], "counts": [np.minimum(counts, 65535).astype(np.uint16).tobytes()],
            })


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 8, steps: int = 900,
          rate: float = 20.0, scale: float = 50.0, padding: float = 0.1, seed: int = 0) -> ToxicityModel:
    """Fit vectors and softmax by stochastic gradient descent.

    Rare n-grams would only memorise single texts, so those in under 0.4 % of the training texts
    (and under 4 texts) take no part. Common ones count less in the average. Neutral n-grams are added to
    each average, as many as make up the share ``padding`` of a usual training text, so that a few words don't
    decide a short text.
    """
    share = np.zeros(1 << BUCKET_BITS, np.float32)
    for buckets, _ in bags:
        share[buckets] += 1
    known = np.flatnonzero(share >= max(4, 0.004 * len(bags)))
    weight = np.zeros(1 << BUCKET_BITS, np.float32)
    weight[known] = 0.1 / (0.1 + share[known] / max(1, len(bags)))
    column = np.full(1 << BUCKET_BITS, -1, np.int32)
    column[known] = np.arange(len(known))
    padding *= max(1.0, float(np.median([counts @ weight[buckets] for buckets, counts in bags])))
    rows = []
    for buckets, counts in bags:
        x = counts * weight[buckets]
        keep = weight[buckets] > 0
        rows.append((column[buckets[keep]], (scale * x[keep] / (x.sum() + padding)).astype(np.float32)))
    draw = np.random.default_rng(seed)
    vectors = np.zeros((len(known), dimensions), np.float32)
    softmax, bias = draw.normal(0, 1, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    batches = max(1, len(rows) // 64)
    for _ in range(-(-steps // batches)):
        for part in np.array_split(draw.permutation(len(rows)), batches):
            x = np.zeros((len(part), len(known)), np.float32)
            for i, j in enumerate(part):
                x[i, rows[j][0]] = rows[j][1]
            mean = x @ vectors
            z = mean @ softmax + bias
            error = np.exp(z - z.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            error /= len(part)
            vectors -= rate * (x.T @ (error @ softmax.T))
            softmax -= 0.05 * (mean.T @ error)
            bias -= 0.05 * error.sum(0)
    logit = np.zeros(1 << BUCKET_BITS, np.float32)
    logit[known] = scale * weight[known] * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(weight, logit, float(bias[1] - bias[0]), padding)


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN, **settings) -> ToxicityModel:
    """Fit a model on at most ``max_toxic`` and ``max_clean`` labelled rows, chosen by the hash of their id.

    Labels other than 0 and 1, null ids and null texts are left out. Without texts of both labels
    every text scores the share of toxic labels (0 if there are none).
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label")).where("_id IS NOT NULL")
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(most)
        for value, most in ((1, max_toxic), (0, max_clean))
    ]
    rows = (
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where("text IS NOT NULL")
        .join(F.broadcast(chosen[0].union(chosen[1])), "_id").select("text", "label")
        .mapInArrow(_count_subwords, "label int, buckets binary, counts binary")
        .collect()
    )
    # The same order, and so the same model, in every run.
    rows.sort(key=lambda r: (r["label"], crc32(r["buckets"]), crc32(r["counts"])))
    target = np.array([r["label"] for r in rows], np.int64)
    if len(set(target)) < 2:
        share = float(target.mean()) if len(target) else 0.0
        empty = np.zeros(1 << BUCKET_BITS, np.float32)
        return ToxicityModel(empty, empty, 30.0 if share else -30.0, 1.0)
    bags = [(np.frombuffer(r["buckets"], np.uint32), np.frombuffer(r["counts"], np.uint16)) for r in rows]
    return train(bags, target, **settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that ``text`` is toxic as column ``name``, replacing one of that name.

    Whole texts are scored. A null text scores as an empty one: what the model says without words.
    """
    rows = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            scores, part, size = [], [], 0
            for i, one in enumerate(texts):
                part.append(one)
                size += len(one or "")
                if size >= CHUNK_CHARS or i + 1 == len(texts):
                    scores.append(shared.value.score(part))
                    part, size = [], 0
            column = pa.array(np.concatenate(scores) if scores else np.empty(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])

    schema = rows.select("*", F.lit(0.0).alias(name)).schema
    return rows.mapInArrow(score, schema)
