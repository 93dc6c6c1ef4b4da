"""Toxicity scores from averaged subword embeddings under a linear softmax.

Every word is the mean of the vectors of its character n-grams, a text is the mean of its distinct
words, and a softmax over that mean gives the two classes.  Repeats of a word add to its weight by their
logarithm only, so that a text of one word over and over is not judged by that word alone.  Vectors and softmax are trained together.  A misspelt or
inflected insult that no labelled text holds still shares most n-grams with those that do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linkrank.llm.text import SMALL_BLOCK_BYTES, Words, blocks, mixed, split_words

BUCKET_BITS = 17
SHORTEST, LONGEST = 3, 6
PADDING = 24
"""Neutral words added to every text, so that a few unknown words decide nothing."""
SCALE = 30.0
"""Factor on the mean, as a handful of insults among hundreds of words must be able to tip the softmax."""


@dataclass
class ToxicityModel:
    """``weights`` holds, for each n-gram bucket, its vector's share of the toxic log-odds."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; that of a text without words is the bias alone."""
        words = split_words(texts)
        word, bucket = ngrams(words)
        value = _means(self.weights[bucket][:, None], word, len(words.vocabulary))[:, 0]
        text, code, share = bags(words)
        odds = np.bincount(text, value[code] * share, len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words as (text, vocabulary index, share of the text's padded weight)."""
    n, width = len(words.counts), max(1, len(words.vocabulary))
    both, times = np.unique(np.repeat(np.arange(n), words.counts) * width + words.codes, return_counts=True)
    text, weight = both // width, 1 + 0.5 * np.log(times)
    return text, both % width, weight / (np.bincount(text, weight, n) + PADDING)[text]


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of every vocabulary word, with marks at its ends: word index and hash bucket.

    N-grams are taken over UTF-8 bytes, which treats every script alike.
    """
    marked = [b"<%b>" % w.encode() for w in words.vocabulary.to_pylist()]
    if not marked:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(marked), dtype=np.int32), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    found, value = [(owner[:0], np.empty(0, np.int64))], np.zeros(len(data), np.uint64)
    for n in range(1, LONGEST + 1):
        if len(data) < n:
            break
        value = value[: len(data) - n + 1] * np.uint64(257) + data[n - 1 :]
        if n >= SHORTEST:
            whole = left[: len(value)] >= n
            found.append((owner[: len(value)][whole], (mixed(value[whole]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _sums(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(at, rows[:, k], n) for k in range(rows.shape[1])], axis=1)


def _means(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    return _sums(rows, at, n) / np.maximum(np.bincount(at, minlength=n), 1)[:, None]


def fit(texts: list[str], toxic: np.ndarray, share: float, width: int = 4, epochs: int = 5, batch: int = 16, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Train vectors and softmax by Adam on small batches.

    ``share`` is the toxic share of all labelled texts; it sets the bias, as the sample may hold another.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (width, 2)), np.zeros(2)
    parameters = [vectors, softmax, bias]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step, steps = 0, epochs * math.ceil(len(texts) / batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            words = split_words(pa.array([texts[i] for i in rows], pa.string()))
            word, bucket = ngrams(words)
            text, code, part = bags(words)
            n, part = len(words.vocabulary), SCALE * part[:, None]
            grams = np.maximum(np.bincount(word, minlength=n), 1)[:, None]
            hidden = _sums((_sums(vectors[bucket], word, n) / grams)[code] * part, text, len(rows))
            odds = hidden @ softmax + bias
            odds -= odds.max(axis=1, keepdims=True)
            error = np.exp(odds) / np.exp(odds).sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            error /= len(rows)
            to_words = _sums((error @ softmax.T)[text] * part, code, n) / grams
            slopes = [_sums(to_words[word], bucket, len(vectors)), hidden.T @ error, error.sum(axis=0)]
            step += 1
            pace = rate * (1 - (step - 1) / steps)
            for p, slope, m, v in zip(parameters, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    shift = math.log(share / (1 - share)) - math.log(toxic.mean() / (1 - toxic.mean()))
    return ToxicityModel((SCALE * vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0] + shift))


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic_docs: int = 1500, clean_docs: int = 3000, longest: int = 20_000) -> ToxicityModel:
    """Train on labelled documents (``labels``: ``doc_id, toxic`` with 0 or 1).

    The sample is bounded: at most ``toxic_docs`` and ``clean_docs`` documents of the two classes, chosen
    by a hash of their id, with texts of at most ``longest`` characters.  A document with several labels is toxic if any says
    so; null labels are ignored.  Without both classes, the score is the toxic share for every text.
    """
    marks = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    known = docs.select("doc_id", "text").where(F.length("text") <= longest)
    sample = []
    for kind in sorted(counts):
        picked = marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxic_docs if kind else clean_docs)
        sample += known.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").collect()
    sample = sorted(sample, key=lambda r: (r.doc_id, r.text))
    if len({r.toxic for r in sample}) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), math.log(share / (1 - share)))
    return fit([r.text for r in sample], np.array([r.toxic for r in sample]), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each text's toxicity score, 0 to 1, as ``column``, replacing one of that name.

    Whole texts are scored.  Null texts count as empty.  All other columns pass through.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most_bytes=SMALL_BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column("text")))], [*batch.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
