"""An interpolated modified Kneser-Ney bigram model, counted by Spark and memory-mapped by workers.

The model is a folder of plain arrays, cut into parts by hash:

``words-P-hash``        sorted 63-bit hashes of all training words; a word's id is its place over all parts
``words-P-stats``       for each: count, base of its bigrams, weight left for shorter contexts, chance as a new word
``pairs-P-key, -count`` sorted bigrams (the two ids as one number) and how often each occurred

Each text is its words and an end mark, which also stands before the first word.  Every part is written
whole under a temporary name and then renamed, so a repeated task does no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import Words, blocks, mixed, split_words
from linkrank.session import shuffle_partitions, work_dir

END = np.uint64(1)
"""Hash of the end mark."""
STATS = np.dtype([("count", "<i8"), ("total", "<f4"), ("left", "<f4"), ("new", "<f4")])


def _save(folder: str, name: str, array: np.ndarray) -> None:
    draft = os.path.join(folder, f"{name}.{uuid.uuid4().hex}")
    with open(draft, "wb") as out:
        array.tofile(out)
    os.replace(draft, os.path.join(folder, name))


def _load(folder: str, name: str, kind) -> np.ndarray:
    path = os.path.join(folder, name)
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Distinct hashes of a block and, for each text in turn, places in them: its words, then the end mark."""
    words = split_words(texts)
    hashes = (mixed(words.hashes()) >> np.uint64(1)) | np.uint64(2)  # never the end mark's
    return np.append(hashes, END), np.insert(words.codes.astype(np.int64), words.starts[1:], len(hashes)), words


def _before(tokens: np.ndarray, words: Words) -> np.ndarray:
    """The token before each one: at the start of a text, the end mark."""
    before = np.roll(tokens, 1)
    before[words.starts[:-1] + np.arange(len(words.counts))] = tokens[-1]
    return before


class Vocabulary:
    """Word ids of a model folder, looked up in its memory-mapped hashes."""

    def __init__(self, folder: str, sizes: tuple[int, ...]):
        self.folder, self.bits = folder, len(sizes).bit_length() - 1
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.hashes = [_load(folder, f"words-{p}-hash", "<u8") for p in range(len(sizes))]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of words, -1 for those that training never met."""
        found = np.full(len(hashes), -1, np.int64)
        order = np.argsort(hashes)
        ends = np.searchsorted(hashes[order] >> np.uint64(63 - self.bits), np.arange(len(self.hashes) + 1, dtype=np.uint64))
        for p, known in enumerate(self.hashes):
            mine = order[ends[p] : ends[p + 1]]
            if len(known) and len(mine):
                place = np.minimum(np.searchsorted(known, hashes[mine]), len(known) - 1)
                found[mine] = np.where(known[place] == hashes[mine], self.first[p] + place, -1)
        return found


@lru_cache(maxsize=2)
def _vocabulary(folder: str, sizes: tuple[int, ...]) -> Vocabulary:
    return Vocabulary(folder, sizes)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(parts)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many counts are 1 to 4.

    Where a small corpus lacks some of these, the discounts stay between 0 and the count itself.
    """
    n = np.maximum(np.asarray(n, float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


class LanguageModel:
    """A trained model; cheap to send to workers, which map its arrays from the folder."""

    def __init__(self, folder: str, sizes: tuple[int, ...], tokens: int, discounts: np.ndarray, unseen: float):
        self.folder, self.sizes, self.tokens, self.discounts, self.unseen = folder, sizes, tokens, discounts, unseen

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: tokens, known tokens, and log10 of its chance under smoothed word counts and under the model."""
        vocabulary, stats, pairs = _opened(self.folder, self.sizes)
        hashes, tokens, words = _tokens(texts)
        ids = vocabulary.ids(hashes)
        table = np.zeros(len(ids), STATS)
        table["left"], table["new"] = 1, self.unseen
        for p, rows in enumerate(stats):
            mine = np.flatnonzero((ids >= vocabulary.first[p]) & (ids < vocabulary.first[p + 1]))
            if len(mine):
                table[mine] = rows[ids[mine] - vocabulary.first[p]]
        before = _before(tokens, words)
        both, place = np.unique(before * len(ids) + tokens, return_inverse=True)
        a, b = both // len(ids), both % len(ids)
        seen, count = (ids[a] >= 0) & (ids[b] >= 0), np.zeros(len(both), np.int64)
        keys = (ids[a].astype(np.uint64) << np.uint64(32)) | ids[b].astype(np.uint64)
        part = np.where(seen, _part(keys, len(pairs)), -1)
        order = np.lexsort((keys, part))
        ends = np.searchsorted(part[order], np.arange(len(pairs) + 1))
        for p, (known, counts) in enumerate(pairs):
            mine = order[ends[p] : ends[p + 1]]
            if len(known) and len(mine):
                at = np.minimum(np.searchsorted(known, keys[mine]), len(known) - 1)
                count[mine] = np.where(known[at] == keys[mine], counts[at], 0)
        kept = (count - self.discounts[np.minimum(count, 3)]) / np.maximum(table["total"][a], 1)
        chance = np.log10(kept + table["left"][a].astype(float) * table["new"][b])[place]
        base = np.log10((table["count"] + 0.1) / (self.tokens + 0.1 * (sum(self.sizes) + 1)))[tokens]
        n = len(texts)
        owner = np.repeat(np.arange(n), words.counts + 1)
        known = np.bincount(owner, (ids >= 0)[tokens], n).astype(np.int64)
        return words.counts + 1, known, np.bincount(owner, base, n), np.bincount(owner, chance, n)


@lru_cache(maxsize=1)
def _opened(folder: str, sizes: tuple[int, ...]):
    stats = [_load(folder, f"words-{p}-stats", STATS) for p in range(len(sizes))]
    pairs = [(_load(folder, f"pairs-{p}-key", "<u8"), _load(folder, f"pairs-{p}-count", "<u4")) for p in range(len(sizes))]
    return _vocabulary(folder, sizes), stats, pairs


def _blobs(part: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Cut sorted columns into one row of binaries for each part that has any."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(ends)):
        mine = order[ends[p] : ends[p + 1]]
        # Bytes of equal rank stand together, which makes sorted numbers compress well in the shuffle.
        yield int(p), *(np.ascontiguousarray(c[mine].view(np.uint8).reshape(len(mine), -1).T).tobytes() for c in columns)


def _column(blobs: pd.Series, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(width, -1).T).view(kind).ravel() for b in blobs])


def train_language_model(docs: DataFrame, folder: str | None = None) -> LanguageModel:
    """Count a bigram model over all texts of ``docs`` (column ``text``).

    ``folder`` must be open to the driver and all workers under the same path, such as a network mount;
    by default it is made below the checkpoint folder.  A null text is only an end mark.  A model of no
    texts gives every token the same tiny chance.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = urlparse(folder or work_dir(spark, "language-model")).path
    os.makedirs(folder)
    parts = 1 << max(4, (shuffle_partitions(spark) - 1).bit_length())
    bits = parts.bit_length() - 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in blocks(batches):
            hashes, tokens, _ = _tokens(batch.column("text"))
            keys, counts = _summed(np.concatenate([keys, hashes]), np.concatenate([counts, np.bincount(tokens, minlength=len(hashes))]))
            if len(keys) > 4_000_000:
                yield words_batch(keys, counts)
                keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield words_batch(keys, counts)

    def words_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        rows = list(_blobs((keys >> np.uint64(63 - bits)).astype(np.int64), parts, keys, counts))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "keys", "counts"])

    def save_words(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _summed(_column(rows["keys"], "<u8"), _column(rows["counts"], "<i8"))
        _save(folder, f"words-{rows.part[0]}-hash", keys)
        _save(folder, f"words-{rows.part[0]}-count", counts)
        return pd.DataFrame({"part": [rows.part[0]], "size": [len(keys)], "tokens": [counts.sum()]})

    found = texts.mapInArrow(count_words, "part bigint, keys binary, counts binary").groupBy("part").applyInPandas(save_words, "part bigint, size bigint, tokens bigint").collect()
    by_part = {r.part: r for r in found}
    for p in set(range(parts)) - set(by_part):
        _save(folder, f"words-{p}-hash", np.empty(0, np.uint64))
        _save(folder, f"words-{p}-count", np.empty(0, np.int64))
    sizes = tuple(by_part[p]["size"] if p in by_part else 0 for p in range(parts))
    total = sum(r.tokens for r in found)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(folder, sizes)
        held, counts = np.empty(0, np.uint64), np.empty(0, np.uint32)
        for batch in blocks(batches):
            hashes, tokens, words = _tokens(batch.column("text"))
            ids = vocabulary.ids(hashes).astype(np.uint64)
            keys, times = np.unique((ids[_before(tokens, words)] << np.uint64(32)) | ids[tokens], return_counts=True)
            held, counts = _summed(np.concatenate([held, keys]), np.concatenate([counts, times.astype(np.uint32)]))
            if len(held) > 4_000_000:
                yield pairs_batch(held, counts)
                held, counts = held[:0], counts[:0]
        if len(held):
            yield pairs_batch(held, counts)

    def pairs_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        rows = list(_blobs(_part(keys, parts), parts, keys, counts.astype("<u4")))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "keys", "counts"])

    first = np.concatenate([[0], np.cumsum(sizes)])

    def save_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Save a part's bigrams, and pass on what its words need: as contexts (one, two, more) and as followers."""
        keys, counts = _summed(_column(rows["keys"], "<u8"), _column(rows["counts"], "<u4").astype(np.uint32))
        _save(folder, f"pairs-{rows.part[0]}-key", keys)
        _save(folder, f"pairs-{rows.part[0]}-count", counts.astype("<u4"))
        # An id and a class (1 to 3: context of a bigram seen that often; 0: follower) make one number.
        marks = np.concatenate([(keys >> np.uint64(32)) * np.uint64(4) + np.minimum(counts, 3).astype(np.uint64), (keys & np.uint64(0xFFFFFFFF)) * np.uint64(4)])
        marks, times = np.unique(marks, return_counts=True)
        word_part = np.searchsorted(first, (marks >> np.uint64(2)).astype(np.int64), side="right") - 1
        result = pd.DataFrame(list(_blobs(word_part, parts, marks, times.astype("<u4"))), columns=["part", "marks", "times"])
        result["n"] = [np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist() if i == 0 else [0, 0, 0, 0] for i in range(len(result))]
        return result

    pair_parts = texts.mapInArrow(count_pairs, "part bigint, keys binary, counts binary").groupBy("part").applyInPandas(save_pairs, "part bigint, marks binary, times binary, n array<bigint>")
    path = work_dir(spark, "word-marks")
    pair_parts.write.parquet(path)
    marks = spark.read.parquet(path)
    for p in range(parts):
        if not os.path.exists(os.path.join(folder, f"pairs-{p}-key")):
            _save(folder, f"pairs-{p}-key", np.empty(0, np.uint64))
            _save(folder, f"pairs-{p}-count", np.empty(0, np.uint32))
    n = marks.agg(*[F.sum(F.col("n")[i]) for i in range(4)]).first()
    discounts = _discounts([x or 0 for x in n])

    def tallies(rows: pd.DataFrame) -> tuple[int, np.ndarray]:
        part = int(rows.part[0])
        table = np.zeros((sizes[part], 4))
        marks, times = _column(rows.marks, "<u8"), _column(rows.times, "<u4")
        np.add.at(table, ((marks >> np.uint64(2)).astype(np.int64) - first[part], (marks & np.uint64(3)).astype(np.int64)), times)
        return part, table

    def follower_counts(rows: pd.DataFrame) -> pd.DataFrame:
        followed = tallies(rows)[1][:, 0].astype(int)
        return pd.DataFrame([[*np.bincount(np.minimum(followed, 5), minlength=6)[1:5], np.sum(followed > 2), followed.sum()]], columns=list("abcdef"))

    f = marks.select("part", "marks", "times").groupBy("part").applyInPandas(follower_counts, "a bigint, b bigint, c bigint, d bigint, e bigint, f bigint").groupBy().sum().first()
    a, b, c, d, more, kinds = (x or 0 for x in f)
    new_discounts = _discounts([a, b, c, d])
    unseen = float(new_discounts[1:] @ [a, b, more]) / max(kinds, 1) / (sum(sizes) + 1) if kinds else 1e-9

    def save_stats(rows: pd.DataFrame) -> pd.DataFrame:
        part, table = tallies(rows)
        stats = np.zeros(len(table), STATS)
        stats["count"] = _load(folder, f"words-{part}-count", "<i8")
        stats["total"] = stats["count"]  # each token but the last end mark is the context of one bigram, and so is that at a text's start
        stats["left"] = table[:, 1:] @ discounts[1:] / np.maximum(stats["total"], 1)
        followed = table[:, 0].astype(int)
        stats["new"] = (followed - new_discounts[np.minimum(followed, 3)]) / max(kinds, 1) + unseen
        _save(folder, f"words-{part}-stats", stats)
        return pd.DataFrame({"part": [part]})

    done = {r.part for r in marks.select("part", "marks", "times").groupBy("part").applyInPandas(save_stats, "part bigint").collect()}
    for p in set(range(parts)) - done:
        _save(folder, f"words-{p}-stats", np.empty(0, STATS))
    return LanguageModel(folder, sizes, total, discounts, unseen)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score whole texts: ``doc_id, n_tokens, n_known, base_score, score`` for each row.

    ``score`` is log10 of the model's chance of the text, ``base_score`` that of word counts with 0.1
    added to each; a text's perplexity is ``10 ** (-score / n_tokens)``.  A null text is only an end mark.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, model.score(batch.column("text")))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
