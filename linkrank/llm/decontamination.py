"""Benchmark decontamination by latent semantic retrieval.

Passages of 64 words, 32 apart, become TF-IDF vectors over the benchmark's own informative words, with
frequencies counted over the whole corpus.  A randomised SVD, whose products with the passage matrix
Spark sums over all passages, gives a latent space.  Benchmark items count in it as much as the whole
corpus, so that it tells them apart.  A passage near an item in that space is a candidate.  It is a leak
if the item's words stand there in order: nearly all of them, or most of them and the item's answer,
which is its last part.  Items that stand in a text word for word are found apart from that, whatever
their words.

A word's frequency counts each of its surroundings once.  Otherwise the words of an item that many
documents hold would look like common ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import blocks, mixed, split_words, written

STEP = 32
COMMONEST = 0.01
"""Words in a larger share of all passages than this don't count as informative."""
AROUND = 4
"""Words before or after a word that make its surroundings."""
REGISTERS = 1024
"""Size of a word's sketch of distinct surroundings, which is right to about 3%."""
INFORMATIVE = 3
"""An item with fewer informative words can't be told from ordinary text when paraphrased; it is reported only word for word."""
ANCHOR = 4
"""Most words of an item that are looked up at every place of a text; where they stand, the whole item is compared."""
RANK = 224
NEAR = 0.4
"""Least cosine of a candidate, as a share of what the item reaches against itself in the latent space."""
BLOCK_ITEMS = 256
"""Benchmark items searched for in one pass over the corpus; a larger benchmark takes several."""
CODE_BYTES = 2 << 20
"""Most bytes of word codes that one vectorised step holds: each informative word has ``RANK`` numbers there."""

_PAIRS = "doc_id bigint, item_id bigint, word_at bigint, cosine double, matched double, answer_matched double"
_ROWS = "term bigint, row array<double>"


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the usual table at a time, held as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        same = row & places.get(word, 0)
        row = (row + same | row - same) & full
    return len(a) - row.bit_count()


def _runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes from each place on, as far as there are that many."""
    n = max(len(codes) - length + 1, 0)
    result = np.zeros(n, np.uint64)
    for k in range(length):
        result = mixed(result + codes[k : k + n].astype(np.uint64) + np.uint64(1))
    return result


def _surroundings(codes: np.ndarray, starts: np.ndarray, sketch: np.ndarray) -> None:
    """Enter what stands before and after each word in its two HyperLogLog sketches (side, word, register)."""
    # Texts are held apart by as many unknown words as surroundings have.
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.arange(len(codes)) + (owner + 1) * AROUND
    spread = np.zeros(len(codes) + len(starts) * AROUND, codes.dtype)
    spread[at] = codes
    runs = _runs(spread, AROUND)
    known = codes > 0
    word, at = codes[known].astype(np.int64) - 1, at[known]
    for side, around in enumerate((runs[at - AROUND], runs[at + 1])):
        register = (around % np.uint64(REGISTERS)).astype(np.int64)
        rest = (around // np.uint64(REGISTERS)).astype(np.float64)  # of 54 bits
        rank = np.minimum(55 - np.frexp(rest)[1], 55).astype(np.uint8)
        # The highest rank of each register, by one sort.
        key = np.unique((word * REGISTERS + register) * 64 + rank)
        last = np.append(key[1:] // 64 != key[:-1] // 64, True) if len(key) else np.zeros(0, bool)
        place, rank = key[last] // 64, (key[last] % 64).astype(np.uint8)
        flat = sketch[side].reshape(-1)
        flat[place] = np.maximum(flat[place], rank)


def _distinct(sketch: np.ndarray) -> np.ndarray:
    """The number of different values that each sketch (last dimension) has met."""
    estimate = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2 / np.exp2(-sketch.astype(float)).sum(axis=-1)
    empty = (sketch == 0).sum(axis=-1)
    return np.where((estimate <= 2.5 * REGISTERS) & (empty > 0), REGISTERS * np.log(REGISTERS / np.maximum(empty, 1)), estimate)


class Anchors:
    """Finds items that stand in coded texts word for word."""

    def __init__(self, items: list[list[int]], frequency: np.ndarray):
        """Each item is looked up by its run of words that are rarest in all."""
        self.items = [np.array(item) for item in items]
        by_length: dict[int, list[tuple[int, int, int]]] = {}
        for i, item in enumerate(self.items):
            length = min(ANCHOR, len(item))
            rarity = np.convolve(np.log(np.maximum(frequency[item], 1)), np.ones(length), "valid")
            at = int(np.argmin(rarity))
            by_length.setdefault(length, []).append((int(_runs(item[at : at + length], length)[0]), i, at))
        self.tables = {length: sorted(rows) for length, rows in by_length.items()}

    def find(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and first word of each occurrence."""
        for length, rows in self.tables.items():
            wanted = np.array([r[0] for r in rows], np.uint64)
            runs = _runs(codes, length)
            first = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
            hits = np.flatnonzero(wanted[first] == runs)
            for key, i, at in rows:
                begin = hits[wanted[first[hits]] == np.uint64(key)] - at
                text = np.searchsorted(starts, begin, side="right") - 1
                item = self.items[i]
                inside = (begin >= 0) & (text < len(starts) - 1)
                begin, text = begin[inside], text[inside]
                inside = begin + len(item) <= starts[text + 1]
                begin, text = begin[inside], text[inside]
                for k, word in enumerate(item):
                    same = codes[begin + k] == word
                    begin, text = begin[same], text[same]
                for t, b in zip(text.tolist(), begin.tolist()):
                    yield t, i, b - int(starts[t])


@dataclass
class Passages:
    """Informative words of a block of coded texts by half passage; half h and h + 1 make a passage."""

    term: np.ndarray
    half: np.ndarray
    first_half: np.ndarray
    closes: np.ndarray

    def joined(self, halves: np.ndarray) -> np.ndarray:
        """Sums for passages from sums for their halves; the last half of a text stands alone."""
        following = np.concatenate([halves[1:], np.zeros_like(halves[:1])])
        following[self.closes] = 0
        return halves + following


def _passages(codes: np.ndarray, starts: np.ndarray, terms: np.ndarray) -> Passages:
    """``terms`` gives the term of each word code, or -1."""
    counts = np.diff(starts)
    halves = np.maximum((counts + STEP - 1) // STEP, 1)
    first = np.cumsum(halves) - halves
    hits = np.flatnonzero(terms[codes] >= 0)
    owner = np.searchsorted(starts, hits, side="right") - 1
    closes = np.zeros(int(halves.sum()), bool)
    closes[first + halves - 1] = True
    return Passages(terms[codes[hits]], first[owner] + (hits - starts[owner]) // STEP, first, closes)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in blocks(batches, "codes", CODE_BYTES):
        raw = batch.column("codes")
        sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False) // 4
        yield batch.column("doc_id"), np.frombuffer(b"".join(raw.to_pylist()), "<i4"), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _sum_rows(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(at, column, n) for column in np.ascontiguousarray(rows.T)], axis=1)


def _rows(matrix: np.ndarray) -> pa.RecordBatch:
    """The rows of a matrix that aren't all zero, as ``term, row``."""
    at = np.flatnonzero(matrix.any(axis=1))
    starts = (np.arange(len(at) + 1) * matrix.shape[1]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.ListArray.from_arrays(starts, matrix[at].ravel())], ["term", "row"])


def _search(docs: DataFrame, ids: list[int], texts: list[str]) -> DataFrame:
    """Leaks of one block of benchmark items."""
    spark = docs.sparkSession
    words = split_words(pa.array(texts, pa.string()))
    vocabulary, size = words.vocabulary, len(words.vocabulary)
    items = [(words.codes[a:b] + 1).tolist() for a, b in zip(words.starts, words.starts[1:])]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace words by their place in the benchmark's vocabulary, counted from 1; 0 is any other word."""
        for batch in blocks(batches):
            found = split_words(batch.column("text"))
            place = pc.fill_null(pc.index_in(found.vocabulary, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
            codes = (place[found.codes] + 1).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([codes[a:b].tobytes() for a, b in zip(found.starts, found.starts[1:])], pa.binary())], ["doc_id", "codes"])

    coded = written(docs.select("doc_id", "text").mapInArrow(code, "doc_id bigint, codes binary"), "coded_texts")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)  # of passages with each word; at 0, of all passages
        sketch = np.zeros((2, size, REGISTERS), np.uint8)
        every = np.arange(-1, size)
        for _, codes, starts in _coded(batches):
            p = _passages(codes, starts, every)
            total[0] += len(p.closes)
            opens = np.zeros(len(p.closes), bool)
            opens[p.first_half] = True
            both = np.concatenate([p.half, p.half[~opens[p.half]] - 1]) * size + np.concatenate([p.term, p.term[~opens[p.half]]])
            total[1:] += np.bincount(np.unique(both) % size, minlength=size)
            _surroundings(codes, starts, sketch)
        seen = np.flatnonzero(total)
        sketches = [sketch[:, w - 1].tobytes() if w else b"" for w in seen]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen]), pa.array(sketches, pa.binary())], ["word", "passages", "sketch"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: dict[int, int] = {}
        sketches: dict[int, np.ndarray] = {}
        for batch in batches:
            for w, n, raw in zip(*(c.to_pylist() for c in batch.columns)):
                passages[w] = passages.get(w, 0) + n
                sketch = np.frombuffer(raw, np.uint8)
                sketches[w] = np.maximum(sketches[w], sketch) if w in sketches else sketch
        for w, n in passages.items():
            if w:  # each place of a word is in two passages, but for those at a text's edge
                n = min(n, round(2 * float(_distinct(sketches[w].reshape(2, REGISTERS)).min())))
            yield pa.RecordBatch.from_arrays([pa.array([w]), pa.array([n])], ["word", "passages"])

    parts = coded.mapInArrow(frequencies, "word bigint, passages bigint, sketch binary").repartition("word")
    counted = {r.word: r.passages for r in parts.mapInArrow(merged, "word bigint, passages bigint").collect()}
    total = counted.get(0, 0) + len(items)
    own = np.bincount(np.concatenate([np.unique(i) for i in items]).astype(int), minlength=size + 1)
    frequency = np.array([counted.get(w, 0) for w in range(size + 1)]) + own
    informative = (frequency <= max(COMMONEST * total, own.max())) & (np.arange(size + 1) > 0)
    terms = np.where(informative, np.cumsum(informative) - 1, -1)
    weight = np.log(total / np.maximum(frequency, 1))[informative]
    n = len(weight)
    tfidf = np.zeros((len(items), n))
    for i, item in enumerate(items):
        np.add.at(tfidf[i], terms[[w for w in item if informative[w]]], 1)
    tfidf *= weight

    def product(basis: np.ndarray) -> np.ndarray:
        """The passage matrix, transposed, times itself times ``basis``, over all passages and items."""
        shared = spark.sparkContext.broadcast((basis * weight[:, None]).astype(np.float32))

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape)
            for _, codes, starts in _coded(batches):
                p = _passages(codes, starts, terms)
                used, half = np.unique(p.half, return_inverse=True)  # most halves hold no informative word
                rows = _sum_rows(shared.value[p.term], half, len(used))
                after = np.append(np.diff(used) == 1, False) & ~p.closes[used] if len(used) else np.zeros(0, bool)
                passage = rows.copy()
                passage[after] += rows[np.flatnonzero(after) + 1]
                # A half is also in the passage that begins with the half before it.
                held = passage.copy()
                held[np.flatnonzero(after) + 1] += passage[after]
                total += _sum_rows(held[half], p.term, n)
            yield _rows(total)

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape)
            for batch in batches:
                np.add.at(total, batch.column("term").to_numpy(), batch.column("row").flatten().to_numpy().reshape(-1, basis.shape[1]))
            yield _rows(total)

        result = np.zeros(basis.shape)
        parts = coded.mapInArrow(summed, _ROWS).repartition("term").mapInArrow(added, _ROWS)
        for r in parts.collect():  # the benchmark block's vocabulary times the rank
            result[r.term] = r.row
        result *= weight[:, None]
        mine = tfidf.T @ (tfidf @ basis)
        return result + mine * max(1.0, np.linalg.norm(result) / max(np.linalg.norm(mine), 1e-12))

    rank = min(RANK, n)
    basis = np.zeros((n, rank))
    if rank:
        basis, _ = np.linalg.qr(product(np.random.default_rng(1).normal(size=(n, rank))))
        inner = basis.T @ product(basis)
        basis = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    latent = tfidf @ basis
    # So scaled, an item's product with its own unit vector is 1, however much of it the space holds.
    latent *= np.linalg.norm(tfidf, axis=1, keepdims=True) / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-12)
    able = np.array([len({w for w in i if informative[w]}) >= INFORMATIVE for i in items])
    latent[~able] = 0
    shared = spark.sparkContext.broadcast(((basis * weight[:, None]).astype(np.float32), latent.T.astype(np.float32), weight, terms, items, Anchors(items, frequency)))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, wanted, weight, terms, items, anchors = shared.value
        for docs_, codes, starts in _coded(batches):
            p = _passages(codes, starts, terms)
            n_halves = len(p.closes)
            dense = np.flatnonzero(p.joined(np.bincount(p.half, minlength=n_halves)) >= INFORMATIVE - 1)
            found: dict[tuple[int, int], tuple] = {}
            order = np.argsort(p.half, kind="stable")
            half, term = p.half[order], p.term[order]
            for part in np.array_split(dense, len(dense) // 4096 + 1) if len(dense) else []:
                # The words of each chosen passage, gathered from one or both of its halves.
                begin = np.searchsorted(half, part)
                end = np.searchsorted(half, np.where(p.closes[part], part, part + 1), side="right")
                row = np.repeat(np.arange(len(part)), end - begin)
                word = term[np.arange(len(row)) + np.repeat(begin - (np.cumsum(end - begin) - (end - begin)), end - begin)]
                both, times = np.unique(row * len(weight) + word, return_counts=True)
                norm = np.sqrt(np.bincount(both // len(weight), (times * weight[both % len(weight)]) ** 2, len(part)))
                cosine = (_sum_rows(space[word], row, len(part)) @ wanted) / np.maximum(norm, 1e-12)[:, None]
                for r, i in zip(*np.nonzero(cosine >= NEAR)):
                    text = int(np.searchsorted(p.first_half, part[r], side="right")) - 1
                    item = items[i]
                    at = int(part[r] - p.first_half[text]) * STEP
                    low = starts[text] + max(0, at - len(item) // 2)
                    region = codes[low : min(starts[text + 1], starts[text] + at + 2 * STEP + len(item) // 2)].tolist()
                    answer = item[-max(3, len(item) // 4) :]
                    share, answered = common_words(item, region) / len(item), common_words(answer, region) / len(answer)
                    if share >= 0.8 or share >= 0.6 and answered >= 0.8 and cosine[r, i] >= 1.5 * NEAR:
                        found[text, i] = max(found.get((text, i), (0,)), (share, answered, float(cosine[r, i]), at))
            for text, i, at in anchors.find(codes, starts):
                if found.get((text, i), (0,))[0] < 1:
                    found[text, i] = (1.0, 1.0, None, at // STEP * STEP)
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": docs_[t].as_py(), "item_id": ids[i], "word_at": v[3], "cosine": v[2], "matched": v[0], "answer_matched": v[1]} for (t, i), v in found.items()],
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("word_at", pa.int64()), ("cosine", pa.float64()), ("matched", pa.float64()), ("answer_matched", pa.float64())]),
            )

    return written(coded.mapInArrow(matched, _PAIRS), "leaks")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items in documents, word for word or paraphrased.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``.  Returns a row
    for each document and item it holds: ``doc_id, item_id``, the word at which the best passage starts,
    its ``cosine`` with the item (null if only the search word for word found it), and the shares of the
    item's words and of its answer's words found in order.  Null and empty texts hold nothing; items without text are skipped.  Repeated rows give
    repeated results.  Leaks in a row with a null ``doc_id`` are reported with that null.
    """
    items = benchmark.select("item_id", "text").where("text RLIKE '[^ \\\\t-\\\\r]'")
    spark = docs.sparkSession
    rounds = -(-items.count() // BLOCK_ITEMS)
    result = spark.createDataFrame([], _PAIRS)
    for k in range(rounds):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k).orderBy("item_id", "text").collect()
        if block:
            result = result.union(_search(docs, [r.item_id for r in block], [r.text for r in block]))
    return result
