"""Phrases whose words stand together more often than their parts would suggest, for each language.

A text is lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and
tabs.  Phrases never cross a piece.  Every run of words gets a fingerprint from prefix sums of a polynomial over
word hashes, so that runs of any length cost one subtraction.  Only fingerprints are shuffled, each with its count
and a pointer to one place in the text; words are read there once a phrase proves frequent.

Most runs are rare.  A first pass therefore counts pairs of words and notes the frequent ones in a sieve, a bit map
of fixed size; the second pass leaves out runs that hold a pair outside it.  A full sieve would only let more through.

Two runs with one fingerprint are told apart by a second, independent one, and the words found at a pointer must
give both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.text import SMALL_BLOCK_BYTES, blocks, mixed, written
from linkrank.session import shuffle_partitions

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
WORD = re.compile(rb"[^ \t.,;:!?\n\x0b\x0c\r]+")
SIEVE_BITS = 27
UNKNOWN_LANGUAGE = "und"

BASE = 0x9E3779B97F4A7C15
UNDO = pow(BASE, -1, 1 << 64)
MASK = (1 << 64) - 1

PAIR_CODES = {"codes": "<u4", "counts": "<u4"}
RUN_CODES = {"prints": "<u8", "proofs": "<u4", "counts": "<u4", "keys": "<i8", "starts": "<i4"}
RUNS = "size int, print bigint, proof bigint, n bigint, key bigint, start int"


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _kinds() -> np.ndarray:
    """0 for bytes of words, 1 for blanks, 2 for bytes that end a piece."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(BLANKS)], kinds[list(BREAKS)] = 1, 2
    return kinds


class Runs:
    """The words of a block of texts, and fingerprints of all runs of them within pieces."""

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        bounds = offsets - offsets[0]
        kinds = np.full(len(data) + 2, 1, np.uint8)
        kinds[1:-1] = _kinds()[data]
        in_word = kinds == 0
        opens, closes = in_word[1:-1] & ~in_word[:-2], in_word[1:-1] & ~in_word[2:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]  # words of neighbouring texts may touch
        opens[inner] |= in_word[inner + 1]
        closes[inner - 1] |= in_word[inner]
        first, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.text = np.searchsorted(bounds, first, side="right") - 1
        self.start = first - bounds[self.text]
        self.piece = np.cumsum(kinds[1:-1] == 2)[first] + self.text
        letters = data[in_word[1:-1]]
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
        places = np.concatenate([[0], np.cumsum(ends - first)]).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(places), pa.py_buffer(letters)]).dictionary_encode()
        hashes = b"".join(map(xxhash.xxh3_128_digest, words.dictionary.to_pylist()))
        codes = np.frombuffer(hashes, ">u8").astype(np.uint64).reshape(-1, 2)[words.indices.to_numpy()]
        self.sums = np.zeros((2, len(first) + 1), np.uint64)
        np.cumsum(codes.T * _powers(BASE, len(first)), axis=1, out=self.sums[:, 1:])
        self.undo = _powers(UNDO, len(first))

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where runs of ``size`` words start (as word numbers), and both their fingerprints."""
        count = max(len(self.undo) - size + 1, 0)
        at = np.flatnonzero(self.piece[:count] == self.piece[len(self.piece) - count :])
        prints, proofs = (self.sums[:, at + size] - self.sums[:, at]) * self.undo[at]
        return at, prints, proofs


def _fingerprints(words: list[bytes]) -> tuple[int, int]:
    """Both fingerprints of one run of words, as ``Runs.of`` finds them."""
    found = [0, 0]
    for place, word in enumerate(words):
        digest = xxhash.xxh3_128_digest(word)
        for i in (0, 1):
            found[i] += int.from_bytes(digest[8 * i : 8 * i + 8]) * pow(BASE, place, 1 << 64)
    return found[0] & MASK, found[1] & MASK


def _of_language(prints: np.ndarray, language: np.ndarray) -> np.ndarray:
    return mixed(prints ^ language)


def _languages(langs: pa.Array) -> np.ndarray:
    names = langs.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names.dictionary.to_pylist()), np.uint64, len(names.dictionary))
    return hashes[names.indices.to_numpy()]


def _dealt(size: int, part: np.ndarray, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with its stretch of every array as bytes; ``part`` must be sorted."""
    first = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = np.append(first, len(part))
    stretches = [pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((bounds * a.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(a))]) for a in arrays.values()]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(first), size, np.int32)), pa.array(part[first].astype(np.int32)), *stretches], ["size", "part", *arrays])


def _schema(codes: dict[str, str]) -> str:
    return ", ".join(["size int, part int", *(f"{name} binary" for name in codes)])


def _gathered(table: pa.Table, codes: dict[str, str]) -> list[np.ndarray]:
    """The arrays of one part, from all blocks."""
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in codes.items()]


def _pairs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, most_bytes=SMALL_BLOCK_BYTES):
        runs = Runs(batch.column("text"))
        at, prints, _ = runs.of(2)
        prints = _of_language(prints, _languages(batch.column("lang"))[runs.text[at]])
        codes, counts = np.unique(prints % np.uint64(parts) << np.uint64(32) | prints >> np.uint64(32), return_counts=True)
        yield _dealt(2, (codes >> np.uint64(32)).astype(np.int64), {"codes": codes.astype("<u4"), "counts": counts.astype("<u4")})


def _frequent_pairs(texts: DataFrame, least: int, parts: int) -> np.ndarray:
    """A bit map over the first ``SIEVE_BITS`` bits of the fingerprints of word pairs found ``least`` times or more."""

    def frequent(table: pa.Table) -> pa.Table:
        codes, counts = _gathered(table, PAIR_CODES)
        codes, place = np.unique(codes, return_inverse=True)
        return pa.table({"place": (codes[np.bincount(place, counts) >= least] >> np.uint32(32 - SIEVE_BITS)).astype(np.int64)})

    pairs = texts.select("lang", "text").mapInArrow(lambda batches: _pairs(batches, parts), _schema(PAIR_CODES))
    cell, bit = F.shiftright("place", 6).alias("cell"), F.expr("shiftleft(1L, cast(place & 63 AS int))")
    cells = pairs.groupBy("part").applyInArrow(frequent, "place bigint").groupBy(cell).agg(F.bit_or(bit).alias("bits")).toArrow()
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    sieve[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return sieve.view(np.uint64)


def _in_sieve(sieve: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bits = prints >> np.uint64(64 - SIEVE_BITS)
    return (sieve[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def _firsts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _counted(size: int, prints: np.ndarray, proofs: np.ndarray, at: np.ndarray, runs: Runs, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """The different runs of a block: their counts, and for each the place with the smallest text key."""
    order = np.argsort(prints)
    prints, proofs = prints[order], proofs[order].astype("<u4")
    first = _firsts(prints, proofs)
    counts = np.diff(first, append=len(order))
    place = np.minimum.reduceat(at[order], first) if len(order) else order
    part = (prints[first] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part << 32 | place)  # in text order, keys repeat and pack well
    first, place = first[order], place[order]
    arrays = [prints[first], proofs[first], counts[order], keys[runs.text[place]], runs.start[place]]
    return _dealt(size, part[order], {name: a.astype(kind) for (name, kind), a in zip(RUN_CODES.items(), arrays)})


def _frequent_runs(table: pa.Table, least: int) -> pa.Table:
    """The runs of one size and part that are frequent in all texts together."""
    size = table.column("size")[0].as_py()
    prints, proofs, counts, keys, starts = _gathered(table, RUN_CODES)
    order = np.lexsort((keys, proofs, prints))
    first = _firsts(prints[order], proofs[order])
    total = np.add.reduceat(counts[order].astype(np.int64), first)
    chosen = total >= (least if size else 1)
    best = order[first[chosen]]
    columns = [np.full(len(best), size, np.int32), prints[best].view(np.int64), proofs[best].astype(np.int64), total[chosen], keys[best], starts[best]]
    return pa.table([pa.array(c) for c in columns], [c.split()[0] for c in RUNS.split(", ")])


def _runs(batches: Iterator[pa.RecordBatch], sieve: np.ndarray, longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, most_bytes=SMALL_BLOCK_BYTES):
        batch = batch.take(pc.sort_indices(batch.column("key")))
        runs, keys = Runs(batch.column("text")), batch.column("key").to_numpy()
        language = _languages(batch.column("lang"))[runs.text]
        everywhere = np.arange(len(language))
        yield _counted(0, language, language, everywhere, runs, keys, parts)  # all words of a language
        at, prints, proofs = runs.of(1)
        yield _counted(1, _of_language(prints, language), proofs, at, runs, keys, parts)
        at, prints, proofs = runs.of(2)
        prints = _of_language(prints, language[at])
        frequent = _in_sieve(sieve, prints)
        yield _counted(2, prints[frequent], proofs[frequent], at[frequent], runs, keys, parts)
        pair = np.zeros(len(language) + 1, bool)
        pair[at[frequent]] = True
        for size in range(3, longest + 1):
            at, prints, proofs = runs.of(size)
            frequent = np.logical_and.reduce([pair[at + i] for i in range(size - 1)])
            at = at[frequent]
            yield _counted(size, _of_language(prints[frequent], language[at]), proofs[frequent], at, runs, keys, parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that each pointer leads to."""
    for batch in blocks(batches, most_bytes=SMALL_BLOCK_BYTES):
        found = []
        languages = _languages(batch.column("lang"))
        for row, language in zip(batch.to_pylist(), languages):
            text = row["text"].encode()
            for run in row["runs"]:
                words, place = [], run["start"]
                while len(words) < run["size"] and (word := WORD.search(text, place)):
                    words.append(word[0].lower())
                    place = word.end()
                prints, proof = _fingerprints(words)
                expected = int(language) if not words else int(_of_language(np.array([prints], np.uint64), np.array([language]))[0])
                if (expected, (proof if words else int(language)) & 0xFFFFFFFF) == (run["print"] & MASK, run["proof"]):
                    found.append((row["lang"], run["size"], b" ".join(words).decode(), run["n"]))
        if found:
            types = [pa.string(), pa.int32(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["lang", "size", "phrase", "n"])


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Runs of up to ``longest`` words that occur ``least`` times or more in a language: ``lang, size, phrase, n``.

    ``size`` counts the words, ``phrase`` joins them by spaces.  The row with size 0 has the number of all words of
    its language.  ``docs`` needs ``doc_id, text, lang``; null texts are empty and null languages ``und``.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = docs.select(F.xxhash64("doc_id", "lang", "text").alias("key"), lang, "text").where("text <> ''")
    parts = shuffle_partitions(docs.sparkSession)
    sieve = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, least, parts))
    runs = texts.mapInArrow(lambda batches: _runs(batches, sieve.value, longest, parts), _schema(RUN_CODES))
    found = runs.groupBy("size", "part").applyInArrow(lambda table: _frequent_runs(table, least), RUNS)
    pointers = found.groupBy("key").agg(F.collect_list(F.struct("size", "print", "proof", "n", "start")).alias("runs"))
    phrases = texts.join(pointers, "key").select("lang", "text", "runs").mapInArrow(_read, "lang string, size int, phrase string, n bigint")
    return phrases.distinct()  # a text may be there twice


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words found ``a`` times is cut into two parts, found ``l`` and ``r`` times; of all
    cuts the one with the lowest score counts, and on a tie the first.  The score is a million times
    ``a * a / (l * r)``, rounded down: a million if no part ever stands alone.  ``n`` is the number of all words.
    Phrases are left out if a longer one that holds them is found ``covered_percent`` as often.  Ties go to the
    phrase found more often, then by byte order.  Tables without frequent phrases give an empty result.
    """
    known = written(frequent_phrases(docs, longest, least), "frequent-phrases")
    candidates = known.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("head"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
    part = lambda name, count: known.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda column: F.col(column).cast("decimal(15,0)")
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    cuts = cuts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a")).withColumn("under", exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best"))

    inner = candidates.where("size > 2").withColumn("inside", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inside") + 1)))
    covers = inner.groupBy("lang", joined(F.col("from"), F.col("inside")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(covers, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = known.where("size = 0").select("lang", "n")
    ranked = free.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(words), "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint"))
