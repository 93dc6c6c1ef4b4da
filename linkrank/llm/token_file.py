"""Token-id files: one concatenated id array with Elias-Fano coded document boundaries.

The file is a Parquet folder, so that any store Spark reads can hold it and a lost executor's part is
simply written again.  Each row is a segment of consecutive documents:

``part, segment``      position of the segment: parts follow ``doc_id`` order, segments count up in a part
``part_offset``        ids in earlier segments of the part
``doc_ids``            the documents, ascending
``n_tokens, id_bytes`` number of ids, and 2 or 4 bytes for each
``ids``                the ids of all documents, joined, as little-endian unsigned integers
``low_bits, low, high, samples``  where each document ends in ``ids``, as an Elias-Fano code

The code splits each end into ``low_bits`` low bits, packed, and a high part, written in unary: about
two bits a document above the entropy of the gaps.  ``samples`` holds the place of every 256th set bit
of ``high``, so that one boundary is found by reading a few bytes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.text import blocks

SEGMENT_TOKENS = 1 << 21
BLOCK_BYTES = 6 << 20
SAMPLE = 256

SEGMENT_SCHEMA = (
    "part int, segment int, part_offset bigint, doc_ids array<bigint>, n_tokens bigint, id_bytes int, "
    "ids binary, low_bits int, low binary, high binary, samples binary"
)


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space, with random access."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @staticmethod
    def encode(values: np.ndarray) -> dict:
        """The fields ``low_bits, low, high, samples`` for a sorted array."""
        count = len(values)
        low_bits = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        places = (values >> low_bits) + np.arange(count)
        unary = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        unary[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return {
            "low_bits": low_bits,
            "low": np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            "high": np.packbits(unary, bitorder="little").tobytes(),
            "samples": places[::SAMPLE].astype("<u4").tobytes(),
        }

    def select(self, i: int) -> int:
        """The i-th value, read from its low bits and a short stretch of the unary part."""
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, bits = place // 8, int(self.high[place // 8]) >> place % 8 << place % 8
        while (ones := bits.bit_count()) <= left:
            left -= ones
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        high = byte * 8 + (bits & -bits).bit_length() - 1 - i
        start = i * self.low_bits
        word = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | word >> start % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        low = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary, and remembers the ids of words it has met.

    Such a vocabulary never joins a character to a space after it, so a text can be cut before its
    spaces without changing its ids.  The exception is a space between other white space (or at the
    end after it); texts that hold one are encoded whole, and so are texts that hold one of the
    vocabulary's special tokens, which the library reads as such.  Words are kept up to
    ``REMEMBERED_BYTES``; any others are encoded again in each block.
    """

    _SPACES = r"\s\x0b\x1c-\x1f\x{85}\pZ"
    WHOLE = rf"[{_SPACES}] (?:[{_SPACES}]|\z)"
    REMEMBERED_BYTES = 12 << 20
    AT_ONCE = 1 << 13

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([self.WHOLE, *special])
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int32)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int32)]
        for start in range(0, len(texts), self.AT_ONCE):  # the library's own results take much room
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[start : start + self.AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by ``end_id``, and how many each text has."""
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        pieces = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(counts) - counts
        flat = pieces.flatten()
        openings = flat.take(pa.array(first)).to_pylist()
        for i in np.flatnonzero(whole):
            openings[i] = texts[int(i)].as_py()
        words = flat.dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=self.words)
        new = words.dictionary.filter(pc.is_null(place))
        place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new_ids, new_sizes = self._encoded([" " + w for w in new.to_pylist()])
        place[place < 0] = len(self.words) + np.arange(len(new))
        # One table of ids: words after a space, each text's opening piece (or the whole text), the end.
        more, more_sizes = self._encoded(openings)
        ids = np.concatenate([self.ids, new_ids, more, np.array([end_id], np.uint32)])
        sizes = np.concatenate([self.sizes, new_sizes, more_sizes, [1]]).astype(np.int64)
        order = place[words.indices.to_numpy(zero_copy_only=False)]
        order[first] = len(self.words) + len(new) + np.arange(len(texts))
        order = np.insert(order, first + counts, len(sizes) - 1)
        if sum(kept.nbytes for kept in (self.words, new, self.ids, new_ids, self.sizes, new_sizes)) <= self.REMEMBERED_BYTES:
            self.words = pa.concat_arrays([self.words, new])
            self.ids, self.sizes = np.concatenate([self.ids, new_ids]), np.concatenate([self.sizes, new_sizes])
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - lengths), lengths)
        return ids[at], np.diff(ends[np.cumsum(counts + 1) - 1], prepend=0)


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, so that later tasks find its words."""
    return TextEncoder(path)


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    id_type = np.dtype("<u2") if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else np.dtype("<u4")
    part, segment, offset = TaskContext.get().partitionId(), 0, 0
    held: list[tuple[list, np.ndarray, np.ndarray]] = []

    def closed() -> pa.RecordBatch:
        nonlocal segment, offset
        ids = np.concatenate([h[1] for h in held])
        row = {
            "part": part, "segment": segment, "part_offset": offset, "doc_ids": [d for h in held for d in h[0]], "n_tokens": len(ids),
            "id_bytes": id_type.itemsize, "ids": ids.tobytes(), **EliasFano.encode(np.cumsum(np.concatenate([h[2] for h in held]))),
        }
        segment, offset = segment + 1, offset + len(ids)
        held.clear()
        types = {"part": pa.int32(), "segment": pa.int32(), "id_bytes": pa.int32(), "low_bits": pa.int32(), "doc_ids": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], list(row))

    for batch in blocks(batches, most_bytes=BLOCK_BYTES):
        ids, sizes = encoder.encode(pc.fill_null(batch.column("text"), ""), end_id)
        held.append((batch.column("doc_id").to_pylist(), ids.astype(id_type), sizes))
        if sum(len(h[1]) for h in held) >= SEGMENT_TOKENS:
            yield closed()
    if held:
        yield closed()


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is the file of a
    byte-level BPE vocabulary of the tokenizers library, readable on every executor.  ``end_id`` closes
    each document.  A null text counts as empty.  Rows with a null ``doc_id`` come first, and rows that
    share one stand in the order of their texts.  A table without rows makes a file without segments.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda it: _segments(it, tokenizer, end_id), SEGMENT_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):  # one segment at a time, as each may hold millions of ids
            row = batch.slice(at, 1).to_pylist()[0]
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark, path: str) -> DataFrame:
    """Read a token file back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it.  The checksum is that of the document's ids,
    with the end id, as little-endian unsigned 32-bit integers.
    """
    file = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    sizes = sorted(file.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row for each written part
    starts, total = [], 0
    for part, size in sizes:
        starts.append((part, total))
        total += size
    placed = file.join(F.broadcast(spark.createDataFrame(starts, "part int, start_of_part bigint")), "part")
    placed = placed.withColumn("start", F.col("start_of_part") + F.col("part_offset")).drop("start_of_part", "part_offset")
    return placed.mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
