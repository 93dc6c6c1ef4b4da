"""Vectorised text helpers for Arrow batches, and the settings shared by the corpus operators.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Words are compared after lower-casing A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import work_dir

BLOCK_BYTES = 12 << 20
"""Most text bytes that one vectorised step holds, unless a single text is longer."""

SMALL_BLOCK_BYTES = 3 << 20
"""The same for steps that hold many numbers for each word."""

BROADCAST_ROWS = 1_000_000
"""Tables of at most this many narrow rows may be copied to every executor; larger ones are shuffled."""


@dataclass
class Words:
    """The words of a block of texts: ``vocabulary[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each entry of the vocabulary."""
        return np.fromiter(map(xxhash.xxh64_intdigest, self.vocabulary.to_pylist()), np.uint64, len(self.vocabulary))


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of at most ``most_bytes`` in a column, so memory does not follow row count."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()  # idle workers would keep it from other steps


def split_words(texts: pa.Array) -> Words:
    """Split texts into lower-cased words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    vocabulary = encoded.dictionary
    blank = pc.index(vocabulary, "").as_py()  # stands where white space opens or ends a text
    if blank >= 0:
        real = codes != blank
        owner = np.repeat(np.arange(len(lengths)), lengths)[real]
        codes, lengths = codes[real], np.bincount(owner, minlength=len(lengths))
        codes = codes - (codes > blank)
        vocabulary = pa.concat_arrays([vocabulary[:blank], vocabulary[blank + 1 :]])
    return Words(codes, vocabulary, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back: later steps neither repeat nor lose it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copied_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if its counted size allows; else leave it to a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
