"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search.

A document is its set of distinct word shingles.  Its signature holds 35 symbols of 8 bits, each the
low end of one MinHash value, cut into 7 chunks of 5 symbols.  If two signatures differ in at most 13
symbols, some chunk differs in at most one (pigeonhole).  So each chunk is indexed once for each
symbol that may be wrong, without that symbol: every pair within 13 differing symbols shares a key.
At a similarity of 0.8 a pair shares none with a probability below 0.0001.  Pairs found this way are
then confirmed on their full shingle sets.

Large groups never expand into all their pairs.  Equal sets are one node from the start.  First, each
node is compared with one member of every bucket it is in, drawn anew for each bucket, and confirmed
links are merged into groups.  Then only pairs in a bucket that are still in different groups are
compared, each bucket's largest group against the rest.  This leaves out only pairs that are connected
already, and pairs that can't be similar: shingles that no other node in question has can't be shared,
and without them too few are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import SMALL_BLOCK_BYTES, blocks, copied_if_small, mixed, split_words, written
from linkrank.operators.components import connected_components

CHUNKS, WIDTH = 7, 5
SYMBOLS = CHUNKS * WIDTH
FAR_BITS = 46
"""Pairs whose 128-bit sketches differ in more bits than this are not compared on full sets.  At a
similarity of 0.8 the difference is 12.8 bits on average with a deviation of 5.3."""

_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_BITS = 46


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and where each text starts."""
    found = split_words(texts)
    hashes = mixed(found.hashes())[found.codes] if len(found.codes) else np.empty(0, np.uint64)
    n, counts = len(texts), found.counts
    windows = np.where(counts >= words, counts - words + 1, counts > 0)
    owner = np.repeat(np.arange(n), windows)
    first = np.repeat(found.starts[:-1] - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows) + np.arange(len(owner))
    length = np.minimum(counts, words)[owner]
    value = np.zeros(len(owner), np.uint64)
    for k in range(words):
        inside = k < length
        value[inside] = mixed(value[inside] + hashes[first[inside] + k] + np.uint64(k + 1))
    # The text's position in the block stands above 46 bits of hash, so one sort serves all texts.
    both = np.unique((owner.astype(np.uint64) << np.uint64(_HASH_BITS)) | (value >> np.uint64(64 - _HASH_BITS)))
    sizes = np.bincount((both >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=n)
    return both & np.uint64((1 << _HASH_BITS) - 1), np.concatenate([[0], np.cumsum(sizes)])


def _nodes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit id for each non-empty set: equal sets have equal ids."""
    sums = np.add.reduceat(mixed(values + np.uint64(7)), starts[:-1])
    return mixed(sums + np.diff(starts).astype(np.uint64)).view(np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, most_bytes=SMALL_BLOCK_BYTES):
        values, starts = _shingles(batch.column("text"), words)
        sizes = np.diff(starts)
        full = np.flatnonzero(sizes)
        node, keys = np.zeros(len(sizes), np.int64), np.zeros((len(full), SYMBOLS), np.uint64)
        sketch = np.zeros((2, len(sizes)), np.uint64)
        if len(full):
            begin = starts[:-1][full]
            node[full] = _nodes(values, np.append(begin, len(values)))
            spread = mixed(values)
            signature = np.stack([mixed(np.minimum.reduceat(spread * m, begin)) >> np.uint64(56) for m in _MULTIPLIERS], axis=1)
            for k in range(32):
                sketch[k // 16][full] |= (signature[:, k] & np.uint64(15)) << np.uint64(4 * (k % 16))
            for at in range(SYMBOLS):
                chunk = at // WIDTH
                packed = np.full(len(full), at, np.uint64)
                for k in range(chunk * WIDTH, chunk * WIDTH + WIDTH):
                    if k != at:
                        packed = (packed << np.uint64(8)) | signature[:, k]
                keys[:, at] = mixed(packed)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum((sizes > 0) * SYMBOLS)]).astype(np.int32), keys.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(node), pa.array(sketch[0].view(np.int64)), pa.array(sketch[1].view(np.int64)), lists],
            ["doc_id", "n_shingles", "node", "s0", "s1", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, most_bytes=SMALL_BLOCK_BYTES):
        values, starts = _shingles(batch.column("text"), words)
        if len(values):
            begin = np.append(starts[:-1][np.diff(starts) > 0], len(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_nodes(values, begin)), pa.ListArray.from_arrays(begin.astype(np.int32), values.view(np.int64))], ["node", "shingles"]
            )


def _sets_of(nodes: DataFrame, texts: DataFrame, prints: DataFrame, words: int) -> DataFrame:
    """The shingle sets of some nodes, from one document each."""
    ids = written(prints.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "compared")
    chosen = texts.join(copied_if_small(ids), "doc_id", "left_semi").select("text")
    return chosen.mapInArrow(lambda it: _sets(it, words), "node bigint, shingles array<bigint>")


def _shareable(sets: DataFrame) -> DataFrame:
    """Each node's number of shingles, and of those that another of the nodes has too."""
    alone = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    alone = alone.where("node = last").groupBy("node").agg(F.count("*").alias("alone"))
    sizes = sets.select("node", F.size("shingles").cast("long").alias("size")).distinct()
    return sizes.join(alone, "node", "left").select("node", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shareable"))


def _confirmed(pairs: DataFrame, texts: DataFrame, prints: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those pairs of nodes whose full shingle sets are similar enough."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), texts, prints, words)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("shared"), (F.size("x") + F.size("y")).cast("long").alias("sizes"))
    return written(sized.where(F.lit(100) * F.col("shared") >= F.lit(similarity) * (F.col("sizes") - F.col("shared"))).select("a", "b").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    ``docs`` needs ``doc_id`` and ``text``.  Two documents are linked if the intersection of their
    shingle sets is at least ``similarity`` percent of the union.  Returns for each row ``doc_id,
    n_shingles, component_id, kept``: the smallest ``doc_id`` reachable over links, itself included,
    and whether the row is that document.

    A text with fewer words than a shingle is one shingle.  A text without words, or null, is linked
    with nothing.  A row with a null ``doc_id`` is linked with nothing, has a null ``component_id`` and
    is kept.  Rows that repeat a ``doc_id`` count as one document.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    prints = written(texts.mapInArrow(lambda it: _fingerprints(it, shingle_words), "doc_id bigint, n_shingles bigint, node bigint, s0 bigint, s1 bigint, keys array<bigint>"), "fingerprints")
    linkable = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")

    keyed = linkable.select("node", "s0", "s1", F.explode("keys").alias("key"))
    shared = written(keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("key"), "shared_keys")
    members = written(keyed.join(copied_if_small(shared), "key").distinct(), "bucket_members")

    def near(x: str, y: str):
        return F.bit_count(F.col(f"{x}.s0").bitwiseXOR(F.col(f"{y}.s0"))) + F.bit_count(F.col(f"{x}.s1").bitwiseXOR(F.col(f"{y}.s1"))) <= FAR_BITS

    drawn = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", "key").alias("draw"), "node", "s0", "s1")).alias("h")).select("key", "h.node", "h.s0", "h.s1")
    ordered = [F.least("m.node", "h.node").alias("a"), F.greatest("m.node", "h.node").alias("b")]
    first = written(members.alias("m").join(drawn.alias("h"), "key").where((F.col("m.node") != F.col("h.node")) & near("m", "h")).select(*ordered).distinct(), "first_pairs")
    links = _confirmed(first, texts, linkable, shingle_words, similarity)

    groups = connected_components(links)
    grouped = written(members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped_members")
    sizes = grouped.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("groups")).where("groups > 1").select("key", F.col("top.component").alias("largest"))
    open_members = written(grouped.join(largest, "key"), "open_members")
    open_members = open_members.join(_shareable(_sets_of(open_members.select("node").distinct(), texts, linkable, shingle_words)), "node")
    enough = (100 + similarity) * F.least("m.shareable", "h.shareable") >= similarity * (F.col("m.size") + F.col("h.size"))
    rest = open_members.where("component <> largest")
    later = (
        rest.alias("m").join(open_members.alias("h"), "key")
        .where((F.col("m.component") != F.col("h.component")) & near("m", "h") & enough)
        .select(*ordered).distinct().join(first, ["a", "b"], "left_anti")
    )
    links = links.union(_confirmed(written(later, "later_pairs"), texts, linkable, shingle_words, similarity))

    nodes = linkable.groupBy("node").agg(F.min("doc_id").alias("lowest"))
    nodes = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = written(nodes, "nodes")
    least = nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = nodes.join(least, "component").select("node", "component_id")
    lonely = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    rows = prints.select("doc_id", "n_shingles", F.when(~lonely, F.col("node")).alias("node")).join(named, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
