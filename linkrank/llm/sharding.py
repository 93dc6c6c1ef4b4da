"""Shards of near-equal bytes, tokens and rows, by vector bin packing.

Copies of a text are one item with a size in three dimensions, and an item goes to the shard whose
remaining capacity has the highest dot product with it.  To pack any number of documents, groups of
small copies are first joined at random into a bounded number of bundles, and only the bundles' sums
are packed.  A larger group is packed as a whole.  Only one too large for its shard to stay even is cut
into pieces, each an item of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.text import written

BUNDLES_PER_SHARD = 256
ROW_OVERHEAD = 8
LARGEST_WHOLE = 0.25
"""Most of a shard, in any dimension, that a group of copies takes without being cut."""
MOST_UNEVEN = 0.05
"""Most by which such a group's parts of a shard may differ between dimensions, as other texts must make up for it."""


def pack(items: np.ndarray, bins: int) -> np.ndarray:
    """Place items (rows of sizes in each dimension) in bins of equal capacity; returns each one's bin.

    Large items go first.  Each goes where the dot product with the remaining capacity is highest.
    """
    share = items / np.maximum(items.sum(axis=0), 1e-12) * bins
    left, placed = np.ones((bins, items.shape[1])), np.zeros(len(items), int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        placed[i] = np.argmax(left @ share[i])
        left[placed[i]] -= share[i]
    return placed


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Assign each row a shard and a place in it.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id, size, tokens, text_crc32, shard, slot``:
    ``size`` is the UTF-8 bytes of the text plus 8, ``tokens`` its number of words, and ``slot`` counts
    from 0 without gaps in each shard.  Copies of a text share a shard unless their group takes over a
    quarter of one in any dimension, or 5% of a shard more in one dimension than in another.  Null texts count as empty.  Rows with a null or
    repeated ``doc_id`` are placed like others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard_rows",
    )
    bundles = shards * BUNDLES_PER_SHARD
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    if not total.rows:
        return rows.select("doc_id", "size", "tokens", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shares = [F.col(c) / F.lit(max(total[c], 1)) for c in ("size", "tokens", "rows")]
    share = F.greatest(*shares)
    whole = (share * shards <= LARGEST_WHOLE) & ((share - F.least(*shares)) * shards <= MOST_UNEVEN)
    pieces = F.ceil(share * bundles)
    # At most three groups for each bundle are this large, one in each dimension.
    large = rows.groupBy("text_hash").agg(*sums).where((pieces > 1) & (F.col("rows") > 1)).select("text_hash", F.when(whole, 1).otherwise(pieces).alias("pieces"))
    item = F.when(F.col("pieces").isNull(), F.struct(F.lit(0).cast("long").alias("group"), F.pmod("text_hash", F.lit(bundles)).alias("piece")))
    item = item.otherwise(F.struct(F.col("text_hash").alias("group"), F.pmod(F.xxhash64("doc_id"), "pieces").alias("piece")))
    placed = written(rows.join(F.broadcast(large), "text_hash", "left").withColumn("item", item).drop("pieces", "text_hash"), "shard_items")

    items = placed.groupBy("item").agg(*sums).orderBy("item").collect()  # at most seven for each bundle
    shard = pack(np.array([[r["size"], r.tokens, r.rows] for r in items], float), shards)
    before, plan = [0] * shards, []
    for r, s in zip(items, shard.tolist()):
        plan.append((r["item"], s, before[s]))
        before[s] += r.rows
    plan = docs.sparkSession.createDataFrame(plan, "item struct<group bigint, piece bigint>, shard int, first bigint")
    place = F.row_number().over(Window.partitionBy("item").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("place", place).join(F.broadcast(plan), "item").select("doc_id", "size", "tokens", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
