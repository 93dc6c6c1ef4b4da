"""Copies of a text in shards, over texts made up for this test."""

from linkrank.llm.sharding import shard_documents


def test_small_groups_of_copies_stay_together(spark):
    texts = [f"text {i} " + "word " * (i % 50) for i in range(1500)]
    texts += [t for t in texts[:400] for _ in range(2)]
    rows = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), shards=8).toPandas()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() < 1.02 * sizes.mean()
