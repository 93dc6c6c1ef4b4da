"""Mixing without given targets, over texts made up for this test."""

from pyspark.sql import functions as F

from linkrank.llm.mixing import mix_to_targets


def test_a_source_with_a_language_of_its_own_is_mixed(spark):
    rows = [(i, f"word {i} " * 10, "en" if i % 4 else "de", "ab"[i % 3 and 1]) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (2000, "lone text " * 10, None, None)], "doc_id bigint, text string, lang string, source string")
    kept = mix_to_targets(docs, F.lit("all"), keep=0.5).toPandas()
    assert 900 < len(kept) < 1100
