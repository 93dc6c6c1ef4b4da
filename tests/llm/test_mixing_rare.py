"""A rare kind of document in the mix, over texts made up for this test."""

from linkrank.llm.queries import mixed_documents


def test_one_rare_document_costs_the_others_nothing(spark, tmp_path):
    rows = [(i, f"word {i} " * 10, "en" if i % 4 else "de", "ab"[i % 3 and 1]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, "lone text", "en", "c")], "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = mixed_documents(spark, str(tmp_path)).toPandas()
    assert 0.6 < len(kept) / 3001 < 0.7 and 3000 in set(kept.doc_id)
