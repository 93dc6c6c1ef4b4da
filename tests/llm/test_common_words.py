"""The distance of a text's common words from its language, over texts made up for this test."""

from linkrank.llm.quality import quality_rules


def test_less_common_words_count_in_the_distance(spark):
    usual = " ".join(f"the w{i} of x{i}" for i in range(50))
    odd = " ".join(f"the w{i} of x{i} {'with was by at'.split()[i % 4]} it" for i in range(50))
    docs = spark.createDataFrame([*((i, usual, "en") for i in range(30)), (99, odd, "en")], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in quality_rules(docs).where("word_distance > 0.24 AND NOT kept").collect()] == [99]
