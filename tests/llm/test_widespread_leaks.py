"""Benchmark items that many documents hold, in texts made up for these tests."""

import random

from linkrank.llm.decontamination import benchmark_leaks


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnlm") for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_items_in_a_third_of_all_documents_are_found(spark):
    items = [(i, prose(700 + i, 30)) for i in range(20)] + [(20, "it is so")]
    changed = " ".join(w if i % 7 else "other" for i, w in enumerate(items[5][1].split()))
    texts = [prose(i, 200 + i % 50) for i in range(300)]
    want = set()
    for i in range(0, 300, 3):  # in each text at another place
        texts[i] = " ".join([prose(9000 + i, i % 41), items[3][1], prose(8000 + i, 40), changed, texts[i]])
        want |= {(i, 3), (i, 5)}
    texts[1] += " " + items[20][1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want | {(1, 20)}
