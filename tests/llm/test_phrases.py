"""Phrase mining against counts in plain Python.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import phrases


def runs_of(text, size):
    for piece in re.split(r"[.,;:!?\n-\r]", text):
        words = re.findall(r"[^ \t]+", "".join(c.lower() if c.isascii() else c for c in piece))
        yield from (" ".join(words[i : i + size]) for i in range(len(words) - size + 1))


def mined(rows, least, top, percent=50):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for size in (1, 2, 3):
            counts[lang or "und"].update(runs_of(text or "", size))
    found = []
    for lang, f in counts.items():
        words = sum(c for p, c in f.items() if " " not in p)
        frequent = {p: c for p, c in f.items() if " " in p and c >= least}
        ranked = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * b >= percent * a for longer, b in frequent.items()):
                continue
            w = phrase.split(" ")
            score, _, l, r = min((10**6 * a * a // (f[h] * f[t]), k, f[h], f[t]) for k in range(1, len(w)) for h, t in [(" ".join(w[:k]), " ".join(w[k:]))])
            ranked.append((-score, -a, phrase.encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, words, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["New", "york", "CITY", "é", "中文", "a", "b", "the", "of", "x-y", "\x01"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " "]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " ", "the", "the of", *["hot copy of the text"] * 80, "of the " * 5000]
    table = [(i, t, rng.choice(["en", "de", None]), 1, "p") for i, t in enumerate(texts)]
    return [*table, table[3], table[3], (None, "lost words here", "en", 1, "p")]


SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string"


@pytest.mark.parametrize("least, top", [(2, 10_000), (10, 7)])
def test_phrases_equal_plain_counts(spark, rows, least, top):
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), least=least, top=top)
    assert sorted(map(tuple, got.collect())) == mined(rows, least, top)


def test_equal_fingerprints_are_told_apart(spark, rows, monkeypatch):
    """With the first fingerprint cut to 4 bits, nearly all phrases share one, yet each is counted by itself."""
    whole = phrases._of_language
    monkeypatch.setattr(phrases, "_of_language", lambda prints, language: whole(prints, language) & np.uint64(0xF << 60))
    texts = spark.createDataFrame(rows, SCHEMA).selectExpr("xxhash64(doc_id, lang, text) AS key", "'en' AS lang", "text").where("text <> ''")
    full_sieve = np.full(1 << (phrases.SIEVE_BITS - 6), ~np.uint64(0))
    counts = Counter()
    for block in phrases._runs(iter(texts.toArrow().combine_chunks().to_batches()), full_sieve, 3, 1):
        for run in phrases._frequent_runs(pa.Table.from_batches([block]), 1).to_pylist():
            counts[run["size"], run["print"], run["proof"]] += run["n"]
    for size in (1, 2, 3):
        want = Counter(run for r in rows for run in runs_of(r[1] or "", size))
        assert sorted(n for key, n in counts.items() if key[0] == size) == sorted(want.values())


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
