"""Quality rules for texts: repetition and length, and divergence from the language's usual look.

Each text gets two histograms: of its characters by class, and of its words over the language's most
common words.  Both are compared with the average of all sufficiently long texts in the same language
by the Jensen-Shannon distance.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import written

COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "with", "as", "was", "by", "at"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
}
"""Very common words of each language, in order of frequency."""

CLASSES = {"upper case": "[A-Z]+", "digits": "[0-9]+", "marks": r"[!-/:-@\[-`{-~]+"}
"""Classes counted in a text's words; two more are further UTF-8 bytes, and the rest."""
SPACE = r"[\x20\x09-\x0D]"


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms (arrays that sum to 1), from 0 to 1."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda a, b: (half(a, b) + half(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)))


def _repeated_words(stats: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``words``: those in a run of three that the text holds more than once.

    Each run's hash takes the upper 40 bits of a number and its place the lower 24, so that one sort
    brings equal runs together; full hashes then confirm them.
    """
    runs = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    place = lambda x: x.bitwiseAND(F.lit((1 << 24) - 1)).cast("int")
    same = lambda x, y: (F.shiftright(x, 24) == F.shiftright(y, 24)) & (F.get("runs", place(x)) == F.get("runs", place(y)))
    stats = stats.withColumn("runs", F.coalesce(runs, F.array().cast("array<bigint>")))
    stats = stats.withColumn("sorted", F.sort_array(F.transform("runs", lambda h, i: F.shiftleft(h, 24).bitwiseOR(i.cast("long")))))
    beside = lambda x, i: F.coalesce(same(x, F.get("sorted", i)), F.lit(False))
    again = F.filter("sorted", lambda x, i: beside(x, i - 1) | beside(x, i + 1))
    stats = stats.withColumn("places", F.sort_array(F.transform(again, place)))
    fresh = F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
    return stats.withColumn("n_repeat_words", F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x))


def quality_rules(docs: DataFrame, most_char_distance: float = 0.22, most_word_distance: float = 0.24, least_words: int = 100) -> DataFrame:
    """Judge each text by fixed rules and by its distance from its language.

    ``docs`` needs ``doc_id, text, lang``.  Returns for each row ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, char_distance, word_distance``.  A text
    fails the base rules with under 50 words or more than half of them in repeated runs of three.  It is
    also rejected if a distance is above its limit.  The word distance counts from ``least_words`` words on,
    as short texts have uneven histograms, and only for languages with a list of common words.  A null text has no
    words.  A null language is one more language.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda column, pattern: F.length(column) - F.length(F.regexp_replace(column, pattern, ""))
    lists = F.create_map(*[F.lit(x) for lang, words in COMMON_WORDS.items() for x in (lang, words)])
    bins = len(COMMON_WORDS["en"]) + 1
    stats = docs.select(
        "doc_id", "lang",
        F.array_remove(F.split(text, SPACE + "+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.element_at(lists, F.coalesce("lang", F.lit(""))).alias("list"),
    )
    stats = stats.select("*", F.array_join("words", "").alias("joined"))
    times = lambda i: F.size("words") - F.size(F.array_remove("words", F.get("list", F.lit(i))))
    stats = stats.select(
        "doc_id", "lang", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length("joined").cast("long").alias("word_chars"),
        without("joined", "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array(*[without("joined", p) for p in CLASSES.values()], F.octet_length("joined") - F.length("joined")).cast("array<bigint>").alias("classes"),
        F.octet_length("joined").cast("long").alias("bytes"),
        F.when(F.col("list").isNotNull(), F.array(*[times(i) for i in range(bins - 1)]).cast("array<bigint>")).alias("common"),
    )
    stats = _repeated_words(stats)
    shares = lambda counts, total: F.transform(F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x))), lambda x: x / total)
    stats = written(
        stats.select(
            "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            F.when(F.col("n_words") > 0, shares(F.col("classes"), F.col("bytes"))).alias("chars"),
            F.when(F.col("n_words") > 0, shares(F.col("common"), F.col("n_words"))).alias("commons"),
        ),
        "text_statistics",
    )
    mean = lambda name, n: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)])
    usual = stats.where(F.col("n_words") >= least_words).groupBy(F.col("lang").alias("usual_lang")).agg(mean("chars", len(CLASSES) + 2).alias("usual_chars"), mean("commons", bins).alias("usual_commons"))
    judged = stats.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
    judged = judged.withColumn("char_distance", _distance(F.col("chars"), F.col("usual_chars"))).withColumn("word_distance", F.when(F.col("n_words") >= least_words, _distance(F.col("commons"), F.col("usual_commons"))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) <= limit, F.lit(True)) for c, limit in (("char_distance", most_char_distance), ("word_distance", most_word_distance))])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & near).alias("kept"), "char_distance", "word_distance")
