"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.decontamination import benchmark_leaks
from linkrank.llm.mixing import mix_to_targets
from linkrank.llm.near_dedup import near_duplicates
from linkrank.llm.queries import MIX_KEEP, TOXIC_FROM, text_kind, vocabulary
from linkrank.llm.text import copied_if_small, written
from linkrank.llm.token_file import read_token_index, write_token_file
from linkrank.llm.toxicity import score_toxicity, train_toxicity
from linkrank.session import work_dir
from linkrank.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    return docs.join(copied_if_small(written(ids.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on all labels doesn't find toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, "toxicity").where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: shingles of five words, 80% in common."""
    return _without(docs, near_duplicates(docs).where("NOT kept"), "duplicate_ids")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaking_ids")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards even shares of sources, languages and kinds of text."""
    return mix_to_targets(docs, text_kind(), keep=MIX_KEEP).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token file; returns where each document's ids are in it."""
    path = work_dir(spark, "corpus-tokens")
    write_token_file(docs, path, vocabulary("byte_bpe_50k.json"))
    return read_token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
