"""The corpus operators over a folder of tables, with the settings a production run uses.

Every query takes the session and a folder that holds ``documents`` and, where needed, ``benchmark``, ``labels``
and ``pages`` as Parquet, and covers all rows and whole texts.  Vocabulary files are looked for in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.decontamination import benchmark_leaks
from linkrank.llm.language_model import score_texts, train_language_model
from linkrank.llm.mixing import mix_to_targets
from linkrank.llm.near_dedup import near_duplicates
from linkrank.llm.phrases import mine_phrases
from linkrank.llm.quality import quality_rules
from linkrank.llm.secrets import scan_secrets
from linkrank.llm.sharding import shard_documents
from linkrank.llm.surrogates import replace_entities
from linkrank.llm.token_file import read_token_index, write_token_file
from linkrank.llm.toxicity import score_toxicity, train_toxicity
from linkrank.llm.warc import read_archives, write_archives
from linkrank.session import work_dir
from linkrank.sources.tables import read_table

TOXIC_FROM = 0.7
"""Score from which a document counts as toxic."""
MIX_KEEP = 0.65
"""Share of all tokens that mixing aims to keep.  Fixed, so that a rare kind of document is kept whole and costs the others nothing."""


def id_remainder(divisor: int):
    """A stable way to divide documents: the checksum of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_kind():
    """What a text looks like, as its topic: a listing, code or markup, or prose by length."""
    text = F.coalesce("text", F.lit(""))
    return F.when(text.contains(" | "), "listing").when(F.length(text) < 1000, "short prose").otherwise("long prose")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, to keep them out of training data."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, and where they stand."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    spans = lambda chosen: F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"), count("random"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict for each document."""
    return quality_rules(read_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token file and read back where each one's ids are."""
    path = work_dir(spark, "token-file")
    write_token_file(read_table(spark, sf_dir, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return read_token_index(spark, path)


def private_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced, under the secret key in ``SURROGATE_KEY``.

    Without it a key is drawn for this run alone, so later runs give other surrogates.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return replace_entities(read_table(spark, sf_dir, "documents"), key)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document; labels of a third of the documents are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(id_remainder(3) != 1)
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels), "score")
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of each document, with a tenth of the documents held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.where(id_remainder(10) != 0))
    scored = score_texts(docs, model)
    return scored.select("doc_id", (id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near-equal bytes, tokens and rows."""
    placed = shard_documents(read_table(spark, sf_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sample of documents whose tokens are evened out over sources, languages and kinds of text."""
    return mix_to_targets(read_table(spark, sf_dir, "documents"), text_kind(), keep=MIX_KEEP)


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most tightly bound phrases of two or three words in each language."""
    return mine_phrases(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and list what the archives hold."""
    path = work_dir(spark, "web-archives")
    write_archives(read_table(spark, sf_dir, "pages").withColumn("payload", F.col("html").cast("binary")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
