"""Scoring takes a batch of long texts in small blocks, so that its memory stays small."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StringType, StructField, StructType

from linkrank.llm.toxicity import BUCKET_BITS, ToxicityModel, score_toxicity


def test_long_texts_are_scored_in_small_blocks():
    model = ToxicityModel(np.ones(1 << BUCKET_BITS, np.float32), 0.0)
    docs = SimpleNamespace(
        sparkSession=SimpleNamespace(sparkContext=SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))),
        schema=StructType([StructField("text", StringType())]), drop=lambda _: docs, mapInArrow=lambda scored, _: scored,
    )
    texts = pa.array(["some words " * 50_000] * 20)
    found = list(score_toxicity(docs, model)(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
    assert sum(b.num_rows for b in found) == 20
    assert max(b.column("text").nbytes for b in found) <= 4 << 20
