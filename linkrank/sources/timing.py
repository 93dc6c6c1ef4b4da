"""Per-round timing logs of ranking runs: ``start<TAB>end<TAB>elapsed_ms`` per line.

One file per run (``timings/<run>.tsv``).  Times are local wall-clock times
with whole seconds and no zone.  A line logged twice with the same text is
one round; lines that are not rounds are kept aside with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordinals import line_block, ordinal_within
from linkrank.sources.monitor import base_name, strip_text

CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


@dataclass
class TimingParse:
    rounds: DataFrame  # file_name, round_no, run, line_no, started_at, ended_at, elapsed_ms
    quarantine: DataFrame  # file_name, line_no, line, reason


def _clock(token: F.Column) -> F.Column:
    return F.when(token.rlike(CLOCK_TEXT), token.try_cast("timestamp_ntz"))


def parse_timing_lines(lines: DataFrame) -> TimingParse:
    text = strip_text(F.col("line"))
    fields = F.split(F.col("text"), "\t", -1)
    rows = lines.select("file_name", "line_no", "line", text.alias("text")).where(F.col("text") != "")
    typed = rows.select(
        "*",
        F.size(fields).alias("n_fields"),
        _clock(F.get(fields, 0)).alias("started_at"),
        _clock(F.get(fields, 1)).alias("ended_at"),
        F.when(F.get(fields, 2).rlike(r"^\d+$"), F.get(fields, 2).try_cast("bigint")).alias("elapsed_ms"),
    )
    reason = (
        F.when(F.col("n_fields") != 3, F.lit("width"))
        .when(F.col("started_at").isNull() | F.col("ended_at").isNull(), F.lit("bad_time"))
        .when(F.col("elapsed_ms").isNull(), F.lit("bad_elapsed"))
    )
    checked = typed.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull())
    first = valid.groupBy("file_name", "text").agg(F.min("line_no").alias("line_no"))
    kept = valid.join(first, ["file_name", "text", "line_no"], "left_semi")
    numbered = ordinal_within(kept, ["file_name"], ["line_no"], name="round_no", start=1, block=line_block())
    rounds = numbered.select(
        "file_name",
        F.col("round_no").cast("int"),
        F.regexp_replace(base_name(F.col("file_name")), r"\.tsv$", "").alias("run"),
        "line_no",
        "started_at",
        "ended_at",
        "elapsed_ms",
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return TimingParse(rounds, quarantine)
