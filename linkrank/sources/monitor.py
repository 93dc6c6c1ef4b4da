"""Process-monitor logs: raw aligned text and converted CSV, into typed 1 Hz samples.

A log is one file per monitored process and run, held as line rows
``(file_name, line_no, line)``.  Line 1 is the header; each later non-empty
line that does not start with ``#`` is a candidate sample.  Fields are placed
by header name, so the 19-column layout and the 15-column layout (without the
four disk-rate columns) both land in the same typed columns, with nulls where
a layout lacks a column.  Candidate lines that cannot be read are kept aside
with a reason instead of being dropped.

File labels come from the file name ``<run>[_master]_<node>_log[-<k>].<ext>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordinals import line_block, ordinal_within
from linkrank.session import work_dir

# Monitor header names and the typed sample columns they fill, in layout order.
FIELDS = [
    ("Time", "second_of_day", "time"),
    ("UID", "uid", "bigint"),
    ("PID", "pid", "bigint"),
    ("%usr", "usr_pct", "double"),
    ("%system", "system_pct", "double"),
    ("%guest", "guest_pct", "double"),
    ("%wait", "wait_pct", "double"),
    ("%CPU", "cpu_pct", "double"),
    ("CPU", "cpu_id", "int"),
    ("minflt/s", "minflt_s", "double"),
    ("majflt/s", "majflt_s", "double"),
    ("VSZ", "vsz", "bigint"),
    ("RSS", "rss", "bigint"),
    ("%MEM", "mem_pct", "double"),
    ("kB_rd/s", "kb_rd_s", "double"),
    ("kB_wr/s", "kb_wr_s", "double"),
    ("kB_ccwr/s", "kb_ccwr_s", "double"),
    ("iodelay", "iodelay", "bigint"),
    ("Command", "command", "string"),
]
SAMPLE_COLUMNS = [c for _, c, _ in FIELDS]
LABEL_COLUMNS = ["file_name", "line_no", "run", "role", "node", "sample_idx"]
METRICS = ["cpu_pct", "mem_pct", "kb_rd_s", "kb_wr_s"]

LOG_NAME = r"^(.+?)(_master)?_(\d+)_log(-\d+)?\.(txt|csv)$"
TIME_OF_DAY = r"^(\d{2})时(\d{2})分(\d{2})秒\z"
INTEGER = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


@dataclass
class MonitorParse:
    samples: DataFrame  # LABEL_COLUMNS + SAMPLE_COLUMNS
    quarantine: DataFrame  # file_name, line_no, line, reason
    files: DataFrame  # file_name, run, role, node, header_fields, lines, samples, quarantined


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def log_labels(file_name: Column) -> list[Column]:
    """``run``, ``role`` and ``node`` from a log file name; nulls when the name does not fit."""
    name = base_name(file_name)
    ok = name.rlike(LOG_NAME)
    run = F.concat(F.regexp_extract(name, LOG_NAME, 1), F.regexp_extract(name, LOG_NAME, 4))
    role = F.when(F.regexp_extract(name, LOG_NAME, 2) != "", "master").otherwise("worker")
    node = F.regexp_extract(name, LOG_NAME, 3).try_cast("int")
    return [
        F.when(ok, run).alias("run"),
        F.when(ok, role).alias("role"),
        F.when(ok, node).alias("node"),
    ]


def strip_text(line: Column) -> Column:
    """Remove surrounding white space, carriage returns and tabs included."""
    return F.trim(line, F.lit(" \t\n\x0b\f\r"))


def seconds_of_day(token: Column) -> Column:
    """``HH时mm分ss秒`` as seconds since midnight; null when malformed or out of range."""
    h = F.regexp_extract(token, TIME_OF_DAY, 1).try_cast("int")
    m = F.regexp_extract(token, TIME_OF_DAY, 2).try_cast("int")
    s = F.regexp_extract(token, TIME_OF_DAY, 3).try_cast("int")
    ok = token.rlike(TIME_OF_DAY) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def _typed(token: Column, kind: str) -> Column:
    """The value of one field token; null when it is unreadable."""
    if kind == "time":
        return seconds_of_day(token)
    if kind == "string":
        return token
    if kind == "double":
        return F.when(token.rlike(DECIMAL), token.try_cast("double"))
    return F.when(token.rlike(INTEGER), token.try_cast(kind))


def stripped_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", "line", strip_text(F.col("line")).alias("text"))


def header_rows(stripped: DataFrame, separator: str) -> DataFrame:
    """``(file_name, header)``: line 1 of each file split into field names."""
    return stripped.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("text"), separator, -1).alias("header")
    )


def placed_headers(headers: DataFrame) -> DataFrame:
    """Add what all lines of a file share: its labels, and ``places``, where each of ``FIELDS`` stands (0: nowhere)."""
    places = F.array(*[F.coalesce(F.array_position("header", F.lit(name)), F.lit(0)).cast("int") for name, _, _ in FIELDS])
    labels = F.struct(*log_labels(F.col("file_name")))
    return headers.select("file_name", "header", places.alias("places"), labels.alias("labels"))


def candidate_rows(stripped: DataFrame) -> DataFrame:
    """Later lines that are neither empty nor ``#`` comments: the candidate samples."""
    return stripped.where(
        (F.col("line_no") > 1) & (F.col("text") != "") & ~F.col("text").startswith("#")
    )


def check_candidates(body: DataFrame, separator: str) -> DataFrame:
    """Typed values and the first rejection reason (null when kept) of candidate lines.

    ``body`` holds ``file_name, line_no, line, text`` and the columns of ``placed_headers``, which
    are null for a file without a header; that rejects the line for its width.
    """
    # The name is only taken apart for lines whose file has no header row.
    labels = F.when(F.col("labels").isNotNull(), F.col("labels")).otherwise(F.struct(*log_labels(F.col("file_name"))))
    joined = body.withColumn("labels", labels).select(
        *[c for c in body.columns if c != "labels"],
        "labels.*",
        F.transform(F.split(F.col("text"), separator, -1), lambda t: F.trim(t)).alias("fields"),
    )
    tokens = [F.when(F.get("places", F.lit(i)) > 0, F.get("fields", F.get("places", F.lit(i)) - 1)) for i in range(len(FIELDS))]
    values = F.struct(*[_typed(token, kind).alias(column) for token, (_, column, kind) in zip(tokens, FIELDS)])

    def with_reason(line: Column) -> Column:
        unread = F.lit(False)
        for token, column in zip(tokens, SAMPLE_COLUMNS):
            unread = unread | (token.isNotNull() & line[column].isNull())
        reason = (
            F.when(F.col("run").isNull(), F.lit("bad_name"))
            .when(F.col("header").isNull() | (F.size("fields") != F.size("header")), F.lit("width"))
            .when(unread, F.lit("bad_value"))
        )
        return F.struct("file_name", "line_no", "line", "run", "role", "node", reason.alias("reason"), *[line[c].alias(c) for c in SAMPLE_COLUMNS])

    # The function's argument holds a line's values, so each is read once and then used for the reason and the result.
    # Generated columns keep later filters on the reason above this step.
    return joined.select(F.inline(F.transform(F.array(values), with_reason)))


def number_samples(kept: DataFrame) -> DataFrame:
    """Add ``sample_idx``: the position of each kept sample in its file's line order, from 0."""
    numbered = ordinal_within(kept, ["file_name"], ["line_no"], name="sample_idx", block=line_block())
    return numbered.select(*LABEL_COLUMNS, *SAMPLE_COLUMNS)


def parse_monitor_lines(lines: DataFrame, separator: str, keep: bool = False) -> MonitorParse:
    """Parse monitor line rows whose fields are separated by ``separator`` (a regex).

    ``\\s+`` reads the raw aligned text, ``,`` the converted CSV.  With ``keep``, the checked lines
    are written to the shared work folder, and all results are taken from there: for callers that
    use more than one of them.
    """
    stripped = stripped_lines(lines)
    headers = header_rows(stripped, separator)
    # One header per file; Spark plans a broadcast when the header table is small
    # and a shuffled join otherwise, with adaptive skew splitting for huge files.
    body = candidate_rows(stripped).join(placed_headers(headers), "file_name", "left")
    checked = check_candidates(body, separator)
    if keep:
        path = work_dir(lines.sparkSession, "checked-lines")
        checked.write.parquet(path)
        checked = lines.sparkSession.read.schema(checked.schema).parquet(path)
    samples = number_samples(checked.where(F.col("reason").isNull()).drop("reason"))
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    files = _file_table(lines, headers, checked)
    return MonitorParse(samples, quarantine, files)


def _file_table(lines: DataFrame, headers: DataFrame, checked: DataFrame) -> DataFrame:
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    outcome = checked.groupBy("file_name").agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("samples"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("quarantined"),
    )
    return (
        counts.join(headers, "file_name", "left")
        .join(outcome, "file_name", "left")
        .select(
            "file_name",
            *log_labels(F.col("file_name")),
            F.size("header").cast("int").alias("header_fields"),
            F.col("lines").cast("bigint"),
            F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        )
    )


def parse_monitor_text(lines: DataFrame, keep: bool = False) -> MonitorParse:
    """Raw monitor output: fields separated by runs of white space."""
    return parse_monitor_lines(lines, r"\s+", keep)


def parse_monitor_csv(lines: DataFrame) -> MonitorParse:
    """Converted monitor logs: comma-separated, possibly with carriage returns."""
    return parse_monitor_lines(lines, ",")


def metric_series(samples: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """One row per sample and metric: ``file_name, run, role, node, sample_idx, metric, value``."""
    return samples.select(
        "file_name", "run", "role", "node", "sample_idx",
        *[F.col(m).cast("double").alias(m) for m in metrics],
    ).unpivot(["file_name", "run", "role", "node", "sample_idx"], metrics, "metric", "value")


def write_samples_csv(samples: DataFrame, path: str) -> None:
    """CSV with a header, one folder per run, role and node; sample_idx keeps the order."""
    samples.where(F.col("run").isNotNull()).write.mode("errorifexists").partitionBy(
        "run", "role", "node"
    ).csv(path, header=True, **EXACT_TEXT)


def read_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``write_samples_csv`` wrote, from its path alone.

    Columns are found by header name; run, role and node are the folder's labels,
    as the same text that was written.
    """
    kinds = {c: "int" if kind == "time" else kind for _, c, kind in FIELDS}
    kinds |= {"file_name": "string", "line_no": "bigint", "sample_idx": "bigint", "run": "string", "role": "string", "node": "int"}
    names = spark.read.csv(path, header=True).columns
    schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in names)
    return spark.read.schema(schema).csv(path, header=True, enforceSchema=False, **EXACT_TEXT).select(*LABEL_COLUMNS, *SAMPLE_COLUMNS)
