"""Telemetry jobs: monitor logs and round timings of ranking runs, compared across settings.

Samples are the union of the raw-text logs (``monitor_text``) and the
converted CSV logs (``monitor_csv``), each parsed by header name.  A run's
setting is the ``run_settings`` key that, followed by ``_``, starts the run
label.  Per-file steps that need the previous sample use an equi-join on
``(file_name, sample_idx - 1)`` rather than a window over the whole file, so
one very long log is spread over many tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordinals import lower_median_by
from linkrank.session import work_dir
from linkrank.sources import monitor as M
from linkrank.sources import timing as T
from linkrank.sources.tables import read_line_table, read_table

# Small lookup tables are broadcast only below this many rows.
BROADCAST_ROWS = 1_000_000
DAY = 86_400


def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is proven small."""
    if lookup.count() <= BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    return df.join(lookup, on, how)


# ---------------------------------------------------------------- parsing


def text_parse(spark: SparkSession, root: str) -> M.MonitorParse:
    return M.parse_monitor_text(read_line_table(spark, root, "monitor_text"))


def csv_parse(spark: SparkSession, root: str) -> M.MonitorParse:
    return M.parse_monitor_csv(read_line_table(spark, root, "monitor_csv"))


def all_samples(spark: SparkSession, root: str) -> DataFrame:
    return text_parse(spark, root).samples.unionByName(csv_parse(spark, root).samples)


def monitor_text_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw monitor text to typed samples, written as CSV per run, role and node, bad lines aside."""
    return convert_monitor_text(read_line_table(spark, root, "monitor_text"), work_dir(spark, "monitor-csv"))


def convert_monitor_text(lines: DataFrame, out: str) -> DataFrame:
    """Write monitor lines as CSV to ``<out>/samples`` and bad ones to ``<out>/quarantine``; returns the samples."""
    parsed = M.parse_monitor_text(lines, keep=True)
    samples = parsed.samples.persist(StorageLevel.MEMORY_AND_DISK)
    M.write_samples_csv(samples, f"{out}/samples")
    parsed.quarantine.write.parquet(f"{out}/quarantine")
    return samples


def converted_csv_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart series of the raw logs, read back from the CSV folders that the converter wrote."""
    out = work_dir(spark, "monitor-csv")
    convert_monitor_text(read_line_table(spark, root, "monitor_text"), out).unpersist()
    return M.metric_series(M.read_samples_csv(spark, f"{out}/samples"))


def monitor_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Converted CSV logs of both layouts as typed, labelled, indexed samples."""
    return csv_parse(spark, root).samples


def monitor_log_labels(spark: SparkSession, root: str) -> DataFrame:
    text = text_parse(spark, root).files.withColumn("source", F.lit("text"))
    csv = csv_parse(spark, root).files.withColumn("source", F.lit("csv"))
    cols = ["file_name", "source", "run", "role", "node", "header_fields", "lines", "samples", "quarantined"]
    return text.select(*cols).unionByName(csv.select(*cols))


def monitor_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return text_parse(spark, root).quarantine.unionByName(csv_parse(spark, root).quarantine)


def resource_chart_series(spark: SparkSession, root: str) -> DataFrame:
    return M.metric_series(all_samples(spark, root))


# ---------------------------------------------------------------- settings


def run_setting_table(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """``run -> setting, framework, executor_memory_mb, log_columns`` for distinct run labels.

    Candidate settings are the run label's prefixes that end before a ``_``;
    they are matched with an equi-join, and the longest match wins.
    """
    distinct = runs.select("run").where(F.col("run").isNotNull()).distinct()
    tokens = F.split(F.col("run"), "_", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(1))),
        lambda i: F.when(F.size(tokens) > i, F.array_join(F.slice(tokens, F.lit(1), i), "_")),
    )
    candidates = distinct.select("run", F.explode(prefixes).alias("setting")).where(
        F.col("setting").isNotNull()
    )
    matched = candidates.join(
        settings.select("setting", "framework", "executor_memory_mb", "log_columns"), "setting"
    )
    best = matched.groupBy("run").agg(
        F.max_by(
            F.struct("setting", "framework", "executor_memory_mb", "log_columns"),
            F.length("setting"),
        ).alias("s")
    )
    return distinct.join(best, "run", "left").select(
        "run",
        F.col("s.setting").alias("setting"),
        F.col("s.framework").alias("framework"),
        F.col("s.executor_memory_mb").alias("executor_memory_mb"),
        F.col("s.log_columns").alias("log_columns"),
    )


def monitored_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run labels of all monitor logs, from the file names alone."""
    names = [read_table(spark, root, t).select("file_name").distinct() for t in ("monitor_text", "monitor_csv")]
    return names[0].union(names[1]).select(*M.log_labels(F.col("file_name"))).select("run")


def with_setting(df: DataFrame, spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    """Add each run's setting.  ``runs`` names the run labels, where ``df`` is costly to read for them."""
    settings = read_table(spark, root, "run_settings")
    return join_lookup(df, run_setting_table(df if runs is None else runs, settings), ["run"])


# ---------------------------------------------------------------- per-log figures


def log_figures(samples: DataFrame) -> DataFrame:
    def mean_peak(col: str, name: str) -> list[Column]:
        return [F.avg(col).alias(f"mean_{name}"), F.max(col).alias(f"peak_{name}")]

    span = F.pmod(
        F.max_by("second_of_day", "sample_idx") - F.min_by("second_of_day", "sample_idx"), F.lit(DAY)
    )
    return samples.groupBy("file_name", "run", "role", "node").agg(
        F.count(F.lit(1)).alias("samples"),
        span.cast("int").alias("span_s"),
        *mean_peak("cpu_pct", "cpu"),
        *mean_peak("mem_pct", "mem"),
        *mean_peak("kb_rd_s", "rd"),
        *mean_peak("kb_wr_s", "wr"),
    )


def log_summary(spark: SparkSession, root: str) -> DataFrame:
    return log_figures(all_samples(spark, root))


def run_resource_comparison(spark: SparkSession, root: str) -> DataFrame:
    series = with_setting(M.metric_series(all_samples(spark, root)), spark, root, monitored_runs(spark, root))
    return series.groupBy("setting", "framework", "executor_memory_mb", "role", "node", "metric").agg(
        F.count_distinct("run").alias("runs"),
        F.count("value").alias("samples"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("peak_value"),
    ).select(
        "setting", "framework", F.col("executor_memory_mb").cast("int"), "role", "node", "metric",
        "runs", "samples", "mean_value", "peak_value",
    )


# ---------------------------------------------------------------- sample quality


def with_previous(samples: DataFrame, cols: list[str]) -> DataFrame:
    """Pair each sample with the previous one of its file (inner: the first sample has none)."""
    prev = samples.select(
        "file_name",
        (F.col("sample_idx") + 1).alias("sample_idx"),
        *[F.col(c).alias(f"prev_{c}") for c in cols],
    )
    return samples.join(prev, ["file_name", "sample_idx"])


def _step() -> Column:
    return F.pmod(F.col("second_of_day") - F.col("prev_second_of_day"), F.lit(DAY))


def sample_gaps(spark: SparkSession, root: str) -> DataFrame:
    paired = with_previous(all_samples(spark, root), ["second_of_day"]).withColumn("d", _step())
    return paired.where((F.col("d") >= 2) & (F.col("d") < DAY // 2)).select(
        "file_name", "sample_idx", "run", "role", "node", "second_of_day",
        (F.col("d") - 1).cast("int").alias("missing_s"),
    )


def out_of_order_samples(spark: SparkSession, root: str) -> DataFrame:
    paired = with_previous(all_samples(spark, root), ["second_of_day"]).withColumn("d", _step())
    return paired.where(F.col("d") >= DAY // 2).select(
        "file_name", "sample_idx", "second_of_day", (F.lit(DAY) - F.col("d")).cast("int").alias("back_s")
    )


def repeated_samples(spark: SparkSession, root: str) -> DataFrame:
    cols = M.SAMPLE_COLUMNS
    paired = with_previous(all_samples(spark, root), cols)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return paired.where(F.col("second_of_day") == F.col("prev_second_of_day")).select(
        "file_name", "sample_idx", "second_of_day", same.alias("identical")
    )


def cluster_load_per_second(spark: SparkSession, root: str) -> DataFrame:
    workers = all_samples(spark, root).where(F.col("role") == "worker")
    return workers.groupBy("run", "sample_idx").agg(
        F.count(F.lit(1)).alias("workers"),
        F.sum("cpu_pct").alias("cpu_sum"),
        F.sum("mem_pct").alias("mem_sum"),
        F.sum("kb_rd_s").alias("rd_sum"),
        F.sum("kb_wr_s").alias("wr_sum"),
    )


def master_worker_comparison(spark: SparkSession, root: str) -> DataFrame:
    s = all_samples(spark, root)
    master = F.col("role") == "master"
    worker = F.col("role") == "worker"
    per_run = s.groupBy("run").agg(
        F.sum(master.cast("int")).alias("_m"),
        F.sum(worker.cast("int")).alias("_w"),
        F.count_distinct(F.when(worker, F.col("node"))).alias("worker_nodes"),
        F.avg(F.when(master, F.col("cpu_pct"))).alias("master_mean_cpu"),
        F.avg(F.when(worker, F.col("cpu_pct"))).alias("worker_mean_cpu"),
        F.avg(F.when(master, F.col("mem_pct"))).alias("master_mean_mem"),
        F.avg(F.when(worker, F.col("mem_pct"))).alias("worker_mean_mem"),
    )
    return per_run.where((F.col("_m") > 0) & (F.col("_w") > 0)).drop("_m", "_w")


def metric_spikes(spark: SparkSession, root: str, sigmas: float = 3.0) -> DataFrame:
    series = M.metric_series(all_samples(spark, root))
    stats = series.groupBy("file_name", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    joined = join_lookup(series, stats, ["file_name", "metric"], "inner")
    return joined.where(
        (F.col("value") > F.col("mean") + F.lit(sigmas) * F.col("sd")) & F.col("varies")
        & (F.col("value") > 0)
    ).select("file_name", "metric", "sample_idx", "value", "mean", "sd")


def run_span_by_setting(spark: SparkSession, root: str) -> DataFrame:
    logs = with_setting(log_figures(all_samples(spark, root)), spark, root, monitored_runs(spark, root))
    return logs.groupBy("setting", "role").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_distinct("run").alias("runs"),
        F.avg("span_s").alias("mean_span_s"),
        F.min("span_s").alias("min_span_s"),
        F.max("span_s").alias("max_span_s"),
        F.avg("samples").alias("mean_samples"),
    )


def rss_growth_trend(spark: SparkSession, root: str) -> DataFrame:
    s = all_samples(spark, root).where(F.col("rss").isNotNull())
    return s.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min_by("rss", "sample_idx").alias("rss_first"),
        F.max_by("rss", "sample_idx").alias("rss_last"),
        F.regr_slope(F.col("rss").cast("double"), F.col("sample_idx").cast("double")).alias("slope_kb"),
    )


def approx_metric_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per setting and metric: exact count and sketched quantiles (rank error at most n / accuracy)."""
    series = with_setting(M.metric_series(all_samples(spark, root)), spark, root, monitored_runs(spark, root))
    got = series.where(F.col("value").isNotNull()).groupBy("setting", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return got.select(
        "setting", "metric", "n",
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"),
    )


def monitor_layout_mix(spark: SparkSession, root: str) -> DataFrame:
    files = with_setting(monitor_log_labels(spark, root), spark, root, monitored_runs(spark, root))
    return files.groupBy("setting", "source", "header_fields").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("samples").alias("samples"),
        F.first("log_columns", ignorenulls=True).cast("int").alias("expected_columns"),
        F.sum(
            F.when(F.col("header_fields") != F.col("log_columns"), 1).otherwise(0)
        ).cast("bigint").alias("mismatched"),
    )


# ---------------------------------------------------------------- round timings


def timing_parse(spark: SparkSession, root: str) -> T.TimingParse:
    return T.parse_timing_lines(read_line_table(spark, root, "timing_lines"))


def timing_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Typed rounds per run; lines that are not rounds are written to a quarantine folder."""
    parsed = timing_parse(spark, root)
    parsed.quarantine.write.parquet(work_dir(spark, "timing-quarantine"))
    return parsed.rounds


def run_timings(rounds: DataFrame) -> DataFrame:
    return rounds.groupBy("run").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("elapsed_ms").alias("total_ms"),
    ).withColumn("mean_ms", F.col("total_ms") / F.col("rounds"))


def _scalar(df: DataFrame, col: str):
    row = df.select(col).first()
    return None if row is None else row[0]


def run_timing_comparison(spark: SparkSession, root: str, baseline: str | None = None) -> DataFrame:
    """Rounds, total and mean round time per run, with speed-up over ``baseline``.

    Without a baseline, the first run label of the MapReduce 512 MB setting is used.
    """
    per_run = with_setting(run_timings(timing_parse(spark, root).rounds), spark, root)
    per_run = per_run.persist()
    if baseline is None:
        baseline = _scalar(
            per_run.where(F.col("setting") == "hadoop_512M").agg(F.min("run").alias("run")), "run"
        )
    base_mean = _scalar(per_run.where(F.col("run") == F.lit(baseline)), "mean_ms")
    return per_run.select(
        "run", "setting", "rounds", "total_ms", "mean_ms",
        F.try_divide(F.lit(base_mean).cast("double"), "mean_ms").alias("speedup"),
    )


def timing_by_setting(spark: SparkSession, root: str, reference: str = "hadoop_512M") -> DataFrame:
    rounds = with_setting(timing_parse(spark, root).rounds, spark, root)
    per_setting = rounds.groupBy("setting").agg(
        F.count_distinct("run").alias("runs"),
        F.count(F.lit(1)).alias("rounds"),
        F.avg("elapsed_ms").alias("mean_ms"),
        F.max("elapsed_ms").alias("p_max_ms"),
    ).persist()
    ref_mean = _scalar(per_setting.where(F.col("setting") == F.lit(reference)), "mean_ms")
    return per_setting.withColumn("speedup", F.try_divide(F.lit(ref_mean).cast("double"), "mean_ms"))


def straggler_rounds(spark: SparkSession, root: str, factor: float = 2.0) -> DataFrame:
    rounds = timing_parse(spark, root).rounds
    medians = lower_median_by(rounds, ["file_name"], "elapsed_ms", "median_ms")
    joined = join_lookup(rounds, medians, ["file_name"], "inner")
    return joined.where(F.col("elapsed_ms") > F.lit(factor) * F.col("median_ms")).select(
        "file_name", "round_no", "run", "elapsed_ms", "median_ms",
        F.try_divide("elapsed_ms", "median_ms").alias("ratio"),
    )


def timing_clock_mismatch(spark: SparkSession, root: str, slack_ms: int = 1000) -> DataFrame:
    rounds = timing_parse(spark, root).rounds
    clock = F.timestamp_diff("MILLISECOND", F.col("started_at"), F.col("ended_at"))
    out = rounds.select("file_name", "round_no", "elapsed_ms", clock.alias("clock_ms"), "started_at", "ended_at")
    out = out.withColumn("diff_ms", F.col("elapsed_ms") - F.col("clock_ms"))
    return out.where(
        (F.abs(F.col("diff_ms")) > slack_ms) | (F.col("ended_at") < F.col("started_at"))
    ).select("file_name", "round_no", "elapsed_ms", F.col("clock_ms").cast("bigint"), "diff_ms")


def run_cost_overview(spark: SparkSession, root: str) -> DataFrame:
    timings = run_timings(timing_parse(spark, root).rounds)
    workers = all_samples(spark, root).where(F.col("role") == "worker")
    logs = log_figures(workers).groupBy("run").agg(
        F.count(F.lit(1)).alias("worker_logs"), F.max("span_s").alias("max_span_s")
    )
    usage = workers.groupBy("run").agg(
        F.avg("cpu_pct").alias("worker_mean_cpu"), F.max("mem_pct").alias("worker_peak_mem")
    )
    joined = timings.join(logs, "run").join(usage, "run")
    return with_setting(joined, spark, root, monitored_runs(spark, root)).select(
        "run", "setting", "rounds", "mean_ms", "worker_logs", "max_span_s",
        "worker_mean_cpu", "worker_peak_mem",
    )
