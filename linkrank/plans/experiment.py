"""The ranking experiment as a whole: what rounds cost in time, CPU, memory and disk volume.

Monitor samples cover one second each.  A clock second belongs to a round if
the round had started and not yet ended then; clocks of monitor logs carry no
date, so they are compared within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans import telemetry as tel
from linkrank.sources import monitor as M
from linkrank.sources.adjacency import read_text_lines
from linkrank.sources.timing import parse_timing_lines

USE = ["cpu_pct", "mem_pct", "kb_rd_s", "kb_wr_s"]


def setting_report(rounds: DataFrame, samples: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per setting: time per round and run, and the workers' mean use and volume per run.

    Runs without a setting share the row with a null ``setting``.  Means without
    values are null.
    """
    workers = samples.where(F.col("role") == "worker").select("run", *USE, F.lit(True).alias("monitored"))
    both = rounds.select("run", "elapsed_ms").unionByName(workers, allowMissingColumns=True)
    # Per run first: the setting is then looked up once for each run.
    per_run = both.groupBy("run").agg(
        F.count("elapsed_ms").alias("rounds"), F.sum("elapsed_ms").alias("ms"), F.count("monitored").alias("monitored"),
        *[f(c).alias(f"{name}_{c}") for c in USE for name, f in (("n", F.count), ("sum", F.sum))],
    )
    labelled = per_run.join(tel.run_setting_table(per_run, settings), "run", "left")
    runs_with = lambda c: F.count(F.when(F.col(c) > 0, 1))
    mean = lambda c: F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}"))
    volume = lambda c: F.try_divide(F.sum(f"sum_{c}"), runs_with(f"n_{c}"))
    return labelled.groupBy("setting", "framework", F.col("executor_memory_mb").cast("int").alias("executor_memory_mb")).agg(
        runs_with("rounds").alias("timed_runs"),
        F.try_divide(F.sum("ms"), F.sum("rounds")).alias("mean_round_ms"),
        F.try_divide(F.sum("ms"), runs_with("rounds")).alias("mean_run_ms"),
        runs_with("monitored").alias("monitored_runs"),
        mean("cpu_pct").alias("mean_cpu"),
        mean("mem_pct").alias("mean_mem"),
        volume("kb_rd_s").alias("kb_read_per_run"),
        volume("kb_wr_s").alias("kb_written_per_run"),
    )


def report_from_folders(spark: SparkSession, text_logs: str, csv_logs: str, timings: str, settings: DataFrame, out_dir: str) -> DataFrame:
    """``setting_report`` over folders of log files; unreadable lines go to ``<out_dir>/quarantine``."""
    text = M.parse_monitor_text(read_text_lines(spark, text_logs))
    csv = M.parse_monitor_csv(read_text_lines(spark, csv_logs))
    timed = parse_timing_lines(read_text_lines(spark, timings))
    text.quarantine.union(csv.quarantine).union(timed.quarantine).write.parquet(f"{out_dir}/quarantine")
    return setting_report(timed.rounds, text.samples.unionByName(csv.samples), settings)


def resource_use_per_round(spark: SparkSession, root: str) -> DataFrame:
    """What the workers used during each round, to see what a slow round spends its time on."""
    rounds = tel.timing_rounds(spark, root).select("file_name", "round_no", "run", "elapsed_ms", "started_at", "ended_at")
    workers = tel.all_samples(spark, root).where(F.col("role") == "worker")
    per_second = workers.groupBy("run", "node", "second_of_day").agg(
        F.count(F.lit(1)).alias("samples"), *[f(c).alias(f"{name}_{c}") for c in USE for name, f in (("n", F.count), ("sum", F.sum))]
    )
    # Every round lists its clock seconds, at most a day of them, so matching samples is a plain equi-join.
    first = F.hour("started_at") * 3600 + F.minute("started_at") * 60 + F.second("started_at")
    length = F.least(F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")), F.lit(tel.DAY)).cast("int")
    seconds = rounds.where(length > 0).select("file_name", "round_no", "run", F.explode(F.sequence(first, first + length - 1)).alias("second"))
    seconds = seconds.withColumn("second_of_day", F.pmod("second", F.lit(tel.DAY))).drop("second")
    total = lambda c: F.sum(f"sum_{c}")
    use = seconds.join(per_second, ["run", "second_of_day"]).groupBy("file_name", "round_no").agg(
        F.sum("samples").alias("samples"),
        F.count_distinct("node").alias("nodes"),
        F.try_divide(total("cpu_pct"), F.sum("n_cpu_pct")).alias("mean_cpu"),
        F.try_divide(total("mem_pct"), F.sum("n_mem_pct")).alias("mean_mem"),
        total("kb_rd_s").alias("kb_read"),
        total("kb_wr_s").alias("kb_written"),
    )
    return rounds.join(use, ["file_name", "round_no"], "left").select(
        "file_name", "round_no", "run", "elapsed_ms", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("samples", "nodes")],
        "mean_cpu", "mean_mem", "kb_read", "kb_written",
    )
