"""Curves of monitored runs: thinned for charts, cut into phases, compared in shape, and used to compare clocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.curves import clock_offset, level_phases, stretched_distance
from linkrank.operators.ranking import saved
from linkrank.plans.telemetry import DAY, all_samples, resource_chart_series
from linkrank.sources.monitor import metric_series

PHASES = "file_name string, metric string, phase_no int, first_idx bigint, last_idx bigint, samples bigint, mean_value double"
DISTANCES = "file_name string, metric string, run string, node int, baseline_file string, distance double"
OFFSETS = "file_name string, run string, node int, reference_file string, offset_s int, correlation double"


def thinned_chart_series(spark: SparkSession, root: str, parts: int = 250) -> DataFrame:
    """Chart series of at most two points for each of ``parts`` stretches of a log: its lowest and its highest value."""
    series = saved(resource_chart_series(spark, root))
    labels = ["file_name", "run", "role", "node", "metric"]
    lengths = series.groupBy("file_name").agg((F.max("sample_idx") + 1).alias("n"))
    part = F.floor(F.col("sample_idx") * parts / F.col("n"))
    point = lambda order: F.struct(F.col("value").alias("value"), order.alias("order"), "sample_idx")
    ends = series.where("value IS NOT NULL").join(lengths, "file_name").groupBy(*labels, part.alias("part")).agg(
        F.min(point(F.col("sample_idx"))).alias("low"), F.max(point(-F.col("sample_idx"))).alias("high")
    )
    kept = F.array_distinct(F.array(*[F.struct(F.col(f"{end}.sample_idx"), F.col(f"{end}.value")) for end in ("low", "high")]))
    return ends.select(*labels, F.inline(kept)).select(*labels, "sample_idx", "value")


def run_phases(spark: SparkSession, root: str) -> DataFrame:
    """Where a process's CPU use or resident memory moves to a new level: start-up, loading, ranking, writing."""

    def phases(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("sample_idx", ignore_index=True)
        values, at = series["value"].to_numpy(), series["sample_idx"]
        rows = [(series["file_name"][0], series["metric"][0], i + 1, at[a], at[b - 1], b - a, values[a:b].mean()) for i, (a, b) in enumerate(level_phases(values))]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PHASES.split(", ")])

    series = metric_series(all_samples(spark, root), ["cpu_pct", "rss"]).where("value IS NOT NULL")
    return series.select("file_name", "metric", "sample_idx", "value").groupBy("file_name", "metric").applyInPandas(phases, PHASES)


def run_shape_distance(spark: SparkSession, root: str) -> DataFrame:
    """How far each worker's resource curves are from those of the first log of its node, when stretched to match."""

    def distance(pair: pd.DataFrame) -> pd.DataFrame:
        row = pair.iloc[0]
        found = stretched_distance(np.asarray(row["baseline"], float), np.asarray(row["curve"], float))
        return pair[["file_name", "metric", "run", "node", "baseline_file"]].assign(distance=found)

    series = resource_chart_series(spark, root).where("role = 'worker' AND value IS NOT NULL")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("sample_idx", "value"))), lambda s: s["value"])
    curves = saved(series.groupBy("file_name", "run", "node", "metric").agg(ordered.alias("curve")))
    first = curves.groupBy("node", "metric").agg(F.min("file_name").alias("baseline_file"))
    baselines = first.join(curves.select(F.col("file_name").alias("baseline_file"), "metric", F.col("curve").alias("baseline")), ["baseline_file", "metric"])
    pairs = curves.join(baselines, ["node", "metric"]).where("file_name <> baseline_file")
    return pairs.groupBy("file_name", "metric").applyInPandas(distance, DISTANCES)  # each group is one row


def node_clock_offsets(spark: SparkSession, root: str, farthest: int = 60) -> DataFrame:
    """How many seconds each worker's clock is ahead of the run's first node, judged by their CPU curves.

    All whole offsets up to ``farthest`` are tried; without any that counts, the result is null.  A curve has at most
    one value for each second of a day, so two of them are compared at once, however many samples a log has.
    """

    def offset(pair: pd.DataFrame) -> pd.DataFrame:
        row = pair.iloc[0]
        found = clock_offset(*[np.asarray(row[c]) for c in ("seconds", "cpu", "reference_seconds", "reference_cpu")], farthest, DAY)
        return pair[["file_name", "run", "node", "reference_file"]].assign(offset_s=pd.array([found and found[0]], "Int32"), correlation=found and found[1])

    samples = all_samples(spark, root).where("role = 'worker' AND cpu_pct IS NOT NULL")
    values = samples.groupBy("run", "node", "file_name", F.col("second_of_day").alias("second")).agg(F.avg("cpu_pct").alias("cpu"))
    timed = F.when(F.col("second").isNotNull(), F.col("cpu"))
    curves = saved(values.groupBy("run", "node", "file_name").agg(F.collect_list("second").alias("seconds"), F.collect_list(timed).alias("cpu")))
    first = curves.groupBy("run").agg(F.min(F.struct("node", "file_name")).alias("r")).select("run", F.col("r.file_name").alias("reference_file"))
    references = curves.select(F.col("file_name").alias("reference_file"), F.col("seconds").alias("reference_seconds"), F.col("cpu").alias("reference_cpu"))
    # Stored curves look small but aren't, so they are shuffled and never sent to every task.
    pairs = curves.join(first, "run").where("file_name <> reference_file").join(references.hint("merge"), "reference_file")
    return pairs.groupBy("file_name").applyInPandas(offset, OFFSETS)  # each group is one row
