"""How sure the speed-up between two settings of the ranking runs is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import ranking as R
from linkrank.operators.redraws import redrawn_means
from linkrank.plans.telemetry import timing_parse, with_setting


def speedup_certainty(spark: SparkSession, root: str) -> DataFrame:
    """Speed-up of every setting over every later one, with the range that holds it in 95% of redraws of the rounds.

    Tells differences between settings from chance: a range that includes 1 proves neither setting faster.
    ``low`` and ``high`` are null if a setting has a single round.  Runs without a setting are left out.
    """
    rounds = with_setting(timing_parse(spark, root).rounds, spark, root).where("setting IS NOT NULL")
    rounds = R.saved(rounds.select(F.col("setting").alias("group"), "file_name", "round_no", F.col("elapsed_ms").alias("value")))
    return speedup_ranges(rounds, ["file_name", "round_no"])


def speedup_ranges(rounds: DataFrame, order: list[str]) -> DataFrame:
    """The same for rows ``(group, value)``, told apart by the columns in ``order``."""
    means = rounds.groupBy("group").agg(F.count("*").alias("rounds"), F.avg("value").alias("mean"))
    redrawn = R.saved(redrawn_means(rounds, order))
    speedup = F.try_divide("b.mean", "a.mean")
    ranges = redrawn.alias("a").join(redrawn.alias("b"), F.expr("a.redraw = b.redraw AND a.group < b.group"))
    ranges = ranges.select(F.col("a.group").alias("setting"), F.col("b.group").alias("other_setting"), speedup.alias("ratio"))
    ranges = ranges.groupBy("setting", "other_setting").agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY ratio)").alias("low"), F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY ratio)").alias("high")
    )
    one = means.select(F.col("group").alias("setting"), "rounds", "mean").alias("a")
    other = means.select(F.col("group").alias("other_setting"), F.col("rounds").alias("other_rounds"), "mean").alias("b")
    sure = lambda name: F.when((F.col("rounds") > 1) & (F.col("other_rounds") > 1), F.col(name)).alias(name)
    return ranges.join(one, "setting").join(other, "other_setting").select("setting", "other_setting", "rounds", "other_rounds", speedup.alias("speedup"), sure("low"), sure("high"))
