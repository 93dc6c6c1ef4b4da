"""Mix sources to target weights by iterative proportional fitting (raking).

Each combination of source, language and topic is a cell with its number of tokens.  Cell weights are
scaled in turn so that the totals of each dimension meet its targets, until all do.  A document is
then kept with a probability in proportion to its cell's weight per token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import written


def tempered_cells(cells: DataFrame, power: float, given: dict[str, DataFrame]) -> DataFrame:
    """Each cell's tokens to a power below 1, which evens them out, as ``part``; scaled to the ``given`` targets, if any."""
    parts = cells.where("tokens > 0").withColumn("part", F.pow("tokens", F.lit(power)))
    return rake(parts.withColumn("tokens", F.col("part")), given).withColumn("part", F.col("weight")) if given else parts


def default_targets(parts: DataFrame, dimension: str) -> DataFrame:
    """Target shares of a dimension's values: totals of tempered cells.

    As the targets of all dimensions are totals of the same cells, they can always be met together.
    """
    totals = parts.groupBy(dimension).agg(F.sum("part").alias("part"))
    return totals.crossJoin(F.broadcast(totals.agg(F.sum("part").alias("whole")))).select(dimension, F.try_divide("part", "whole").alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, sweeps: int = 50) -> DataFrame:
    """Scale cell weights until each dimension's totals are within ``tolerance`` of their targets.

    ``cells`` has a column for each dimension and ``tokens``; ``targets`` maps a dimension to a table of
    its values and ``target`` shares.  Returns the cells with ``weight``, summing to 1.  A value without
    a target gets no weight.  Raises an error if targets contradict each other, as no weights meet them.
    """
    fitted = written(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    for _ in range(sweeps):
        worst = F.lit(0.0)
        for dimension, target in targets.items():
            totals = fitted.groupBy(dimension).agg(F.sum("weight").alias("total"))
            factor = totals.join(target, totals[dimension].eqNullSafe(target[dimension]), "left").select(
                totals[dimension].alias("value"), F.coalesce(F.try_divide("target", "total"), F.lit(0.0)).alias("factor")
            )
            fitted = fitted.join(factor, F.col(dimension).eqNullSafe(F.col("value")), "left").withColumn("weight", F.col("weight") * F.col("factor")).drop("value")
            off = F.when(F.col("factor") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0)
            fitted = fitted.withColumn("off", F.greatest(F.col("off"), off) if "off" in fitted.columns else off).drop("factor")
        fitted = written(fitted, "cells")
        worst = fitted.agg(F.max("off")).first()[0]
        fitted = fitted.drop("off")
        if worst is None or worst <= tolerance:
            return fitted
    raise ValueError(f"targets can't be met together: after {sweeps} sweeps a total is still off by a factor of {1 + worst:.3f}")


def mix_to_targets(
    docs: DataFrame, topic: Column, power: float = 0.9, targets: dict[str, DataFrame] | None = None, tokens: Column | None = None, keep: float | None = None, seed: int = 0
) -> DataFrame:
    """Sample documents so that the tokens kept meet target shares by ``source``, ``lang`` and topic.

    ``docs`` needs ``doc_id, text, source, lang``.  ``topic`` is an expression over its columns.
    ``targets`` maps ``source``, ``lang`` or ``topic`` to shares; a dimension without any is evened out
    by ``power`` (1 keeps its shares).  ``tokens`` is a text's size, by default its number of words.
    ``keep`` is the share of all tokens to keep, by default the most at which no document would be
    needed more than once.  Above that, the probabilities that would exceed 1 stay at 1.

    Returns the columns of ``docs`` and ``keep_probability`` for the chosen rows.  The choice follows
    from ``doc_id``, text and ``seed``, so a repeated run returns the same rows.  Null sources, languages and topics
    are values like others.  Null texts have no tokens and are kept at their cell's probability.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^ \\t-\\r]+")) if tokens is None else tokens
    keyed = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), F.col("lang").alias("lang"), topic.cast("string").alias("topic"), size.cast("long").alias("tokens"))
    cells = written(keyed.groupBy("source", "lang", "topic").agg(F.sum(F.coalesce("tokens", F.lit(0))).alias("tokens")), "mix_cells")
    dimensions = ["source", "lang", "topic"]
    given = targets or {}
    parts = tempered_cells(cells, power, given)
    wanted = {d: given[d] if d in given else written(default_targets(parts, d), "targets") for d in dimensions}
    fitted = rake(cells.where("tokens > 0"), wanted)
    rate = fitted.withColumn("rate", F.col("weight") / F.col("tokens"))
    top = rate.agg(F.max("rate"), F.sum("tokens")).first()
    scale = 0.0 if not top[0] else (1 / top[0] if keep is None else keep * top[1])
    rate = written(rate.select(*[F.col(d).alias(f"cell_{d}") for d in dimensions], F.least(F.lit(1.0), F.col("rate") * F.lit(scale)).alias("keep_probability")), "rates")
    same = [F.col(d).eqNullSafe(F.col(f"cell_{d}")) for d in dimensions]
    draw = F.pmod(F.xxhash64(F.col("row.doc_id"), F.col("row.text"), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    chosen = keyed.join(rate, same[0] & same[1] & same[2], "left").withColumn("keep_probability", F.coalesce("keep_probability", F.lit(1.0)))
    names = [c for c in docs.columns if c != "keep_probability"]
    return chosen.where(draw < F.col("keep_probability")).select(*[F.col("row")[c].alias(c) for c in names], "keep_probability")
