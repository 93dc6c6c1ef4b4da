"""Bootstrap redraws of groups of any size: how far an average could be off by chance.

A redraw takes as many rows as a group has from that group, with replacement.  Rows are numbered and cut into blocks.
How many of a redraw's rows fall into a block is settled by halving: at each step a seeded binomial number goes to the
left half.  Every block can walk down to its own number alone, so a group is redrawn exactly, however many tasks hold it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordinals import ordinal_within

BLOCK_ROWS = 4096
SLICE = 200  # redraws that a task works on at a time, to bound its memory


def rows_drawn(seed: int, rows: int, block: int, redraws: int, size: int = BLOCK_ROWS) -> np.ndarray:
    """How many of the ``rows`` draws of each redraw fall into ``block``."""
    low, high = 0, -(-rows // size)
    drawn = np.full(redraws, rows)
    while high - low > 1:
        middle = (low + high) // 2
        left = (middle - low) * size / (min(high * size, rows) - low * size)
        in_left = np.random.default_rng([seed, low, high]).binomial(drawn, left)
        if block < middle:
            drawn, high = in_left, middle
        else:
            drawn, low = drawn - in_left, middle
    return drawn


def _redraw_block(redraws: int, size: int):
    def redraw(rows: pd.DataFrame) -> pd.DataFrame:
        group, block, total = rows["group"].iloc[0], int(rows["block"].iloc[0]), int(rows["rows"].iloc[0])
        seed = zlib.crc32(str(group).encode())
        drawn = rows_drawn(seed, total, block, redraws, size)
        values = np.sort(rows["value"].to_numpy(dtype=float))
        chances = np.full(len(values), 1 / len(values))
        rng = np.random.default_rng([seed, block, block])
        sums = [rng.multinomial(drawn[i : i + SLICE], chances) @ values for i in range(0, redraws, SLICE)]
        return pd.DataFrame({"group": group, "redraw": np.arange(redraws), "total": np.concatenate(sums)})

    return redraw


def redrawn_means(rows: DataFrame, order: list[str], redraws: int = 4000, size: int = BLOCK_ROWS) -> DataFrame:
    """``(group, redraw, mean)``: the average ``value`` of each redraw of each ``group``.

    ``order`` names columns that tell a group's rows apart.  Groups and values must not be null.  Equal input gives
    equal redraws.
    """
    numbered = ordinal_within(rows, ["group"], order, name="place")
    counts = rows.groupBy("group").agg(F.count("*").alias("rows"))
    blocks = numbered.join(counts, "group").select("group", "value", "rows", F.expr(f"place div {size}").alias("block"))
    kind = rows.schema["group"].dataType.simpleString()
    sums = blocks.groupBy("group", "block").applyInPandas(_redraw_block(redraws, size), f"group {kind}, redraw int, total double")
    return sums.groupBy("group", "redraw").agg(F.sum("total").alias("total")).join(counts, "group").select("group", "redraw", (F.col("total") / F.col("rows")).alias("mean"))
