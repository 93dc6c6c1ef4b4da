"""Link-table building blocks: delivery cleanup, degrees and graph diagnostics.

Every function takes and returns DataFrames.  Counting is done with grouped
aggregates, which Spark pre-aggregates on the map side, so hub pages that
receive a large share of all links cost one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ["src_page", "dst_page", "attr", "found_at", "ingested_at"]


def distinct_link_rows(site_links: DataFrame) -> DataFrame:
    """Drop redelivered rows: rows equal in all columns count once (nulls equal nulls)."""
    return site_links.select(*LINK_COLUMNS).dropDuplicates()


def resolved_links(site_links: DataFrame) -> DataFrame:
    """Links: distinct link rows whose target was resolved."""
    return distinct_link_rows(site_links).where(F.col("dst_page").isNotNull())


def link_edges(links: DataFrame) -> DataFrame:
    """``(src, dst)`` rows, one per link occurrence, as the ranking rounds consume them."""
    return links.select(F.col("src_page").alias("src"), F.col("dst_page").alias("dst"))


def out_degree_table(links: DataFrame) -> DataFrame:
    """Per source: link count, distinct targets and self-links."""
    return links.groupBy(F.col("src_page").alias("page_id")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.count_distinct("dst_page").alias("distinct_targets"),
        F.sum(F.when(F.col("dst_page") == F.col("src_page"), 1).otherwise(0)).alias(
            "self_links"
        ),
    )


def in_degree_table(links: DataFrame) -> DataFrame:
    """Per target: link count and distinct sources."""
    return links.groupBy(F.col("dst_page").alias("page_id")).agg(
        F.count(F.lit(1)).alias("in_degree"),
        F.count_distinct("src_page").alias("distinct_sources"),
    )


def page_out_degrees(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Out-degree figures for every declared page, zeros for pages without links."""
    deg = out_degree_table(links)
    return pages.select("page_id").join(deg, "page_id", "left").select(
        "page_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("out_degree", "distinct_targets", "self_links")],
    )


def page_in_degrees(pages: DataFrame, links: DataFrame) -> DataFrame:
    """In-degree figures for every declared page, zeros for pages nobody links to."""
    deg = in_degree_table(links)
    return pages.select("page_id").join(deg, "page_id", "left").select(
        "page_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("in_degree", "distinct_sources")],
    )


def degree_bucket(col: F.Column) -> F.Column:
    """0 for degree 0, else floor(log2(degree)) + 1, computed exactly on integers."""
    # The bit length of a positive integer is floor(log2(x)) + 1.
    return F.when(col <= 0, F.lit(0)).otherwise(F.length(F.bin(col))).cast("int")
