"""Directed reachability over a table of links ``(a, b)``: what nodes lead to, and groups that reach each other.

Every step sends news only from nodes that changed in the step before, so work follows the change.  Steps are
written to the shared work folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ranking import saved
from linkrank.session import work_dir

LABELS = "node bigint, label bigint"


def turned(links: DataFrame) -> DataFrame:
    """All links the other way round."""
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def spread(links: DataFrame, start: DataFrame) -> DataFrame:
    """For each node that ``start`` ``(node, label)`` leads to, start nodes included, the smallest label that gets there."""
    spark = links.sparkSession
    path = work_dir(spark, "spread")
    steps: list[str] = []
    news = start.select("node", "label")
    while True:
        steps.append(f"{path}/{len(steps)}")
        news.write.parquet(steps[-1])
        news = spark.read.schema(LABELS).parquet(steps[-1])
        known = spark.read.schema(LABELS).parquet(*steps).groupBy("node").agg(F.min("label").alias("label"))
        if news.isEmpty():
            return known
        offers = news.join(links, F.col("node") == F.col("a")).groupBy(F.col("b").alias("node")).agg(F.min("label").alias("offer"))
        better = F.col("label").isNull() | (F.col("offer") < F.col("label"))
        news = offers.join(known, "node", "left").where(better).select("node", F.col("offer").alias("label"))


def _trimmed(links: DataFrame) -> DataFrame:
    """Leave out links of nodes that nothing leads to or that lead nowhere: no cycle passes them."""
    before, links = -1, saved(links)
    left = links.count()
    while left not in (0, before):
        entered, left_again = links.select(F.col("b").alias("a")).distinct(), links.select(F.col("a").alias("b")).distinct()
        links = saved(links.join(entered, "a", "left_semi").join(left_again, "b", "left_semi").select("a", "b"))
        before, left = left, links.count()
    return links


def _without(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return links.join(nodes.select(F.col("node").alias("a")), "a", "left_anti").join(nodes.select(F.col("node").alias("b")), "b", "left_anti").select("a", "b")


def _busiest(links: DataFrame) -> int:
    """The node with the highest product of links in and out, the smallest on a tie."""
    out, into = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("o")), links.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("i"))
    return out.join(into, "node").orderBy(F.desc(F.col("o") * F.col("i")), "node").first()["node"]


def strong_groups(links: DataFrame) -> DataFrame:
    """Groups of nodes that reach each other: ``(node, group)``, named by their smallest node.

    Nodes that no cycle passes are left out, as each is alone.  The busiest node's group, most likely the largest,
    is what it both reaches and is reached by.  Then each remaining node takes the smallest node that reaches it as
    its colour; the nodes of a colour that lead back to that node are its group.  Repeated links and self-links
    don't matter, and links with a null end are ignored.
    """
    spark = links.sparkSession
    links = _trimmed(links.select("a", "b").where("a <> b").distinct())
    groups = spark.createDataFrame([], LABELS)
    if not links.isEmpty():
        pivot = _busiest(links)
        seed = spark.createDataFrame([(pivot, pivot)], LABELS)
        groups = saved(spread(links, seed).join(spread(turned(links), seed).select("node"), "node", "left_semi"))
        links = _trimmed(_without(links, groups))
    while not links.isEmpty():
        nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        colours = saved(spread(links, nodes.withColumn("label", F.col("node"))))
        of_a, of_b = colours.toDF("a", "colour"), colours.toDF("b", "colour")
        same = saved(links.join(of_a, "a").join(of_b, ["b", "colour"]).select("a", "b"))
        found = saved(spread(turned(same), colours.where("node = label")))
        groups = groups.union(found)
        links = _trimmed(_without(same, found))
    names = groups.groupBy("label").agg(F.min("node").alias("group"))
    return groups.join(names, "label").select("node", "group")
