"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import work_dir


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)``: each linked node with the smallest node it is connected to.

    Every pass lets each group of nodes join its smallest neighbour, follows those choices to their
    end, and redraws the remaining links between the merged groups.  Links shrink with each pass, and
    a node with very many neighbours costs one partly pre-aggregated minimum, never a gathered list.
    Links with a null end are ignored; a self-link makes its node a component of one.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = _kept(ends.distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        parents = _kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")).withColumnRenamed("a", "child"), "parents")
        while True:
            above = parents.select(F.col("child").alias("parent"), F.col("parent").alias("above"))
            jumped = parents.join(above, "parent", "left").select("child", F.coalesce("above", "parent").alias("parent"), (F.coalesce("above", "parent") != F.col("parent")).alias("moved"))
            jumped = _kept(jumped, "parents")
            parents = jumped.select("child", "parent")
            if jumped.where("moved").isEmpty():
                break
        labels = _kept(
            labels.join(parents.withColumnRenamed("child", "component"), "component", "left")
            .select("node", F.coalesce("parent", "component").alias("component")),
            "labels",
        )
        to_a = parents.select(F.col("child").alias("a"), F.col("parent").alias("new_a"))
        to_b = parents.select(F.col("child").alias("b"), F.col("parent").alias("new_b"))
        edges = _kept(
            edges.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .where("a <> b").distinct(),
            "links",
        )
    return labels
