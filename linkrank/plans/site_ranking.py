"""Ranking jobs over the crawled site tables (``site_pages``, ``site_links``).

Links are the distinct ``site_links`` rows (redeliveries count once) whose
target was resolved; repeats of a source/target pair with different content
each count.  ``N`` is the number of ``site_pages`` rows and every page starts
at ``1 / N`` unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.operators.ordinals import ordinal_within
from linkrank.sources.tables import read_table

ROUNDS = 20
DAMPING = 0.85
AS_OF_CUTOFF = dt.datetime(2026, 10, 16, tzinfo=dt.timezone.utc)


def site_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "site_pages"), read_table(spark, root, "site_links")


def _page_ids(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("page_id").alias("id"))


def site_graph_ranks(
    pages: DataFrame,
    site_links: DataFrame,
    mode: str,
    iterations: int = ROUNDS,
    damping: float = DAMPING,
    start: DataFrame | None = None,
) -> DataFrame:
    """Ranks ``(page_id, rank)`` of the site graph after ``iterations`` rounds."""
    links = G.link_edges(G.resolved_links(site_links))
    out = R.rank_pages(links, _page_ids(pages), mode, iterations, damping, start=start)
    return out.select(F.col("id").alias("page_id"), "rank")


def rank_tables(
    page_rows: DataFrame,
    link_rows: DataFrame,
    mode: str,
    iterations: int = ROUNDS,
    damping: float = DAMPING,
) -> DataFrame:
    """Rank a page table ``(page_id, start_rank)`` and link rows ``(src_page, dst_page)``.

    Every link row counts (no redelivery cleanup); pages start at their
    ``start_rank``, or ``1 / N`` when it is null.
    """
    n = float(page_rows.count())
    links = link_rows.where(F.col("dst_page").isNotNull()).select(
        F.col("src_page").alias("src"), F.col("dst_page").alias("dst")
    )
    start = page_rows.select(
        F.col("page_id").alias("id"),
        F.coalesce(F.col("start_rank").cast("double"), F.lit(R.uniform_rank(n))).alias("rank"),
    )
    out = R.rank_pages(links, start.select("id"), mode, iterations, damping, n=n, start=start)
    return out.select(F.col("id").alias("page_id"), "rank")


def table_rank_prune(spark: SparkSession, root: str) -> DataFrame:
    """20 rounds where ids that receive nothing drop out and undeclared targets join in."""
    pages, links = site_tables(spark, root)
    return site_graph_ranks(pages, links, R.PRUNE)


def table_rank_retain(spark: SparkSession, root: str) -> DataFrame:
    """20 rounds keeping every declared page; shares sent outside the pages are lost."""
    pages, links = site_tables(spark, root)
    return site_graph_ranks(pages, links, R.RETAIN)


def table_rank_from_prior(spark: SparkSession, root: str) -> DataFrame:
    """Retaining rounds warm-started from the previous crawl's stored ranks (1 / N when missing)."""
    pages, links = site_tables(spark, root)
    n = pages.count()
    start = pages.select(
        F.col("page_id").alias("id"),
        F.coalesce(F.col("start_rank"), F.lit(R.uniform_rank(n))).alias("rank"),
    )
    return site_graph_ranks(pages, links, R.RETAIN, start=start)


def table_rank_as_of(spark: SparkSession, root: str, cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    """Retaining ranks over the links that had arrived before ``cutoff``."""
    pages, links = site_tables(spark, root)
    arrived = links.where(F.col("ingested_at") < F.lit(cutoff))
    return site_graph_ranks(pages, arrived, R.RETAIN)


def top_ranked_pages(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` declared pages by retaining rank, ties to the smaller id, with their urls."""
    pages, links = site_tables(spark, root)
    ranks = site_graph_ranks(pages, links, R.RETAIN)
    return best_pages(ranks, top).join(pages.select("page_id", "url"), "page_id").select("position", "page_id", "url", "rank")


def best_pages(ranks: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows by rank, ties to the smaller id, with their position from 1."""
    order = [F.col("rank").desc(), F.col("page_id").asc()]
    return ranks.orderBy(*order).limit(top).withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_page_rank_sources(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """How much of their rank the top pages get from each linking host.

    ``rank_given`` is what the host's pages passed on in the last round, damped;
    a page's values and its base rank ``(1 - d) / N`` add up to its rank.
    """
    pages, site_links = site_tables(spark, root)
    edges = G.link_edges(G.resolved_links(site_links))
    n = float(pages.count())
    graph = R.build_rank_graph(edges, _page_ids(pages))
    start = _page_ids(pages).withColumn("rank", F.lit(R.uniform_rank(n)))
    before = R.run_rounds(graph, start, R.RETAIN, ROUNDS - 1, n, DAMPING)
    final = R.run_rounds(graph, before, R.RETAIN, 1, n, DAMPING)
    best = R.saved(best_pages(final.select(F.col("id").alias("page_id"), "rank"), top).select("position", "page_id"))
    given = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).join(before, F.col("src") == F.col("id")).select("src", (F.col("rank") / F.col("out_degree")).alias("share"))
    counted = edges.join(F.broadcast(best), F.col("dst") == F.col("page_id")).groupBy("position", "page_id", "src").agg(F.count(F.lit(1)).alias("links"))
    hosts = pages.select(F.col("page_id").alias("src"), F.col("host").alias("src_host"))
    return counted.join(given, "src").join(hosts, "src").groupBy("position", "page_id", "src_host").agg(
        F.sum("links").alias("links"), (F.lit(DAMPING) * F.sum(F.col("links") * F.col("share"))).alias("rank_given")
    )


def host_rank_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rank held per host after 20 retaining rounds."""
    pages, links = site_tables(spark, root)
    ranks = site_graph_ranks(pages, links, R.RETAIN)
    return (
        pages.select("page_id", "host")
        .join(ranks, "page_id")
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("rank").alias("rank_sum"),
            F.max("rank").alias("rank_max"),
        )
    )


def prune_retain_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per declared page: rank in both modes and their ratio."""
    pages, links = site_tables(spark, root)
    ids = _page_ids(pages)
    n = float(pages.count())
    graph = R.build_rank_graph(G.link_edges(G.resolved_links(links)), ids)
    start = ids.withColumn("rank", F.lit(R.uniform_rank(n)))
    retain, prune = (R.run_rounds(graph, start, mode, ROUNDS, n, DAMPING).toDF("page_id", f"{mode}_rank") for mode in (R.RETAIN, R.PRUNE))
    graph.release()
    return retain.join(prune, "page_id", "left").select(
        "page_id",
        "retain_rank",
        "prune_rank",
        (F.col("prune_rank") / F.col("retain_rank")).alias("ratio"),
    )


def single_round_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Ranks after exactly one round in both modes."""
    pages, links = site_tables(spark, root)
    out = []
    for mode in R.MODES:
        ranks = site_graph_ranks(pages, links, mode, iterations=1)
        out.append(ranks.select(F.lit(mode).alias("mode"), "page_id", "rank"))
    return out[0].unionByName(out[1])


def one_round_inflow(spark: SparkSession, root: str) -> DataFrame:
    """Shares each id receives in one round from uniformly ranked declared pages."""
    pages, links = site_tables(spark, root)
    rank = R.uniform_rank(pages.count())
    pairs = R.saved(G.link_edges(G.resolved_links(links)).groupBy("src", "dst").agg(F.count("*").alias("links")))
    degrees = pairs.groupBy("src").agg(F.sum("links").alias("out_degree"))
    shares = degrees.join(pages.select(F.col("page_id").alias("src")), "src").select("src", (F.lit(rank) / F.col("out_degree")).alias("share"))
    return pairs.join(shares, "src").groupBy(F.col("dst").alias("page_id")).agg(
        F.sum(F.col("share") * F.col("links")).alias("inflow"), F.sum("links").alias("links_in")
    )


def prune_losses(spark: SparkSession, root: str) -> DataFrame:
    """Declared pages missing after 20 pruning rounds, the first round they went missing, and their retain rank."""
    pages, links = site_tables(spark, root)
    edges = G.link_edges(G.resolved_links(links))
    ids = _page_ids(pages)
    n = float(pages.count())
    graph = R.build_rank_graph(edges, ids)
    tracker = {"lost": ids.select("id", F.lit(None).cast("int").alias("lost_round"))}

    def observe(r: int, cur: DataFrame, _change: R.Change) -> None:
        seen = cur.select("id", F.lit(True).alias("present"))
        lost = tracker["lost"]
        nxt = lost.join(seen, "id", "left").select(
            "id",
            F.coalesce(
                F.col("lost_round"), F.when(F.col("present").isNull(), F.lit(r))
            ).alias("lost_round"),
            F.col("present").isNotNull().alias("present_now"),
        )
        nxt = nxt.persist()
        nxt.count()
        lost.unpersist()
        tracker["lost"] = nxt.select("id", "lost_round", "present_now")

    start = ids.withColumn("rank", F.lit(R.uniform_rank(n)))
    R.run_rounds(graph, start, R.PRUNE, ROUNDS, n, DAMPING, observe=observe)
    retain = R.run_rounds(graph, start, R.RETAIN, ROUNDS, n, DAMPING)
    missing = tracker["lost"].where(~F.col("present_now"))
    return missing.join(retain, "id").select(
        F.col("id").alias("page_id"),
        F.col("lost_round").cast("int"),
        F.col("rank").alias("retain_rank"),
    )


def _page_mass_attributes(pages: DataFrame, links: DataFrame, partitions: int) -> DataFrame:
    """Per declared page: whether it has no links, and the share of its links leaving the pages."""
    ids = _page_ids(pages)
    # Links to one hot page are spread over 16 keys, each of which meets a copy of the page.
    counted = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    counted = counted.withColumn("salt", F.pmod(F.xxhash64("src"), F.lit(16)).cast("int"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt")
    declared = ids.select(F.col("id").alias("dst"), F.lit(True).alias("declared"), copies)
    per_src = (
        counted.join(declared, ["dst", "salt"], "left")
        .groupBy("src")
        .agg(
            F.sum("links").alias("out_degree"),
            F.sum(F.when(F.col("declared").isNull(), F.col("links")).otherwise(0)).alias("outside"),
        )
    )
    return (
        ids.join(per_src, ids.id == per_src.src, "left")
        .select(
            "id",
            F.coalesce(F.col("out_degree"), F.lit(0)).alias("out_degree"),
            (F.coalesce(F.col("outside"), F.lit(0)) / F.col("out_degree")).alias("leak"),
        )
        .repartition(partitions, "id")
        .persist()
    )


def rank_mass_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Per retaining round: total rank, rank held by pages without links, and rank sent outside the pages."""
    pages, site_links = site_tables(spark, root)
    edges = G.link_edges(G.resolved_links(site_links))
    ids = _page_ids(pages)
    n = float(pages.count())
    graph = R.build_rank_graph(edges, ids)
    attrs = _page_mass_attributes(pages, edges, graph.partitions)
    rows: list[tuple] = []

    def mass(r: int, state: DataFrame) -> None:
        got = (
            state.join(attrs, "id")
            .agg(
                F.sum("rank").alias("total"),
                F.sum(F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
                F.sum(F.coalesce(F.col("rank") * F.col("leak"), F.lit(0.0))).alias("leaked"),
            )
            .first()
        )
        rows.append((r, got["total"], got["dangling"], got["leaked"]))

    start = ids.withColumn("rank", F.lit(R.uniform_rank(n)))
    mass(0, start)
    R.run_rounds(graph, start, R.RETAIN, ROUNDS, n, DAMPING, observe=lambda r, ranks, _: mass(r, ranks))
    attrs.unpersist()
    graph.release()
    schema = T.StructType(
        [
            T.StructField("round", T.IntegerType()),
            T.StructField("total_rank", T.DoubleType()),
            T.StructField("dangling_rank", T.DoubleType()),
            T.StructField("leaked_rank", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def rank_change_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Per mode and round: l1 and largest rank change from the previous round, and ranked ids."""
    pages, site_links = site_tables(spark, root)
    edges = G.link_edges(G.resolved_links(site_links))
    ids = _page_ids(pages)
    n = float(pages.count())
    graph = R.build_rank_graph(edges, ids)
    rows: list[tuple] = []
    for mode in R.MODES:

        def record(r: int, change: R.Change, mode: str = mode) -> bool:
            rows.append((mode, r, change.l1, change.largest, change.ranked))
            return False

        start = ids.withColumn("rank", F.lit(R.uniform_rank(n)))
        R.run_rounds(graph, start, mode, ROUNDS, n, DAMPING, stop=record)
    graph.release()
    schema = T.StructType(
        [
            T.StructField("mode", T.StringType()),
            T.StructField("round", T.IntegerType()),
            T.StructField("l1_change", T.DoubleType()),
            T.StructField("max_change", T.DoubleType()),
            T.StructField("ranked_ids", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def ranks_until_stable(
    spark: SparkSession, root: str, tolerance: float = 1e-10, max_rounds: int = 500
) -> DataFrame:
    """Retaining rounds until the l1 change of a round drops below ``tolerance``."""
    pages, site_links = site_tables(spark, root)
    edges = G.link_edges(G.resolved_links(site_links))
    ids = _page_ids(pages)
    n = float(pages.count())
    graph = R.build_rank_graph(edges, ids)
    used = {"rounds": 0}

    def stop(r: int, change: R.Change) -> bool:
        used["rounds"] = r
        return change.l1 < tolerance

    start = ids.withColumn("rank", F.lit(R.uniform_rank(n)))
    out = R.run_rounds(graph, start, R.RETAIN, max_rounds, n, DAMPING, stop=stop)
    graph.release()
    return out.select(
        F.col("id").alias("page_id"), "rank", F.lit(used["rounds"]).cast("int").alias("rounds")
    )


def rank_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact rank quantiles: the smallest rank with at least ceil(q * n) ranks at or below it."""
    pages, links = site_tables(spark, root)
    ranks = site_graph_ranks(pages, links, R.RETAIN)
    return exact_quantiles(ranks, "rank", [0.0, 0.5, 0.9, 0.99, 0.999, 1.0])


def exact_quantiles(values: DataFrame, col: str, qs: list[float]) -> DataFrame:
    """Exact quantiles ``(q, <col>, top_share)`` by position in a distributed sort."""
    spark = values.sparkSession
    vals = R.saved(values.select(F.col(col).alias("v")).where(F.col("v").isNotNull()))
    n = vals.count()
    if n == 0:
        schema = f"q double, {col} double, top_share double"
        return spark.createDataFrame([], schema)
    wanted = [(q, max(1, math.ceil(q * n - 1e-9))) for q in qs]
    positioned = ordinal_within(vals, [], ["v"], name="pos", start=1)
    # At most len(qs) positions are wanted; they are a literal filter.
    picked = {
        r["pos"]: r["v"]
        for r in positioned.where(F.col("pos").isin(sorted({p for _, p in wanted}))).collect()
    }
    values = [picked[p] for _, p in wanted]
    sums = vals.agg(
        F.sum("v").alias("total"),
        *[F.sum(F.when(F.col("v") > F.lit(v), F.col("v"))).alias(f"s{i}") for i, v in enumerate(values)],
    ).first()
    rows = [
        (q, v, (sums[f"s{i}"] or 0.0) / sums["total"] if sums["total"] else None)
        for i, ((q, _), v) in enumerate(zip(wanted, values))
    ]
    return spark.createDataFrame(rows, f"q double, {col} double, top_share double")


def approx_rank_quantiles(spark: SparkSession, root: str, accuracy: int = 20000) -> DataFrame:
    """Approximate rank quantiles from a mergeable sketch (rank error about n / accuracy)."""
    pages, links = site_tables(spark, root)
    ranks = site_graph_ranks(pages, links, R.RETAIN)
    qs = [0.5, 0.9, 0.99, 0.999]
    got = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("vals"))
    return got.select(
        F.posexplode(F.col("vals")).alias("i", "rank")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "rank")


def incremental_rank_refresh(
    spark: SparkSession,
    root: str,
    batches: int = 3,
    tolerance: float = 1e-10,
    max_rounds: int = 1000,
) -> DataFrame:
    """Retaining ranks refreshed after each arrival batch of links, warm-started each time.

    Links are cut into ``batches`` arrival batches at quantiles of
    ``ingested_at``.  After each batch arrives, ranking restarts from the
    previous refresh's ranks (the first from 1 / N) over all links that have
    arrived so far, and runs until a round changes ranks by less than
    ``tolerance`` in total.  An error is raised if that takes over ``max_rounds``
    rounds.  Returns the ranks after
    the last batch, which covers every link, with the rounds each refresh used.
    """
    pages, site_links = site_tables(spark, root)
    links = R.saved(G.resolved_links(site_links).select("src_page", "dst_page", F.unix_micros("ingested_at").alias("_arrived")))
    ids = _page_ids(pages)
    n = float(pages.count())
    qs = [i / batches for i in range(1, batches)]
    cuts = links.agg(F.percentile_approx("_arrived", qs, 10000).alias("c")).first()["c"] or []
    state = ids.withColumn("rank", F.lit(R.uniform_rank(n)))
    used: list[int] = []
    for cut in [*sorted(set(cuts)), None]:
        arrived = links if cut is None else links.where(F.col("_arrived") <= F.lit(cut))
        graph = R.build_rank_graph(G.link_edges(arrived), ids)
        count = {"rounds": 0, "stable": False}

        def stop(r: int, change: R.Change, count=count) -> bool:
            count["rounds"] = r
            count["stable"] = change.l1 < tolerance
            return count["stable"]

        nxt = R.run_rounds(graph, state, R.RETAIN, max_rounds, n, DAMPING, stop=stop)
        graph.release()
        if not count["stable"]:
            raise RuntimeError(f"ranks still change after {max_rounds} rounds")
        used.append(count["rounds"])
        state = nxt
    rounds = F.array(*[F.lit(u) for u in used]).cast("array<int>")
    return state.select(F.col("id").alias("page_id"), "rank", rounds.alias("rounds_per_refresh"))


def host_rank_share_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Each host's share of all rank at the start (round 0) and after every retaining round."""
    pages, links = site_tables(spark, root)
    ids = _page_ids(pages)
    n = float(pages.count())
    hosts = pages.select(F.col("page_id").alias("id"), "host").persist()
    parts: list[DataFrame] = []

    def record(r: int, ranks: DataFrame) -> None:
        sums = R.saved(hosts.join(ranks, "id").groupBy("host").agg(F.sum("rank").alias("part")))
        total = sums.agg(F.sum("part")).first()[0]
        parts.append(sums.select("host", F.lit(r).alias("round"), (F.col("part") / F.lit(total)).alias("share")))

    start = ids.withColumn("rank", F.lit(R.uniform_rank(n)))
    record(0, start)
    graph = R.build_rank_graph(G.link_edges(G.resolved_links(links)), ids)
    R.run_rounds(graph, start, R.RETAIN, ROUNDS, n, DAMPING, observe=lambda r, ranks, _: record(r, ranks))
    graph.release()
    hosts.unpersist()
    return reduce(DataFrame.union, parts)
