"""Laws of the ranking queries that iterate until ranks stop moving."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.plans import site_ranking as site


def _one_more_round(spark, root, ranks):
    pages, links = site.site_tables(spark, root)
    ids = pages.select(F.col("page_id").alias("id"))
    graph = R.build_rank_graph(G.link_edges(G.resolved_links(links)), ids)
    start = ranks.select(F.col("page_id").alias("id"), "rank")
    out = R.run_rounds(graph, start, R.RETAIN, 1, float(pages.count()), 0.85)
    return {r["id"]: r["rank"] for r in out.collect()}


def test_stable_ranks_move_less_than_tolerance(spark):
    root = data_dir("odd")
    stable = site.ranks_until_stable(spark, root).persist()
    rows = stable.collect()
    assert len({r["rounds"] for r in rows}) == 1
    assert 1 <= rows[0]["rounds"] <= 500
    nxt = _one_more_round(spark, root, stable)
    assert sum(abs(nxt[r["page_id"]] - r["rank"]) for r in rows) < 1e-10


def test_warm_refresh_reaches_the_stable_ranks(spark):
    root = data_dir("odd")
    refreshed = {r["page_id"]: r["rank"] for r in site.incremental_rank_refresh(spark, root).collect()}
    stable = {r["page_id"]: r["rank"] for r in site.ranks_until_stable(spark, root).collect()}
    assert refreshed.keys() == stable.keys()
    assert sum(abs(refreshed[k] - v) for k, v in stable.items()) < 1e-8
