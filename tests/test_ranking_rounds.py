"""Ranking rounds against plain sums, with and without sources whose links are spread over all parts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from linkrank.operators import ranking as R


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize("hub_degree, hubs", [(65536, 0), (20, 1)])
@pytest.mark.parametrize("mode", R.MODES)
def test_rounds_tell_ranks_and_their_change(spark, mode, hub_degree, hubs, kind):
    rng, name = random.Random(4), str if kind == "string" else int
    links = [(rng.randrange(32), rng.randrange(34)) for _ in range(90)] + [(3, k % 34) for k in range(200)]
    degree, ranks, want = Counter(a for a, _ in links), dict.fromkeys(range(30), 1 / 30), []
    for _ in range(3):
        inflow, before = defaultdict(float), ranks
        for a, b in links:
            if a in before:
                inflow[b] += before[a] / degree[a]
        ranks = {i: 0.15 / 30 + 0.85 * inflow[i] for i in (range(30) if mode == R.RETAIN else [*inflow])}
        moved = [abs(ranks.get(i, 0) - before.get(i, 0)) for i in {*ranks, *before}]
        want.append((sum(moved), max(moved), len(ranks)))
    pages = spark.createDataFrame([(name(i),) for i in range(30)], f"id {kind}")
    graph = R.build_rank_graph(spark.createDataFrame([(name(a), name(b)) for a, b in links], f"src {kind}, dst {kind}"), pages, min_hub_degree=hub_degree)
    assert graph.hub_count == hubs
    seen = []
    found = R.run_rounds(graph, pages.selectExpr("id", "1D / 30 AS rank"), mode, 3, 30.0, observe=lambda r, _, change: seen.append((change.l1, change.largest, change.ranked)))
    graph.release()
    assert {int(i): rank for i, rank in found.collect()} == pytest.approx(ranks, rel=1e-9)
    assert [x for row in seen for x in row] == pytest.approx([x for row in want for x in row], rel=1e-9)


def test_parts_follow_links_not_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        cores = spark.sparkContext.defaultParallelism
        assert R.part_count(spark, 1000) == cores
        assert R.part_count(spark, 100 * R.LINKS_PER_PART) == max(cores, 100)
        graph = R.build_rank_graph(spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint"))
        graph.release()
        assert graph.partitions == cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_many_rounds_run_in_few_jobs(spark):
    links = spark.createDataFrame([(k, k % 7) for k in range(20)], "src bigint, dst bigint")
    pages = spark.range(20)
    graph = R.build_rank_graph(links, pages)
    start, seen = pages.selectExpr("id", "1D / 20 AS rank"), []
    spark.sparkContext.setJobGroup("many rounds", "")
    try:
        R.run_rounds(graph, start, R.RETAIN, 30, 20.0, stop=lambda r, change: seen.append(r))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    graph.release()
    assert seen == [*range(1, 31)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many rounds")) < 20


def test_a_stopped_run_returns_the_ranks_of_its_last_round(spark):
    links = spark.createDataFrame([(k, (3 * k + 1) % 20) for k in range(20)] + [(k, 0) for k in range(9)], "src bigint, dst bigint")
    pages = spark.range(20)
    graph = R.build_rank_graph(links, pages)
    start = pages.selectExpr("id", "1D / 20 AS rank")
    stopped = R.run_rounds(graph, start, R.RETAIN, 40, 20.0, stop=lambda r, change: r == 13)
    whole = R.run_rounds(graph, start, R.RETAIN, 13, 20.0)
    assert dict(stopped.collect()) == pytest.approx(dict(whole.collect()), rel=1e-12)
    graph.release()
