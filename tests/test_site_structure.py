"""Groups of pages, link farms, rank updates and the crawl frontier against plain Python, on small and dirty tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from linkrank.operators.cores import _placed, _turn, core_numbers
from linkrank.operators.reach import strong_groups


def reached(links: dict, start) -> set:
    seen, todo = set(start), list(start)
    while todo:
        for b in links[todo.pop()] - seen:
            seen.add(b)
            todo.append(b)
    return seen


def random_links(seed: int, nodes: int, count: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)]


CYCLES = [(9, 8), (8, 9), (8, 5), (5, 6), (6, 7), (7, 5), (7, 1), (1, 2), (2, 3), (3, 3), (9, 8)]


@pytest.mark.parametrize("links", [CYCLES, random_links(1, 60, 75), random_links(2, 60, 110), [(4, 4)], []])
def test_strong_groups(spark, links):
    ways = defaultdict(set)
    for a, b in links:
        ways[a].add(b)
    behind = {a: reached(ways, [a]) for a in {x for link in links for x in link}}
    want = {a: min(b for b in behind[a] if a in behind[b]) for a in behind}
    got = dict(strong_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert {a: got.get(a, a) for a in behind} == want


def peeled(links: list[tuple[int, int]]) -> dict[int, int]:
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        k = max(k, min(map(len, near.values())))
        lowest = min(near, key=lambda n: len(near[n]))
        core[lowest] = k
        for other in near.pop(lowest):
            near[other].discard(lowest)
    return core


@pytest.mark.parametrize("links", [random_links(3, 30, 140), random_links(4, 80, 120), [(a, b) for a in range(6) for b in range(a)] + [(5, 9)], [(1, 1)], []])
def test_core_numbers(spark, links):
    got = core_numbers(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.core_number for r in got} == peeled(links)
    assert all(r.core_number <= r.neighbours for r in got)


def test_core_numbers_send_only_bounds_that_moved():
    """A triangle with a tail of one: the tail's neighbour has its bound lowered once, then nothing is sent."""
    links = [(a, b) for x, y in ((1, 2), (2, 3), (1, 3), (3, 4)) for a, b in ((x, y), (y, x))]
    part = _placed(pa.table({"part": pa.array([0] * 8, pa.int32()), "a": [a for a, _ in links], "b": [b for _, b in links], "to": pa.array([0] * 8, pa.int32())}))
    state, sent = _turn(4, pa.int64(), True)(None, part), []
    while state["moved"][0].as_py():
        sent.append(sorted(i for ids in state["ids"].drop_null().to_pylist() for i in ids))
        state = _turn(4, pa.int64(), False)(state, part)
    assert sent == [[1, 2, 3, 4], [3]]
    assert len(state) == 1


def iterated(links: list[tuple[int, int]], pages: int) -> dict[int, float]:
    degree, ranks = Counter(a for a, _ in links), dict.fromkeys(range(pages), 1 / pages)
    for _ in range(400):
        inflow = defaultdict(float)
        for a, b in links:
            if a in ranks:
                inflow[b] += ranks[a] / degree[a]
        ranks = {i: 0.15 / pages + 0.85 * inflow[i] for i in ranks}
    return ranks
