"""Related pages, ranks seen from hosts, refresh costs and speed-up ranges against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir
from linkrank.operators.redraws import redrawn_means, rows_drawn
from linkrank.plans import speedup
from linkrank.plans import telemetry as tel


def compared(links: set[tuple[int, int]], top: int) -> list[tuple]:
    linkers = defaultdict(set)
    for a, b in links:
        linkers[b].add(a)
    rows = []
    for page, own in linkers.items():
        near = [(-len(own & other) / len(own | other), related, len(own & other)) for related, other in linkers.items() if related != page and own & other]
        rows += [(page, i, related, common, -score) for i, (score, related, common) in enumerate(sorted(near)[:top], 1)]
    return sorted(rows)


def seen_from_all(links: list[tuple], group: dict) -> dict[tuple, float]:
    """Settled shares of all groups, by matrix products."""
    place = {p: i for i, p in enumerate(group)}
    names = sorted(set(group.values()))
    member = np.array([[name == group[p] for name in names] for p in group], dtype=float)
    degree = Counter(a for a, _ in links)
    passed = np.zeros((len(group), len(group)))
    for a, b in links:
        if a in place and b in place:
            passed[place[b], place[a]] += 0.85 / degree[a]
    start = member / member.sum(axis=0)
    ranks = np.linalg.solve(np.eye(len(group)) - passed, 0.15 * start)
    shares = member.T @ ranks
    return {(one, other): shares[j, i] for i, one in enumerate(names) for j, other in enumerate(names)}


def check_shares(got: list[tuple], want: dict[tuple, float]) -> None:
    found = {(start, end): share for start, end, share in got}
    for pair, share in want.items():
        assert pair in found or share < 0.01
        assert pair not in found or (share >= 0.008 and found[pair] == pytest.approx(share, rel=0.1))


@pytest.mark.parametrize("rows", [1, 10, 11, 57])
def test_blocks_share_all_draws(rows):
    drawn = np.array([rows_drawn(5, rows, block, 3000, size=10) for block in range(-(-rows // 10))])
    assert (drawn.sum(axis=0) == rows).all()
    sizes = [min(10, rows - start) for start in range(0, rows, 10)]
    assert drawn.mean(axis=1) == pytest.approx(sizes, abs=0.3)


def test_redraws_spread_as_theory_says(spark):
    values = [float(v * v) for v in range(100)]
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "group string, id int, value double")
    for size in (7, 4096):
        means = [r["mean"] for r in redrawn_means(rows, ["id"], size=size).collect()]
        assert len(means) == 4000
        assert np.mean(means) == pytest.approx(np.mean(values), rel=0.01)
        assert np.std(means) == pytest.approx(np.std(values) / 10, rel=0.06)


def test_speedup_ranges_against_all_redraws(spark):
    groups = {"a": [3, 5, 10], "b": [8, 20, 9, 30], "c": [7], "d": [0, 0]}
    rows = spark.createDataFrame([(g, i, v) for g, vs in groups.items() for i, v in enumerate(vs)], "group string, id int, value bigint")
    got = {(r.setting, r.other_setting): r for r in speedup.speedup_ranges(rows, ["id"]).collect()}
    assert sorted(got) == sorted(itertools.combinations("abcd", 2))
    every = lambda vs: [sum(draw) / len(vs) for draw in itertools.product(vs, repeat=len(vs))]
    ratios = np.array([y / x for x in every(groups["a"]) for y in every(groups["b"])])
    low, high = np.quantile(ratios, [0.025, 0.975])
    ab = got["a", "b"]
    assert (ab.rounds, ab.other_rounds) == (3, 4) and ab.speedup == pytest.approx((67 / 4) / 6)
    assert abs(ab.low - low) < (high - low) / 10 and abs(ab.high - high) < (high - low) / 10
    assert got["a", "c"].low is None and got["a", "c"].speedup == pytest.approx(7 / 6)
    assert got["a", "d"].high == 0 and got["c", "d"].speedup == 0


def test_speedup_certainty_over_dirty_tables(spark):
    root = data_dir("odd")
    means = {r.setting: r for r in tel.timing_by_setting(spark, root).collect() if r.setting is not None}
    got = speedup.speedup_certainty(spark, root).collect()
    assert sorted((r.setting, r.other_setting) for r in got) == list(itertools.combinations(sorted(means), 2))
    for r in got:
        assert (r.rounds, r.other_rounds) == (means[r.setting].rounds, means[r.other_setting].rounds)
        assert r.speedup == pytest.approx(means[r.other_setting].mean_ms / means[r.setting].mean_ms)
        assert r.low is None or r.low <= r.speedup <= r.high
