"""Phases, distances, clock offsets and thinned charts: planted cases and plain Python."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir

from linkrank.operators.curves import level_phases, stretched_distance
from linkrank.plans import run_curves as curves
from linkrank.plans import telemetry as tel


def cheapest_split(values: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    n, price = len(values), 3 * values.var() * math.log(len(values))
    best = None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(shortest, n - shortest + 1), k) for k in range(4)):
        bounds = list(itertools.pairwise([0, *cuts, n]))
        if all(b - a >= shortest for a, b in bounds):
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in bounds)
            if best is None or cost < best[0] - 1e-9:
                best = cost, bounds
    return best[1]


@pytest.mark.parametrize("seed", range(6))
def test_phases_are_the_cheapest_split(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(0, 9, 4), rng.integers(4, 9, 4)) + rng.normal(0, 0.3, 1)[0]
    values = values + rng.normal(0, 0.5, len(values))
    assert level_phases(values, shortest=4) == cheapest_split(values, 4)


def test_planted_and_constant_phases():
    assert level_phases(np.concatenate([np.full(40, 1.0), np.full(50, 9.0), np.full(35, 2.0)])) == [(0, 40), (40, 90), (90, 125)]
    assert level_phases(np.full(500, 0.1)) == [(0, 500)]
    assert level_phases(np.arange(59.0)) == [(0, 59)]
    assert level_phases(np.array([])) == []


def plain_distance(x, y):
    cost = {(-1, -1): 0.0}
    for i, j in itertools.product(range(len(x)), range(len(y))):
        cost[i, j] = abs(x[i] - y[j]) + min(cost.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return cost[len(x) - 1, len(y) - 1] / max(len(x), len(y))


@pytest.mark.parametrize("sizes", [(1, 1), (1, 7), (9, 4), (12, 15)])
def test_stretched_distance(sizes):
    rng = np.random.default_rng(sizes[0])
    x, y = (rng.normal(size=n) for n in sizes)
    assert stretched_distance(x, y) == pytest.approx(plain_distance(x, y)) == pytest.approx(stretched_distance(y, x))
    assert stretched_distance(x, np.repeat(x, rng.integers(1, 4, len(x)))) == 0


@pytest.fixture(scope="module")
def series(spark):
    found = defaultdict(dict)
    for r in tel.resource_chart_series(spark, data_dir("sf0.01")).collect():
        found[r.file_name, r.metric][r.sample_idx] = r.value
    return found


def test_thinned_series_keep_peaks(spark, series):
    got = defaultdict(dict)
    for r in curves.thinned_chart_series(spark, data_dir("sf0.01")).collect():
        assert r.sample_idx not in got[r.file_name, r.metric]
        got[r.file_name, r.metric][r.sample_idx] = r.value
    for key, full in series.items():
        want, parts = {}, defaultdict(list)
        for i, value in full.items():
            if value is not None:
                parts[i * 250 // len(full)].append((value, i))
        for part in parts.values():
            low, high = min(part), max(part, key=lambda p: (p[0], -p[1]))
            want |= {low[1]: low[0], high[1]: high[0]}
        assert got.get(key, {}) == want and len(want) <= 500


def test_phases_and_distances_of_all_runs(spark, series):
    root = data_dir("sf0.01")
    phases = defaultdict(int)
    for r in curves.run_phases(spark, root).collect():
        phases[r.file_name, r.metric] += r.samples
    cpu = {key: sum(v is not None for v in s.values()) for key, s in series.items() if key[1] == "cpu_pct"}
    assert {key: n for key, n in phases.items() if key[1] == "cpu_pct"} == {key: n for key, n in cpu.items() if n}
    got = curves.run_shape_distance(spark, root).collect()
    assert got and len({(r.file_name, r.metric) for r in got}) == len(got)
    values = lambda name, metric: np.array([v for _, v in sorted(series[name, metric].items()) if v is not None])
    for r in got[:3]:
        assert r.distance == pytest.approx(stretched_distance(values(r.file_name, r.metric), values(r.baseline_file, r.metric)))


@pytest.mark.parametrize("ahead", [0, 7, -60])
def test_planted_clock_offsets(spark, monkeypatch, ahead):
    # Made-up curves: node 2 sees what node 1 sees, by a clock that is ahead; node 3 never varies.
    load = np.random.default_rng(3).random(300)
    rows = [("r", "worker", 1, "a", (86_300 + s) % 86_400, float(v)) for s, v in enumerate(load)]
    rows += [("r", "worker", 2, "b", (86_300 + s + ahead) % 86_400, float(v)) for s, v in enumerate(load)]
    rows += [("r", "worker", 3, "c", (86_300 + s) % 86_400, 5.0) for s in range(300)]
    samples = spark.createDataFrame(rows, "run string, role string, node int, file_name string, second_of_day int, cpu_pct double")
    monkeypatch.setattr(curves, "all_samples", lambda spark, root: samples)
    got = {r.file_name: r for r in curves.node_clock_offsets(spark, "").collect()}
    assert got.keys() == {"b", "c"} and got["b"].reference_file == "a"
    assert got["b"].offset_s == ahead and got["b"].correlation == pytest.approx(1)
    assert got["c"].offset_s is None and got["c"].correlation is None


def test_clock_curves_are_not_sent_to_every_task(spark, monkeypatch):
    # Made-up curves of two nodes, a day long.
    samples = spark.range(2 * 86_400).selectExpr(
        "'r' AS run", "'worker' AS role", "int(id % 2) AS node", "concat('f', id % 2) AS file_name", "int(id div 2) AS second_of_day", "double(hash(id div 2) % 100) AS cpu_pct"
    )
    monkeypatch.setattr(curves, "all_samples", lambda spark, root: samples)
    found = curves.node_clock_offsets(spark, "")
    assert [(r.file_name, r.offset_s) for r in found.collect()] == [("f1", 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "reference_cpu" in plan and "explode" not in plan
    assert all("cpu" not in line for line in plan.splitlines() if "BroadcastExchange" in line)
