"""Where rank goes in each round: nothing appears or vanishes unaccounted for."""

from __future__ import annotations

import pytest
from conftest import data_dir

from linkrank.plans import site_ranking as site


def test_rank_mass_adds_up(spark):
    rows = sorted(site.rank_mass_by_round(spark, data_dir("odd")).collect())
    assert [r.round for r in rows] == list(range(21)) and rows[0].total_rank == pytest.approx(1)
    assert all(r.dangling_rank > 0 and r.leaked_rank > 0 for r in rows)
    for before, after in zip(rows, rows[1:]):
        passed_on = before.total_rank - before.dangling_rank - before.leaked_rank
        assert after.total_rank == pytest.approx(0.15 + 0.85 * passed_on, rel=1e-9)
