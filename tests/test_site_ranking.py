"""Site-table ranking jobs against their reference SQL, on a clean and a dirty table set."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck_rows

from linkrank.operators import ranking
from linkrank.plans import site_ranking as site
from linkrank.plans import site_ranking_sql as sql

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_retain_matches_reference(spark, folder):
    root = data_dir(folder)
    got = site.table_rank_retain(spark, root).collect()
    assert_same_rows(got, duck_rows(root, sql.TABLE_RANK_RETAIN_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_prune_matches_reference(spark, folder):
    root = data_dir(folder)
    got = site.table_rank_prune(spark, root).collect()
    assert_same_rows(got, duck_rows(root, sql.TABLE_RANK_PRUNE_SQL))


def test_from_prior_matches_reference(spark):
    root = data_dir("odd")
    got = site.table_rank_from_prior(spark, root).collect()
    assert_same_rows(got, duck_rows(root, sql.TABLE_RANK_FROM_PRIOR_SQL))


def test_top_pages_and_host_totals(spark):
    root = data_dir("sf0.01")
    top = site.top_ranked_pages(spark, root).collect()
    assert_same_rows(top, duck_rows(root, sql.TOP_RANKED_PAGES_SQL))
    hosts = site.host_rank_totals(spark, root).collect()
    assert_same_rows(hosts, duck_rows(root, sql.HOST_RANK_TOTALS_SQL))


def test_both_rank_modes_share_one_prepared_graph(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1,), (2,), (3,)], "page_id bigint").write.parquet(f"{tmp_path}/site_pages.parquet")
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "src_page bigint, dst_page bigint")
    links.selectExpr("*", "'' AS attr", "timestamp '2026-10-01' AS found_at", "timestamp '2026-10-01' AS ingested_at").write.parquet(f"{tmp_path}/site_links.parquet")
    built, build = [], ranking.build_rank_graph
    monkeypatch.setattr(ranking, "build_rank_graph", lambda *a, **k: built.append(1) or build(*a, **k))
    found = {r.page_id: r for r in site.prune_retain_gap(spark, str(tmp_path)).collect()}
    assert len(built) == 1
    assert found[3].retain_rank == pytest.approx(0.05) and found[3].prune_rank is None
    assert found[1].ratio == pytest.approx(found[1].prune_rank / found[1].retain_rank)
