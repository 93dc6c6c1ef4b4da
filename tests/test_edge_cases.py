"""Small hand-made inputs for cases that real crawls and logs seldom hold, and laws of whole-table queries."""

import math

import pytest
from conftest import data_dir
from linkrank.operators.components import connected_components
from linkrank.operators.ranking import PRUNE, RETAIN, rank_pages
from linkrank.plans import site_ranking, telemetry
from linkrank.sources.monitor import seconds_of_day
from linkrank.sources.tables import read_table
from linkrank.sources.timing import parse_timing_lines
from pyspark.sql import functions as F


def test_clock_parts_need_two_digits(spark):
    rows = spark.createDataFrame([("01时02分03秒",), ("1时02分03秒",), ("01时2分03秒",)], "t string")
    assert [r[0] for r in rows.select(seconds_of_day(F.col("t"))).collect()] == [3723, None, None]


def test_round_times_do_not_depend_on_the_session_zone(spark):
    lines = spark.createDataFrame([("timings/a.tsv", 1, "2026-03-08 02:31:00\t2026-03-08 02:32:00\t60000")], "file_name string, line_no bigint, line string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = parse_timing_lines(lines).rounds.select(F.col("started_at").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "2026-03-08 02:31:00"


def test_timings_of_zero_have_no_ratio(spark, tmp_path):
    lines = [("timings/hadoop_512M_r1.tsv", i, f"2026-01-01 00:00:0{i}\t2026-01-01 00:00:0{i}\t{ms}") for i, ms in ((1, 0), (2, 0), (3, 50))]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/timing_lines.parquet")
    read_table(spark, data_dir("odd"), "run_settings").write.parquet(f"{tmp_path}/run_settings.parquet")
    assert [(r.elapsed_ms, r.ratio) for r in telemetry.straggler_rounds(spark, str(tmp_path)).collect()] == [(50, None)]
    assert telemetry.run_timing_comparison(spark, str(tmp_path)).count() == 1


def test_quantiles_match_a_plain_sort(spark):
    root = data_dir("sf0.001")
    ranks = sorted(r.rank for r in site_ranking.table_rank_retain(spark, root).collect())
    for r in site_ranking.rank_quantiles(spark, root).collect():
        want = ranks[max(1, math.ceil(r.q * len(ranks) - 1e-9)) - 1]
        assert math.isclose(r.rank, want, rel_tol=1e-9)


def test_components_follow_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(500, i) for i in range(501, 600)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + hub + [(7, 7), (None, 3)], "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 500 for i in range(500, 600)}, 7: 7}


def test_host_shares_add_up_in_every_round(spark):
    rows = site_ranking.host_rank_share_by_round(spark, data_dir("sf0.001"))
    sums = rows.groupBy("round").agg(F.sum("share").alias("s")).collect()
    assert len(sums) == 21 and all(math.isclose(r.s, 1, rel_tol=1e-9) for r in sums)
