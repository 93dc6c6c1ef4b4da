"""Jobs that write files and read them back, and figures that must add up."""

import math
import re

from conftest import assert_same_rows, data_dir

from linkrank.operators.ranking import PRUNE, RETAIN
from linkrank.plans import experiment, site_ranking, telemetry
from linkrank.sources.timing import parse_timing_lines
from pyspark.sql import functions as F


def test_series_from_converted_logs(spark):
    for folder in ("odd", "sf0.01"):
        root = data_dir(folder)
        raw = telemetry.read_table(spark, root, "monitor_text").select("file_name").distinct()
        want = telemetry.resource_chart_series(spark, root).join(raw, "file_name", "left_semi")
        assert_same_rows(telemetry.converted_csv_chart_series(spark, root).collect(), want.collect(), (0, 4, 5))


def test_use_per_round_matches_a_scan_of_all_pairs(spark):
    root = data_dir("sf0.01")
    samples = telemetry.all_samples(spark, root).where("role = 'worker'").select("run", "second_of_day", "cpu_pct").collect()
    rounds = {(r.file_name, r.round_no): r for r in telemetry.timing_rounds(spark, root).collect()}
    got = experiment.resource_use_per_round(spark, root).collect()
    assert len(got) == len(rounds) and any(r.samples for r in got)
    for r in got:
        t = rounds[r.file_name, r.round_no]
        first, length = t.started_at.hour * 3600 + t.started_at.minute * 60 + t.started_at.second, (t.ended_at - t.started_at).total_seconds()
        mine = [s for s in samples if s.run == t.run and (s.second_of_day - first) % 86400 < length]
        cpu = [s.cpu_pct for s in mine if s.cpu_pct is not None]
        assert r.samples == len(mine) and (math.isclose(r.mean_cpu, sum(cpu) / len(cpu)) if cpu else r.mean_cpu is None)


def test_sources_add_up_to_the_rank(spark):
    root = data_dir("sf0.001")
    top = {r.page_id: r for r in site_ranking.top_ranked_pages(spark, root).collect()}
    n = site_ranking.site_tables(spark, root)[0].count()
    sums = site_ranking.top_page_rank_sources(spark, root).groupBy("position", "page_id").agg(F.sum("rank_given").alias("s")).collect()
    assert sums and all(top[r.page_id].position == r.position and math.isclose(r.s + 0.15 / n, top[r.page_id].rank, rel_tol=1e-9) for r in sums)
