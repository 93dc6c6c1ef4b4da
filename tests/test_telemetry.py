"""Telemetry jobs against reference SQL on the clean and the dirty table sets."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck_rows

from linkrank.plans import telemetry as tel
from linkrank.plans import telemetry_sql as sql
from linkrank.sources import monitor as M

CASES = {
    "monitor_text_to_csv": (tel.monitor_text_to_csv, sql.MONITOR_TEXT_TO_CSV_SQL, (0, 1)),
    "monitor_csv_load": (tel.monitor_csv_load, sql.MONITOR_CSV_LOAD_SQL, (0, 1)),
    "monitor_quarantine": (tel.monitor_quarantine, sql.MONITOR_QUARANTINE_SQL, (0, 1)),
    "resource_chart_series": (tel.resource_chart_series, sql.RESOURCE_CHART_SERIES_SQL, (0, 4, 5)),
    "log_summary": (tel.log_summary, sql.LOG_SUMMARY_SQL, 0),
    "sample_gaps": (tel.sample_gaps, sql.SAMPLE_GAPS_SQL, (0, 1)),
    "out_of_order_samples": (tel.out_of_order_samples, sql.OUT_OF_ORDER_SAMPLES_SQL, (0, 1)),
    "cluster_load_per_second": (tel.cluster_load_per_second, sql.CLUSTER_LOAD_PER_SECOND_SQL, (0, 1)),
    "rss_growth_trend": (tel.rss_growth_trend, sql.RSS_GROWTH_TREND_SQL, 0),
    "run_resource_comparison": (tel.run_resource_comparison, sql.RUN_RESOURCE_COMPARISON_SQL, (0, 3, 4, 5)),
    "timing_rounds": (tel.timing_rounds, sql.TIMING_ROUNDS_SQL, (0, 1)),
    "straggler_rounds": (tel.straggler_rounds, sql.STRAGGLER_ROUNDS_SQL, (0, 1)),
    "timing_clock_mismatch": (tel.timing_clock_mismatch, sql.TIMING_CLOCK_MISMATCH_SQL, (0, 1)),
    "timing_by_setting": (tel.timing_by_setting, sql.TIMING_BY_SETTING_SQL, 0),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, folder):
    fn, query, key = CASES[name]
    root = data_dir(folder)
    assert_same_rows(fn(spark, root).collect(), duck_rows(root, query), key)


def test_sample_quantiles_within_rank_bounds(spark):
    root = data_dir("sf0.01")
    got = tel.approx_metric_quantiles(spark, root).collect()
    series = tel.with_setting(tel.resource_chart_series(spark, root), spark, root)
    values: dict = {}
    for r in series.where("value IS NOT NULL").select("setting", "metric", "value").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(values)
    for row in got:
        vals = sorted(values[(row["setting"], row["metric"])])
        n = len(vals)
        assert row["n"] == n
        assert row["p50"] <= row["p95"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            lo = min(i + 1 for i, x in enumerate(vals) if x == v)
            hi = max(i + 1 for i, x in enumerate(vals) if x == v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_each_monitor_value_is_read_once(spark):
    # Made-up lines: a sample, an hour that doesn't exist, a word for a number and a missing field.
    log = ["Time %CPU RSS Command", "23时59分59秒 1.5 7 java", "24时00分00秒 1.5 7 java", " 00时00分01秒\tx 7 java\r", "00时00分02秒 1 7"]
    lines = spark.createDataFrame([("r_1_log.txt", i, line) for i, line in enumerate(log, 1)], "file_name string, line_no bigint, line string")
    stripped = M.stripped_lines(lines)
    body = M.candidate_rows(stripped).join(M.placed_headers(M.header_rows(stripped, r"\s+")), "file_name")
    checked = M.check_candidates(body, r"\s+")
    got = checked.orderBy("line_no").select("second_of_day", "cpu_pct", "rss", "reason").collect()
    assert [tuple(r) for r in got] == [(86399, 1.5, 7, None), (None, 1.5, 7, "bad_value"), (1, None, 7, "bad_value"), (2, 1.0, 7, "width")]
    step = checked._jdf.queryExecution().optimizedPlan()
    while step.nodeName() != "Generate":
        step = step.children().head()
    parsing = step.expressions().head().sql().replace("\\\\", "\\")
    assert parsing.count(M.DECIMAL) == sum(kind == "double" for _, _, kind in M.FIELDS)
