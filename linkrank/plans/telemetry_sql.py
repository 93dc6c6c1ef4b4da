"""Reference SQL for the telemetry jobs, over views ``monitor_text``, ``monitor_csv``,
``timing_lines`` and ``run_settings`` (DuckDB dialect)."""

from __future__ import annotations

from linkrank.sources.monitor import FIELDS, LOG_NAME, TIME_OF_DAY

_INT = r"^[+-]?\d+$"
_DEC = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _field(header_name: str) -> str:
    pos = f"list_position(header, '{header_name}')"
    return f"CASE WHEN {pos} IS NOT NULL THEN fields[{pos}] END"


def _typed(header_name: str, kind: str) -> tuple[str, str]:
    tok = _field(header_name)
    if kind == "time":
        h, m, s = (f"TRY_CAST(regexp_extract({tok}, '{TIME_OF_DAY}', {i}) AS INTEGER)" for i in (1, 2, 3))
        ok = f"(regexp_matches({tok}, '{TIME_OF_DAY}') AND {h} < 24 AND {m} < 60 AND {s} < 60)"
        value = f"CASE WHEN {ok} THEN {h} * 3600 + {m} * 60 + {s} END"
    elif kind == "string":
        value = tok
    elif kind == "double":
        value = f"CASE WHEN regexp_matches({tok}, '{_DEC}') THEN TRY_CAST({tok} AS DOUBLE) END"
    else:
        sql_type = {"bigint": "BIGINT", "int": "INTEGER"}[kind]
        value = f"CASE WHEN regexp_matches({tok}, '{_INT}') THEN TRY_CAST({tok} AS {sql_type}) END"
    return value, f"({tok} IS NULL OR ({value}) IS NOT NULL)"


def parse_sql(table: str, separator: str) -> str:
    """Samples and quarantine reasons of one monitor line table, as ``checked`` rows."""
    values = [(_typed(h, k)[0], c) for h, c, k in FIELDS]
    oks = " AND ".join(_typed(h, k)[1] for h, _, k in FIELDS)
    name = r"regexp_extract(file_name, '([^/]*)$', 1)"
    return f"""
    stripped_{table} AS (
        SELECT file_name, line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS text FROM {table}),
    headers_{table} AS (
        SELECT file_name, regexp_split_to_array(text, '{separator}') AS header FROM stripped_{table} WHERE line_no = 1),
    body_{table} AS (
        SELECT s.file_name, s.line_no, s.line, h.header,
               list_transform(regexp_split_to_array(s.text, '{separator}'), lambda t: trim(t)) AS fields,
               {name} AS base
        FROM stripped_{table} s LEFT JOIN headers_{table} h USING (file_name)
        WHERE s.line_no > 1 AND s.text <> '' AND NOT starts_with(s.text, '#')),
    checked_{table} AS (
        SELECT file_name, line_no, line,
               CASE WHEN regexp_matches(base, '{LOG_NAME}')
                    THEN regexp_extract(base, '{LOG_NAME}', 1) || regexp_extract(base, '{LOG_NAME}', 4) END AS run,
               CASE WHEN regexp_matches(base, '{LOG_NAME}')
                    THEN CASE WHEN regexp_extract(base, '{LOG_NAME}', 2) <> '' THEN 'master' ELSE 'worker' END END AS role,
               CASE WHEN regexp_matches(base, '{LOG_NAME}')
                    THEN CAST(regexp_extract(base, '{LOG_NAME}', 3) AS INTEGER) END AS node,
               CASE WHEN NOT regexp_matches(base, '{LOG_NAME}') THEN 'bad_name'
                    WHEN header IS NULL OR len(fields) <> len(header) THEN 'width'
                    WHEN NOT ({oks}) THEN 'bad_value' END AS reason,
               {", ".join(f"{v} AS {c}" for v, c in values)}
        FROM body_{table}),
    samples_{table} AS (
        SELECT file_name, line_no, run, role, node,
               row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS sample_idx,
               {", ".join(c for _, c in values)}
        FROM checked_{table} WHERE reason IS NULL)"""


_SAMPLE_COLS = ", ".join(["file_name", "line_no", "run", "role", "node", "sample_idx"] + [c for _, c, _ in FIELDS])

SAMPLES_CTE = (
    parse_sql("monitor_text", r"\s+")
    + ","
    + parse_sql("monitor_csv", ",")
    + f""",
    samples AS (SELECT {_SAMPLE_COLS} FROM samples_monitor_text
                UNION ALL SELECT {_SAMPLE_COLS} FROM samples_monitor_csv),
    series AS (
        SELECT file_name, run, role, node, sample_idx, metric, value FROM samples
        UNPIVOT INCLUDE NULLS (value FOR metric IN (cpu_pct, mem_pct, kb_rd_s, kb_wr_s)))"""
)

MONITOR_TEXT_TO_CSV_SQL = f"WITH {SAMPLES_CTE} SELECT {_SAMPLE_COLS} FROM samples_monitor_text"
MONITOR_CSV_LOAD_SQL = f"WITH {SAMPLES_CTE} SELECT {_SAMPLE_COLS} FROM samples_monitor_csv"

MONITOR_QUARANTINE_SQL = f"""WITH {SAMPLES_CTE}
SELECT file_name, line_no, line, reason FROM checked_monitor_text WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, reason FROM checked_monitor_csv WHERE reason IS NOT NULL"""

RESOURCE_CHART_SERIES_SQL = f"WITH {SAMPLES_CTE} SELECT * FROM series"

LOG_SUMMARY_SQL = f"""WITH {SAMPLES_CTE}
SELECT file_name, run, role, node, count(*) AS samples,
       CAST((arg_max(second_of_day, sample_idx) - arg_min(second_of_day, sample_idx) + 86400) % 86400 AS INTEGER) AS span_s,
       avg(cpu_pct) AS mean_cpu, max(cpu_pct) AS peak_cpu, avg(mem_pct) AS mean_mem, max(mem_pct) AS peak_mem,
       avg(kb_rd_s) AS mean_rd, max(kb_rd_s) AS peak_rd, avg(kb_wr_s) AS mean_wr, max(kb_wr_s) AS peak_wr
FROM samples GROUP BY ALL"""

_PREV = """paired AS (
    SELECT s.*, p.second_of_day AS prev_sod, (s.second_of_day - p.second_of_day + 86400) % 86400 AS d
    FROM samples s JOIN samples p ON p.file_name = s.file_name AND p.sample_idx = s.sample_idx - 1)"""

SAMPLE_GAPS_SQL = f"""WITH {SAMPLES_CTE}, {_PREV}
SELECT file_name, sample_idx, run, role, node, second_of_day, CAST(d - 1 AS INTEGER) AS missing_s
FROM paired WHERE d >= 2 AND d < 43200"""

OUT_OF_ORDER_SAMPLES_SQL = f"""WITH {SAMPLES_CTE}, {_PREV}
SELECT file_name, sample_idx, second_of_day, CAST(86400 - d AS INTEGER) AS back_s FROM paired WHERE d >= 43200"""

CLUSTER_LOAD_PER_SECOND_SQL = f"""WITH {SAMPLES_CTE}
SELECT run, sample_idx, count(*) AS workers, sum(cpu_pct) AS cpu_sum, sum(mem_pct) AS mem_sum, sum(kb_rd_s) AS rd_sum, sum(kb_wr_s) AS wr_sum
FROM samples WHERE role = 'worker' GROUP BY ALL"""

RSS_GROWTH_TREND_SQL = f"""WITH {SAMPLES_CTE}
SELECT file_name, count(*) AS samples, arg_min(rss, sample_idx) AS rss_first, arg_max(rss, sample_idx) AS rss_last,
       regr_slope(CAST(rss AS DOUBLE), CAST(sample_idx AS DOUBLE)) AS slope_kb
FROM samples WHERE rss IS NOT NULL GROUP BY file_name"""

_SETTING = """run_setting AS (
    SELECT r.run, arg_max(s.setting, length(s.setting)) AS setting
    FROM (SELECT DISTINCT run FROM {src} WHERE run IS NOT NULL) r
    JOIN run_settings s ON starts_with(r.run, s.setting || '_') GROUP BY r.run)"""

RUN_RESOURCE_COMPARISON_SQL = f"""WITH {SAMPLES_CTE}, {_SETTING.format(src="series")}
SELECT rs.setting, st.framework, st.executor_memory_mb, role, node, metric,
       count(DISTINCT s.run) AS runs, count(value) AS samples, avg(value) AS mean_value, max(value) AS peak_value
FROM series s LEFT JOIN run_setting rs USING (run) LEFT JOIN run_settings st ON st.setting = rs.setting
GROUP BY ALL"""

TIMING_ROUNDS_SQL = r"""
WITH t AS (
    SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM timing_lines),
f AS (SELECT *, string_split(text, chr(9)) AS parts FROM t WHERE text <> ''),
v AS (
    SELECT file_name, line_no, text,
           CASE WHEN regexp_matches(parts[1], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(parts[1], '%Y-%m-%d %H:%M:%S') END AS started_at,
           CASE WHEN regexp_matches(parts[2], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(parts[2], '%Y-%m-%d %H:%M:%S') END AS ended_at,
           CASE WHEN regexp_matches(parts[3], '^\d+$') THEN TRY_CAST(parts[3] AS BIGINT) END AS elapsed_ms
    FROM f WHERE len(parts) = 3),
ok AS (SELECT * FROM v WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND elapsed_ms IS NOT NULL),
firsts AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY file_name, text ORDER BY line_no) = 1)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS round_no,
       regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.tsv$', '') AS run,
       line_no, started_at, ended_at, elapsed_ms
FROM firsts"""

STRAGGLER_ROUNDS_SQL = f"""WITH r AS ({TIMING_ROUNDS_SQL}),
m AS (SELECT file_name, quantile_disc(elapsed_ms, 0.5) AS median_ms FROM r GROUP BY file_name)
SELECT file_name, round_no, run, elapsed_ms, median_ms, elapsed_ms / median_ms AS ratio
FROM r JOIN m USING (file_name) WHERE elapsed_ms > 2 * median_ms"""

TIMING_CLOCK_MISMATCH_SQL = f"""WITH r AS ({TIMING_ROUNDS_SQL}),
c AS (SELECT *, CAST(epoch_ms(ended_at) - epoch_ms(started_at) AS BIGINT) AS clock_ms FROM r)
SELECT file_name, round_no, elapsed_ms, clock_ms, elapsed_ms - clock_ms AS diff_ms
FROM c WHERE abs(elapsed_ms - clock_ms) > 1000 OR ended_at < started_at"""

TIMING_BY_SETTING_SQL = f"""WITH r AS ({TIMING_ROUNDS_SQL}), {_SETTING.format(src="r")},
g AS (
    SELECT rs.setting, count(DISTINCT r.run) AS runs, count(*) AS rounds, avg(elapsed_ms) AS mean_ms,
           max(elapsed_ms) AS p_max_ms
    FROM r LEFT JOIN run_setting rs USING (run) GROUP BY rs.setting)
SELECT *, (SELECT mean_ms FROM g WHERE setting = 'hadoop_512M') / mean_ms AS speedup FROM g"""
