"""Reference SQL for the adjacency-text jobs over the view ``crawl_text`` (DuckDB dialect)."""

from __future__ import annotations

from linkrank.functions.text import DECIMAL_TOKEN

ROUNDS = 20
DAMPING = 0.85

CHECKED_CTE = f"""
s AS (SELECT file_name, line_no, line, rtrim(line, ' ') AS text FROM crawl_text),
c AS (
    SELECT *, string_split(text, ' ') AS tokens,
           CASE WHEN text = '' THEN 'blank'
                WHEN contains(text, chr(9)) THEN 'tab'
                WHEN contains(text, '  ') THEN 'double_space'
                WHEN len(string_split(text, ' ')) < 2 THEN 'too_few_tokens'
                WHEN NOT coalesce(regexp_matches(string_split(text, ' ')[2], '{DECIMAL_TOKEN}')
                                  AND isfinite(TRY_CAST(string_split(text, ' ')[2] AS DOUBLE)), false)
                     THEN 'bad_rank' END AS reason
    FROM s),
cand AS (SELECT *, tokens[1] AS page_id FROM c WHERE reason IS NULL),
per_id AS (SELECT page_id, min(text) AS lo, max(text) AS hi FROM cand GROUP BY page_id),
pages AS (
    SELECT page_id, CAST(string_split(lo, ' ')[2] AS DOUBLE) AS rank,
           [{{'dst': t[i], 'attr': t[i + 1]}} FOR i IN range(3, len(t) + 1, 2)] AS links
    FROM (SELECT page_id, lo, string_split(lo, ' ') AS t FROM per_id WHERE lo = hi)),
edges AS (
    SELECT page_id AS src, l.dst AS dst, l.attr AS attr, CAST(len(links) AS BIGINT) AS out_degree
    FROM (SELECT page_id, links, unnest(links) AS l FROM pages))"""

PARSE_ADJACENCY_TEXT_SQL = f"WITH {CHECKED_CTE} SELECT page_id, rank, links FROM pages"

ADJACENCY_QUARANTINE_SQL = f"""WITH {CHECKED_CTE}
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, 'duplicate_id' FROM cand
WHERE page_id IN (SELECT page_id FROM per_id WHERE lo <> hi)"""

ADJACENCY_EDGE_LIST_SQL = f"WITH {CHECKED_CTE} SELECT src, dst, attr, out_degree FROM edges"

UNDECLARED_TEXT_TARGETS_SQL = f"""WITH {CHECKED_CTE}
SELECT dst AS target, count(*) AS links_in, count(DISTINCT src) AS referring_pages
FROM edges WHERE dst NOT IN (SELECT page_id FROM pages) GROUP BY dst"""

DUPLICATE_PAGE_RECORDS_SQL = f"""WITH {CHECKED_CTE}
SELECT page_id, count(*) AS lines, count(DISTINCT text) AS distinct_records,
       count(DISTINCT text) > 1 AS conflicting, list_sort(list(DISTINCT file_name)) AS files
FROM cand GROUP BY page_id HAVING count(*) >= 2"""

TEXT_GRAPH_PROFILE_SQL = f"""WITH {CHECKED_CTE},
q AS ({ADJACENCY_QUARANTINE_SQL.split(CHECKED_CTE, 1)[1]})
SELECT (SELECT count(*) FROM crawl_text) AS lines,
       (SELECT count(*) FROM pages) AS pages,
       (SELECT coalesce(sum(len(links)), 0) FROM pages) AS links,
       (SELECT count(*) FROM pages WHERE len(links) = 0) AS no_out_links,
       (SELECT count(*) FROM pages WHERE page_id NOT IN (SELECT dst FROM edges)) AS no_in_links,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
       (SELECT count(DISTINCT dst) FROM edges WHERE dst NOT IN (SELECT page_id FROM pages)) AS undeclared_targets,
       {", ".join(f"(SELECT count(*) FROM q WHERE reason = '{r}') AS rejected_{r}" for r in
                  ["blank", "tab", "double_space", "too_few_tokens", "bad_rank", "duplicate_id"])}"""


def text_rounds_sql(mode: str, rounds: int = ROUNDS) -> str:
    """Ranks after ``rounds`` rounds from the pages' rank tokens, in ``prune`` or ``retain`` mode."""
    ctes = [
        CHECKED_CTE,
        f"params AS (SELECT CAST(count(*) AS DOUBLE) AS n, CAST({DAMPING} AS DOUBLE) AS d FROM pages)",
        "r0 AS MATERIALIZED (SELECT page_id, rank FROM pages)",
    ]
    for i in range(1, rounds + 1):
        shares = (
            f"SELECT e.dst AS id, sum(r.rank / e.out_degree) AS inflow "
            f"FROM edges e JOIN r{i - 1} r ON e.src = r.page_id GROUP BY e.dst"
        )
        base = "(1 - (SELECT d FROM params)) / (SELECT n FROM params)"
        if mode == "prune":
            body = f"SELECT s.id AS page_id, {base} + (SELECT d FROM params) * s.inflow AS rank FROM ({shares}) s"
        else:
            body = (
                f"SELECT p.page_id, {base} + (SELECT d FROM params) * coalesce(s.inflow, 0) AS rank "
                f"FROM pages p LEFT JOIN ({shares}) s ON s.id = p.page_id"
            )
        ctes.append(f"r{i} AS MATERIALIZED ({body})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT page_id, rank FROM r{rounds}"


TEXT_RANK_PRUNE_JOB_SQL = text_rounds_sql("prune")
TEXT_RANK_RETAIN_JOB_SQL = text_rounds_sql("retain")
