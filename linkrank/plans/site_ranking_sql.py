"""Reference SQL for the site-table ranking queries, unrolled one CTE per round.

The statements run on any engine with CTEs over the views ``site_pages`` and
``site_links``; tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

ROUNDS = 20
DAMPING = 0.85

_HEAD = f"""
links AS MATERIALIZED (
    SELECT src_page, dst_page FROM (
        SELECT DISTINCT src_page, dst_page, attr, found_at, ingested_at FROM site_links
    ) WHERE dst_page IS NOT NULL),
degree AS MATERIALIZED (SELECT src_page, CAST(count(*) AS DOUBLE) AS out_degree FROM links GROUP BY src_page),
params AS (SELECT CAST(count(*) AS DOUBLE) AS n, CAST({DAMPING} AS DOUBLE) AS d FROM site_pages)"""


def _shares(prev: str) -> str:
    return (
        f"SELECT l.dst_page AS id, sum(r.rank / g.out_degree) AS inflow "
        f"FROM links l JOIN {prev} r ON l.src_page = r.page_id "
        f"JOIN degree g ON g.src_page = l.src_page GROUP BY l.dst_page"
    )


def retain_rounds_sql(rounds: int = ROUNDS, start: str = "uniform", links_filter: str = "") -> str:
    """Retaining ranks after ``rounds`` rounds: every site_pages page keeps a rank."""
    if start == "uniform":
        r0 = "SELECT page_id, 1.0 / (SELECT n FROM params) AS rank FROM site_pages"
    else:
        r0 = "SELECT page_id, coalesce(start_rank, 1.0 / (SELECT n FROM params)) AS rank FROM site_pages"
    head = _HEAD.replace("FROM site_links", f"FROM site_links {links_filter}")
    ctes = [head, f"r0 AS MATERIALIZED ({r0})"]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS MATERIALIZED (SELECT p.page_id, "
            f"(1 - (SELECT d FROM params)) / (SELECT n FROM params) "
            f"+ (SELECT d FROM params) * coalesce(s.inflow, 0) AS rank "
            f"FROM site_pages p LEFT JOIN ({_shares(f'r{i - 1}')}) s ON s.id = p.page_id)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT page_id, rank FROM r{rounds}"


def prune_rounds_sql(rounds: int = ROUNDS) -> str:
    """Pruning ranks after ``rounds`` rounds: the rank set is the ids that received a share."""
    ctes = [_HEAD, "r0 AS MATERIALIZED (SELECT page_id, 1.0 / (SELECT n FROM params) AS rank FROM site_pages)"]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS MATERIALIZED (SELECT s.id AS page_id, "
            f"(1 - (SELECT d FROM params)) / (SELECT n FROM params) "
            f"+ (SELECT d FROM params) * s.inflow AS rank FROM ({_shares(f'r{i - 1}')}) s)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT page_id, rank FROM r{rounds}"


TABLE_RANK_RETAIN_SQL = retain_rounds_sql()
TABLE_RANK_PRUNE_SQL = prune_rounds_sql()
TABLE_RANK_FROM_PRIOR_SQL = retain_rounds_sql(start="prior")

TOP_RANKED_PAGES_SQL = f"""
WITH ranks AS ({TABLE_RANK_RETAIN_SQL})
SELECT CAST(row_number() OVER (ORDER BY r.rank DESC, r.page_id) AS INTEGER) AS position,
       r.page_id, p.url, r.rank
FROM ranks r JOIN site_pages p USING (page_id)
ORDER BY position LIMIT 20"""

HOST_RANK_TOTALS_SQL = f"""
WITH ranks AS ({TABLE_RANK_RETAIN_SQL})
SELECT p.host, count(*) AS pages, sum(r.rank) AS rank_sum, max(r.rank) AS rank_max
FROM ranks r JOIN site_pages p USING (page_id) GROUP BY p.host"""
