"""Reference SQL for the site-graph diagnostics, over views ``site_pages`` and ``site_links``."""

from __future__ import annotations

_LINKS = """links AS (
    SELECT src_page, dst_page, attr, found_at, ingested_at FROM (
        SELECT DISTINCT src_page, dst_page, attr, found_at, ingested_at FROM site_links
    ) WHERE dst_page IS NOT NULL)"""

PAGE_OUT_DEGREES_SQL = f"""
WITH {_LINKS}
SELECT p.page_id,
       CAST(count(l.src_page) AS BIGINT) AS out_degree,
       CAST(count(DISTINCT l.dst_page) AS BIGINT) AS distinct_targets,
       CAST(coalesce(sum(CASE WHEN l.dst_page = l.src_page THEN 1 ELSE 0 END), 0) AS BIGINT) AS self_links
FROM site_pages p LEFT JOIN links l ON l.src_page = p.page_id
GROUP BY p.page_id"""

PAGE_IN_DEGREES_SQL = f"""
WITH {_LINKS}
SELECT p.page_id,
       CAST(count(l.dst_page) AS BIGINT) AS in_degree,
       CAST(count(DISTINCT l.src_page) AS BIGINT) AS distinct_sources
FROM site_pages p LEFT JOIN links l ON l.dst_page = p.page_id
GROUP BY p.page_id"""

UNDECLARED_SITE_TARGETS_SQL = f"""
WITH {_LINKS}
SELECT dst_page AS page_id, CAST(count(*) AS BIGINT) AS links_in,
       CAST(count(DISTINCT src_page) AS BIGINT) AS distinct_sources, min(found_at) AS first_found
FROM links WHERE dst_page NOT IN (SELECT page_id FROM site_pages)
GROUP BY dst_page"""

GRAPH_PROFILE_SQL = """
WITH dedup AS (SELECT DISTINCT src_page, dst_page, attr, found_at, ingested_at FROM site_links),
links AS (SELECT * FROM dedup WHERE dst_page IS NOT NULL)
SELECT
  (SELECT count(*) FROM site_pages) AS pages,
  (SELECT count(*) FROM site_links) AS raw_rows,
  (SELECT count(*) FROM site_links) - (SELECT count(*) FROM dedup) AS redelivered_rows,
  (SELECT count(*) FROM links) AS links,
  (SELECT count(*) FROM dedup WHERE dst_page IS NULL) AS unresolved_links,
  (SELECT count(*) FROM links WHERE src_page = dst_page) AS self_links,
  (SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT src_page, dst_page FROM links)) AS repeated_links,
  (SELECT count(*) FROM site_pages WHERE page_id NOT IN (SELECT src_page FROM links)) AS no_out_links,
  (SELECT count(*) FROM site_pages WHERE page_id NOT IN (SELECT dst_page FROM links)) AS no_in_links,
  (SELECT count(DISTINCT dst_page) FROM links WHERE dst_page NOT IN (SELECT page_id FROM site_pages)) AS undeclared_targets,
  (SELECT count(DISTINCT src_page) FROM links WHERE src_page NOT IN (SELECT page_id FROM site_pages)) AS undeclared_sources"""

DANGLING_PAGES_SQL = f"""
WITH {_LINKS}
SELECT p.page_id, p.host, CAST((SELECT count(*) FROM links l WHERE l.dst_page = p.page_id) AS BIGINT) AS in_degree
FROM site_pages p WHERE p.page_id NOT IN (SELECT src_page FROM links)"""

ORPHAN_PAGES_SQL = f"""
WITH {_LINKS}
SELECT p.page_id, p.host, CAST((SELECT count(*) FROM links l WHERE l.src_page = p.page_id) AS BIGINT) AS out_degree
FROM site_pages p WHERE p.page_id NOT IN (SELECT dst_page FROM links)"""

REPEATED_LINKS_SQL = f"""
WITH {_LINKS}
SELECT src_page, dst_page, CAST(count(*) AS BIGINT) AS occurrences, min(found_at) AS first_found, max(found_at) AS last_found
FROM links GROUP BY src_page, dst_page HAVING count(*) >= 2"""

REDELIVERED_LINK_ROWS_SQL = """
SELECT src_page, dst_page, attr, found_at, ingested_at, CAST(count(*) AS BIGINT) AS copies
FROM site_links GROUP BY ALL HAVING count(*) >= 2"""

DEGREE_HISTOGRAM_SQL = f"""
WITH degrees AS (
    SELECT 'out' AS direction, out_degree AS degree FROM ({PAGE_OUT_DEGREES_SQL})
    UNION ALL
    SELECT 'in', in_degree FROM ({PAGE_IN_DEGREES_SQL}))
SELECT direction,
       CAST(CASE WHEN degree = 0 THEN 0 ELSE floor(log2(degree)) + 1 END AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS pages, min(degree) AS min_degree, max(degree) AS max_degree,
       CAST(sum(degree) AS BIGINT) AS links
FROM degrees GROUP BY ALL"""

TOP_IN_DEGREE_HUBS_SQL = f"""
WITH {_LINKS},
counts AS (SELECT dst_page AS page_id, count(*) AS links_in FROM links GROUP BY dst_page)
SELECT CAST(row_number() OVER (ORDER BY links_in DESC, page_id) AS INTEGER) AS position,
       page_id, CAST(links_in AS BIGINT) AS links_in,
       page_id IN (SELECT page_id FROM site_pages) AS declared,
       links_in / (SELECT count(*) FROM links) AS share
FROM counts ORDER BY position LIMIT 20"""

HOST_LINK_COUNTS_SQL = f"""
WITH {_LINKS}
SELECT s.host AS src_host, d.host AS dst_host, CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT (l.src_page, l.dst_page)) AS BIGINT) AS distinct_pairs
FROM links l JOIN site_pages s ON s.page_id = l.src_page JOIN site_pages d ON d.page_id = l.dst_page
GROUP BY ALL"""

LATE_LINK_ARRIVALS_SQL = """
WITH d AS (
    SELECT CAST(timezone('UTC', found_at) AS DATE) AS found_date,
           epoch_us(ingested_at) - epoch_us(found_at) AS delay_us
    FROM site_links)
SELECT found_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN delay_us > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(max(floor(delay_us / 1000000)) AS BIGINT) AS max_delay_s,
       CAST(quantile_disc(floor(delay_us / 1000000), 0.5) AS BIGINT) AS median_delay_s
FROM d GROUP BY found_date"""
