"""Reference SQL (DuckDB dialect) for catalog and page facts, over retail_catalog and collected_pages."""

from pricelens.defaults import RENDERED_HOST_MARKERS

_RENDERED = " OR ".join(f"contains(lower(url), '{m.lower()}')" for m in RENDERED_HOST_MARKERS)

SOURCES = """sources AS (
  SELECT retailer_id, CAST(pos AS INTEGER) AS cat_pos, retailer, cat.name AS category, cat.url AS url
  FROM (SELECT retailer_id, retailer, unnest(categories) AS cat, generate_subscripts(categories, 1) AS pos
        FROM retail_catalog WHERE COALESCE(enabled, true)))"""

PAGES = f"""pages AS (
  SELECT DISTINCT page_id, url, fetched_at, status, html IS NULL AS no_html,
    rendered_text IS NULL AS no_rendered, CASE WHEN {_RENDERED} THEN 'rendered' ELSE 'static' END AS route
  FROM collected_pages),
facts AS (
  SELECT *, CASE
    WHEN route = 'rendered' THEN CASE WHEN no_rendered THEN 'no rendered text' END
    WHEN status IS NULL THEN 'status unknown'
    WHEN status >= 400 THEN 'status ' || CAST(status AS VARCHAR)
    WHEN no_html THEN 'no html' END AS reason
  FROM pages)"""

SOURCE_CATALOG = f"WITH {SOURCES} SELECT * FROM sources"

ROUTE_PAGES = f"WITH {PAGES} SELECT page_id, url, route FROM pages"

PAGE_SCAN = f"""WITH {SOURCES}, {PAGES}
SELECT s.retailer_id, s.cat_pos, f.page_id, s.retailer, s.category, s.url, f.fetched_at,
  f.route = 'rendered' AS rendered
FROM sources s JOIN facts f ON s.url = f.url WHERE f.reason IS NULL"""

FAILED_PAGE_REPORT = f"""WITH {SOURCES}, {PAGES},
failed AS (SELECT DISTINCT s.retailer_id, f.page_id, CAST(timezone('UTC', f.fetched_at) AS DATE) AS fetched_on, f.reason
           FROM sources s JOIN facts f ON s.url = f.url WHERE f.reason IS NOT NULL)
SELECT retailer_id, fetched_on, reason, CAST(count(*) AS BIGINT) AS pages FROM failed GROUP BY ALL"""

ORPHAN_PAGES = f"""WITH {SOURCES}, {PAGES},
disabled AS (SELECT DISTINCT cat.url AS url FROM (
  SELECT unnest(categories) AS cat FROM retail_catalog WHERE enabled = false) WHERE cat.url IS NOT NULL)
SELECT page_id, url, fetched_at,
  CASE WHEN url IN (SELECT url FROM disabled) THEN 'disabled_retailer' ELSE 'not_in_catalog' END AS reason
FROM pages WHERE url NOT IN (SELECT url FROM sources WHERE url IS NOT NULL)"""
