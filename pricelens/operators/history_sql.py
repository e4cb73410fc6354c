"""Reference SQL (DuckDB dialect) for the weekly history analyses, over raw_listings.

The history holds each run date cleaned on its own: the keep-first
deduplication is partitioned by run date as well.
"""

from pricelens.operators.clean_sql import PREPARED, SCAN, _clean_cte

_P = "precio_equivalente_750ml_crc"

_DATED_USABLE = """usable AS (
  SELECT * FROM prepared
  WHERE fecha_extraccion IS NOT NULL AND producto_normalizado IS NOT NULL
    AND precio_final_crc IS NOT NULL AND presentacion_ml IS NOT NULL AND precio_final_crc > 0)"""

WITH_HISTORY = (
    f"WITH {SCAN},\n{PREPARED},\n{_DATED_USABLE},\n"
    + _clean_cte("history", "fecha_extraccion")
    + "\n"
)

LISTING_SNAPSHOT_MERGE = (
    WITH_HISTORY
    + """SELECT seq, fecha_extraccion, retailer, categoria, producto, precio_final_crc,
  producto_normalizado, retailer_normalizado, presentacion_ml, precio_equivalente_750ml_crc, segmento_precio
FROM history"""
)

DAILY_CATEGORY_PRICE_INDEX = (
    WITH_HISTORY
    + f"""SELECT fecha_extraccion, retailer, categoria, CAST(count(*) AS BIGINT) AS productos,
  round_even(CAST(sum(CAST(round({_P} * 100) AS BIGINT)) AS DOUBLE) / NULLIF(count({_P}), 0), 0) / 100
    AS precio_promedio_750ml_crc,
  min({_P}) AS precio_min_750ml_crc, max({_P}) AS precio_max_750ml_crc
FROM history WHERE retailer IS NOT NULL AND categoria IS NOT NULL GROUP BY ALL"""
)

TOP_CHEAPEST_PER_CATEGORY = (
    WITH_HISTORY
    + f"""SELECT fecha_extraccion, categoria, rank, seq, retailer, producto, {_P} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY fecha_extraccion, categoria ORDER BY {_P}, seq) AS INTEGER) AS rank
  FROM history WHERE categoria IS NOT NULL AND {_P} IS NOT NULL) WHERE rank <= 10"""
)

CROSS_RETAILER_PRICE_GAP = (
    WITH_HISTORY
    + f""", r AS (SELECT fecha_extraccion, producto_normalizado, retailer_normalizado,
                 min({_P}) AS lo, max({_P}) AS hi
          FROM history WHERE {_P} IS NOT NULL AND retailer_normalizado IS NOT NULL GROUP BY ALL)
SELECT fecha_extraccion, producto_normalizado, CAST(count(*) AS BIGINT) AS retailers,
  min(lo) AS min_price, max(hi) AS max_price, max(hi) - min(lo) AS gap,
  arg_min(retailer_normalizado, (lo, retailer_normalizado)) AS cheapest_retailer
FROM r GROUP BY ALL HAVING count(*) >= 2"""
)

PRICE_CHANGE_EVENTS = (
    WITH_HISTORY
    + """, d AS (SELECT retailer_normalizado, producto_normalizado, fecha_extraccion, min(precio_final_crc) AS price
          FROM history WHERE retailer_normalizado IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(fecha_extraccion) OVER w AS prev_fecha, lag(price) OVER w AS prev_price FROM d
      WINDOW w AS (PARTITION BY retailer_normalizado, producto_normalizado ORDER BY fecha_extraccion))
SELECT retailer_normalizado, producto_normalizado, fecha_extraccion, prev_fecha, prev_price, price,
  (price - prev_price) / prev_price * 100.0 AS change_pct
FROM l WHERE prev_fecha IS NOT NULL AND price <> prev_price"""
)

NEW_AND_DELISTED_PRODUCTS = (
    WITH_HISTORY
    + """, p AS (SELECT DISTINCT retailer_normalizado, fecha_extraccion, producto_normalizado FROM history
          WHERE retailer_normalizado IS NOT NULL),
runs AS (SELECT DISTINCT retailer_normalizado, fecha_extraccion FROM p),
steps AS (SELECT retailer_normalizado, fecha_extraccion AS d,
            lag(fecha_extraccion) OVER (PARTITION BY retailer_normalizado ORDER BY fecha_extraccion) AS prev
          FROM runs)
SELECT s.retailer_normalizado, s.d AS fecha_extraccion, cur.producto_normalizado, 'new' AS change
FROM steps s JOIN p cur ON cur.retailer_normalizado = s.retailer_normalizado AND cur.fecha_extraccion = s.d
WHERE s.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p o WHERE o.retailer_normalizado = s.retailer_normalizado AND o.fecha_extraccion = s.prev
    AND o.producto_normalizado = cur.producto_normalizado)
UNION ALL
SELECT s.retailer_normalizado, s.d, old.producto_normalizado, 'delisted'
FROM steps s JOIN p old ON old.retailer_normalizado = s.retailer_normalizado AND old.fecha_extraccion = s.prev
WHERE s.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p c WHERE c.retailer_normalizado = s.retailer_normalizado AND c.fecha_extraccion = s.d
    AND c.producto_normalizado = old.producto_normalizado)"""
)

RETAILER_PRICE_INDEX = (
    WITH_HISTORY
    + f""", r AS (SELECT fecha_extraccion, producto_normalizado, retailer_normalizado, min({_P}) AS price
          FROM history WHERE {_P} IS NOT NULL AND retailer_normalizado IS NOT NULL GROUP BY ALL),
m AS (SELECT fecha_extraccion, producto_normalizado, count(*) AS retailers, median(price) AS median_price
      FROM r GROUP BY ALL HAVING count(*) >= 2 AND median(price) > 0)
SELECT r.fecha_extraccion, r.retailer_normalizado, CAST(count(*) AS BIGINT) AS shared_products,
  avg(r.price / m.median_price) AS price_index
FROM r JOIN m USING (fecha_extraccion, producto_normalizado) GROUP BY ALL"""
)

CATEGORY_PRICE_TREND = (
    WITH_HISTORY
    + f""", medians AS (
  SELECT fecha_extraccion, categoria, round_even(median(round({_P} * 100)), 0) / 100 AS median_price
  FROM history WHERE categoria IS NOT NULL AND {_P} IS NOT NULL GROUP BY ALL)
SELECT m.fecha_extraccion, m.categoria, m.median_price, p.median_price AS prev_median,
  (m.median_price - p.median_price) / NULLIF(p.median_price, 0) * 100 AS change_pct
FROM medians m LEFT JOIN medians p ON p.categoria = m.categoria AND p.fecha_extraccion = m.fecha_extraccion - 7"""
)
