"""Reference SQL (DuckDB dialect) for the reports, over raw_listings and retail_catalog."""

from pricelens.defaults import HISTOGRAM_BINS, NO_DATA_LABEL
from pricelens.operators.clean_sql import WITH_CLEAN, WITH_PREPARED

_P = "precio_equivalente_750ml_crc"
_CENTS = f"CAST(round({_P} * 100) AS BIGINT)"

RETAILER_CATEGORY_SUMMARY = (
    WITH_CLEAN
    + f"""SELECT retailer, categoria, CAST(count(producto) AS BIGINT) AS productos,
  round_even(CAST(sum({_CENTS}) AS DOUBLE) / NULLIF(count({_P}), 0), 0) / 100 AS precio_promedio_750ml_crc,
  min({_P}) AS precio_min_750ml_crc, max({_P}) AS precio_max_750ml_crc
FROM clean WHERE retailer IS NOT NULL AND categoria IS NOT NULL GROUP BY retailer, categoria"""
)

QUALITY_REPORT = (
    WITH_CLEAN
    + f""", r AS (SELECT CAST(count(*) AS DOUBLE) AS filas_raw,
               CAST(count(*) FILTER (WHERE precio_final_crc IS NULL) AS DOUBLE) AS faltantes FROM prepared),
c AS (SELECT CAST(count(*) AS DOUBLE) AS filas_clean,
             CAST(count(DISTINCT retailer) AS DOUBLE) AS retailers,
             CAST(count(DISTINCT categoria) AS DOUBLE) AS categorias,
             min({_P}) AS mn, max({_P}) AS mx,
             round_even(CAST(sum({_CENTS}) AS DOUBLE) / NULLIF(count({_P}), 0), 0) / 100 AS mean,
             round_even(quantile_cont(CAST({_CENTS} AS DOUBLE), 0.5), 0) / 100 AS median
      FROM clean)
SELECT metrica, valor FROM (
  SELECT 1 AS k, 'filas_raw' AS metrica, filas_raw AS valor FROM r
  UNION ALL SELECT 2, 'filas_clean', filas_clean FROM c
  UNION ALL SELECT 3, 'faltantes_precio_final_raw', faltantes FROM r
  UNION ALL SELECT 4, 'retailers', retailers FROM c
  UNION ALL SELECT 5, 'categorias', categorias FROM c
  UNION ALL SELECT 6, 'precio_min_750ml', mn FROM c
  UNION ALL SELECT 7, 'precio_promedio_750ml', mean FROM c
  UNION ALL SELECT 8, 'precio_mediana_750ml', median FROM c
  UNION ALL SELECT 9, 'precio_max_750ml', mx FROM c) ORDER BY k"""
)

_CHART = f"chart AS (SELECT seq, retailer, {_P} FROM clean WHERE retailer IS NOT NULL AND {_P} > 0)"
_MEANS = (
    f"means AS (SELECT retailer, CAST(sum({_CENTS}) AS DOUBLE) / CAST(count(*) * 100 AS DOUBLE) AS {_P} "
    "FROM chart GROUP BY retailer)"
)

CHARTABLE_PRICES = WITH_CLEAN + f", {_CHART} SELECT * FROM chart"

RETAILER_MEAN_PRICE = WITH_CLEAN + f", {_CHART}, {_MEANS} SELECT * FROM means"

RETAILER_COVERAGE = (
    WITH_CLEAN
    + f""", {_CHART}, {_MEANS}
SELECT e.retailer_id, e.retailer, m.{_P}, COALESCE(m.{_P}, 0.0) AS plot_value,
  CASE WHEN m.{_P} IS NULL THEN '{NO_DATA_LABEL}' END AS label
FROM retail_catalog e LEFT JOIN means m ON e.retailer = m.retailer
WHERE COALESCE(e.enabled, true)"""
)

_BIN = " + ".join(
    f"CASE WHEN v >= lo + {float(i)} * w THEN 1 ELSE 0 END" for i in range(1, HISTOGRAM_BINS)
)

PRICE_HISTOGRAM = (
    WITH_CLEAN
    + f""", {_CHART},
b0 AS (SELECT min({_P}) AS lo0, max({_P}) AS hi0 FROM chart),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bw AS (SELECT lo, hi, (hi - lo) / {float(HISTOGRAM_BINS)} AS w FROM b),
binned AS (SELECT ({_BIN}) AS bin FROM (SELECT {_P} AS v FROM chart), bw),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + CAST(s.bin AS DOUBLE) * w AS lower,
  CASE WHEN s.bin = {HISTOGRAM_BINS - 1} THEN hi ELSE lo + CAST(s.bin + 1 AS DOUBLE) * w END AS upper,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM bw, (SELECT range AS bin FROM range({HISTOGRAM_BINS})) s LEFT JOIN counts c ON s.bin = c.bin"""
)

RETAILER_PRICE_RANKING = (
    WITH_CLEAN
    + f""", m AS (SELECT retailer, CAST(sum({_CENTS}) AS DOUBLE) / CAST(count({_P}) * 100 AS DOUBLE) AS mean
  FROM clean WHERE retailer IS NOT NULL GROUP BY retailer)
SELECT CAST(row_number() OVER (ORDER BY mean ASC NULLS LAST, retailer) AS INTEGER) AS rank, retailer, mean FROM m"""
)

SEGMENT_SHARE_BY_RETAILER = (
    WITH_CLEAN
    + """, g AS (SELECT retailer, segmento_precio, count(*) AS n FROM clean WHERE retailer IS NOT NULL GROUP BY ALL)
SELECT retailer, segmento_precio, CAST(n AS BIGINT) AS n,
  CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY retailer) AS DOUBLE) AS share FROM g"""
)

RETAILER_VOLUME_MIX = (
    WITH_CLEAN
    + """, g AS (SELECT retailer_normalizado, presentacion_ml, count(*) AS n FROM clean
  WHERE retailer_normalizado IS NOT NULL GROUP BY ALL)
SELECT retailer_normalizado, presentacion_ml, CAST(n AS BIGINT) AS n,
  CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY retailer_normalizado) AS DOUBLE) AS share FROM g"""
)

NAME_VARIANT_CLUSTERS = (
    WITH_PREPARED
    + """, s AS (SELECT producto_normalizado, producto, count(*) AS n FROM prepared
  WHERE producto_normalizado IS NOT NULL GROUP BY ALL),
k AS (SELECT producto_normalizado, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
      FROM s GROUP BY ALL),
t AS (SELECT producto_normalizado, producto AS top_spelling FROM s
      QUALIFY row_number() OVER (PARTITION BY producto_normalizado ORDER BY n DESC, producto) = 1)
SELECT k.producto_normalizado, variants, rows, top_spelling FROM k JOIN t USING (producto_normalizado)
WHERE variants >= 2"""
)

TABLE_CONTRACT = """SELECT * FROM (VALUES ('raw_columns', true, ''), ('chart_columns', true, ''),
  ('catalog_sources', (SELECT count(*) > 0 FROM retail_catalog, unnest(categories) AS u(c)
                       WHERE COALESCE(enabled, true)), '')) AS t(check_name, ok, missing)"""

OFFER_DISCOUNT_SUMMARY = (
    WITH_CLEAN
    + """, f AS (SELECT retailer, categoria,
    precio_oferta_crc IS NOT NULL AND precio_lista_crc IS NOT NULL AND precio_oferta_crc > 0
      AND precio_oferta_crc < precio_lista_crc AS real_offer,
    precio_lista_crc, precio_oferta_crc FROM clean WHERE retailer IS NOT NULL AND categoria IS NOT NULL)
SELECT retailer, categoria, CAST(count(*) AS BIGINT) AS listings,
  CAST(count(*) FILTER (WHERE real_offer) AS BIGINT) AS offers,
  CAST(count(*) FILTER (WHERE real_offer) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS offer_share,
  avg(CASE WHEN real_offer THEN (precio_lista_crc - precio_oferta_crc) / precio_lista_crc * 100.0 END) AS discount_pct
FROM f GROUP BY ALL"""
)

MARKET_REPORT_COUNTS = (
    WITH_CLEAN
    + f""", {_CHART}, {_MEANS}
SELECT output, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'clean_listings' AS output, (SELECT count(*) FROM clean) AS n
  UNION ALL SELECT 'retailer_category_summary',
    (SELECT count(*) FROM (SELECT DISTINCT retailer, categoria FROM clean
                           WHERE retailer IS NOT NULL AND categoria IS NOT NULL))
  UNION ALL SELECT 'quality_report', 9
  UNION ALL SELECT 'retailer_mean_price', (SELECT count(*) FROM means)
  UNION ALL SELECT 'retailer_coverage', (SELECT count(*) FROM retail_catalog WHERE COALESCE(enabled, true))
  UNION ALL SELECT 'price_histogram', {HISTOGRAM_BINS})"""
)
