"""Reference SQL (DuckDB dialect) for product name comparisons: every pair of names is compared."""

from pricelens.operators.clean_sql import WITH_CLEAN

SAME_PRODUCT_CANDIDATES = (
    WITH_CLEAN
    + r""", names AS (
  SELECT DISTINCT presentacion_ml, producto_normalizado AS name,
    list_distinct(regexp_extract_all(producto_normalizado, '\p{L}+|[0-9]+')) AS words
  FROM clean),
pairs AS (
  SELECT a.presentacion_ml, a.name AS product_a, b.name AS product_b,
    len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
  FROM names a JOIN names b ON a.presentacion_ml = b.presentacion_ml AND a.name < b.name
  WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT presentacion_ml, product_a, product_b, shared / (total - shared) AS similarity
FROM pairs WHERE shared * 5 >= (total - shared) * 4"""
)
