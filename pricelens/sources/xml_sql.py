"""Reference SQL (DuckDB dialect) for the indicator queries, over indicator_responses and indicator_list.

DuckDB has no XML reader, so a response is read with regular expressions:
it counts when its whole body matches the response layout (an optional
declaration, a ``series`` root, ``obs`` children, nothing else), which on
saved responses is the same set as well-formed ones; each ``obs`` child
gives one row.
"""

from pricelens.defaults import INDICATOR_END, INDICATOR_START, USD_BUY_NAME, USD_SELL_NAME
from pricelens.operators.clean_sql import number

_LAYOUT = r"(?s)\s*(<\?xml[^>]*\?>)?\s*<series(\s[^>]*)?>(\s*<obs>.*?</obs>)*\s*</series>\s*"
_OBS = r"(?s)<obs>(.*?)</obs>"


def _dmy(text: str) -> str:
    day, month, year = text.split("/")
    return f"DATE '{year}-{month}-{day}'"


OBSERVATIONS = f"""readable AS (
  SELECT response_id, code, regexp_extract_all(xml, '{_OBS}', 1) AS bodies
  FROM indicator_responses
  WHERE status = 200 AND xml IS NOT NULL AND regexp_full_match(xml, '{_LAYOUT}')),
obs AS (
  SELECT response_id, code, unnest(bodies) AS body, generate_subscripts(bodies, 1) AS obs_pos FROM readable),
scan AS (
  SELECT o.response_id, CAST(o.obs_pos AS INTEGER) AS obs_pos,
    CASE WHEN regexp_matches(trim(regexp_extract(body, '<fecha>([^<]*)</fecha>', 1)), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN TRY_CAST(trim(regexp_extract(body, '<fecha>([^<]*)</fecha>', 1)) AS DATE) END AS fecha,
    {number("regexp_extract(body, '<valor>([^<]*)</valor>', 1)")} AS valor,
    l.name AS indicador, CAST(o.code AS INTEGER) AS codigo_indicador
  FROM obs o LEFT JOIN indicator_list l ON l.code = o.code)"""

RANGED = f"""ranged AS (
  SELECT * FROM scan
  WHERE codigo_indicador IN (SELECT code FROM indicator_list)
    AND fecha BETWEEN {_dmy(INDICATOR_START)} AND {_dmy(INDICATOR_END)})"""

DAILY = """daily AS (
  SELECT r.codigo_indicador, first(r.indicador) AS indicador, r.fecha,
    arg_max(r.valor, (q.requested_at, r.response_id, r.obs_pos)) AS valor,
    CAST(count(DISTINCT r.response_id) AS BIGINT) AS responses
  FROM ranged r JOIN indicator_responses q USING (response_id)
  WHERE r.valor IS NOT NULL
  GROUP BY r.codigo_indicador, r.fecha)"""

INDICATOR_XML_SCAN = f"WITH {OBSERVATIONS} SELECT * FROM scan"

INDICATOR_RANGE = f"WITH {OBSERVATIONS}, {RANGED} SELECT * FROM ranged"

UNION_INDICATORS = (
    f"WITH {OBSERVATIONS} SELECT * FROM scan WHERE codigo_indicador IN (SELECT code FROM indicator_list)"
)

INDICATOR_LOAD = INDICATOR_RANGE

INDICATOR_DAILY_SERIES = (
    f"WITH {OBSERVATIONS}, {RANGED}, {DAILY} "
    "SELECT codigo_indicador, indicador, fecha, valor, responses FROM daily"
)

INDICATOR_MONTHLY_AVERAGE = f"""WITH {OBSERVATIONS}, {RANGED}, {DAILY}
SELECT codigo_indicador, first(indicador) AS indicador, CAST(date_trunc('month', fecha) AS DATE) AS mes,
  CAST(count(*) AS BIGINT) AS days, avg(valor) AS mean, min(valor) AS min, max(valor) AS max
FROM daily GROUP BY codigo_indicador, date_trunc('month', fecha)"""

FX_SPREAD_DAILY = f"""WITH {OBSERVATIONS}, {RANGED}, {DAILY},
buy AS (SELECT fecha, valor AS compra FROM daily
        WHERE codigo_indicador IN (SELECT code FROM indicator_list WHERE name = '{USD_BUY_NAME}')),
sell AS (SELECT fecha, valor AS venta FROM daily
         WHERE codigo_indicador IN (SELECT code FROM indicator_list WHERE name = '{USD_SELL_NAME}'))
SELECT fecha, compra, venta, venta - compra AS spread FROM buy JOIN sell USING (fecha)"""

INDICATOR_MISSING_VALUES = f"""WITH {OBSERVATIONS}, {RANGED}
SELECT codigo_indicador, fecha, CAST(count(*) AS BIGINT) AS rows FROM ranged
GROUP BY codigo_indicador, fecha HAVING count(valor) = 0"""
