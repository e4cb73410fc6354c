"""Reference SQL (DuckDB dialect) for the cleaning jobs, over the raw_listings table.

Each constant states, in a second engine, what the Spark job of the same
name returns; tests run both and compare.  Shared pieces are common table
expressions: ``scan`` (saved-file reading), ``prepared`` (coercion, final
price, keys), ``clean`` (usable rows, keep-first, 750 ml price, segment).
"""

from pricelens.defaults import MISSING_VALUE_TOKENS, PRICE_SEGMENTS, RAW_COLUMNS

# Unicode white space in RE2 syntax (separators, C0 spaces, NEL).
WS = r"[\pZ\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}]"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)


def _token_null(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def number(expr: str) -> str:
    t = trim_ws(expr)
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def key(expr: str) -> str:
    return f"regexp_replace(lower({trim_ws(expr)}), '{WS}+', ' ', 'g')"


def cents_round(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def segment(expr: str) -> str:
    whens = " ".join(
        f"WHEN {expr} > {lo} AND {expr} <= {hi} THEN '{label}'" for label, lo, hi in PRICE_SEGMENTS
    )
    return f"CASE {whens} END"


SCAN = (
    "scan AS (SELECT CAST(seq AS BIGINT) AS seq, "
    + ", ".join(_token_null(c) for c in RAW_COLUMNS)
    + " FROM raw_listings)"
)

PREPARED = f"""prepared AS (
  SELECT seq,
    CASE WHEN regexp_matches(fecha_extraccion, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN TRY_CAST(fecha_extraccion AS DATE) END AS fecha_extraccion,
    retailer, categoria, producto,
    {number('precio_lista_crc')} AS precio_lista_crc,
    {number('precio_oferta_crc')} AS precio_oferta_crc,
    {number('descuento_pct')} AS descuento_pct,
    {number('presentacion_ml')} AS presentacion_ml,
    url_fuente, tipo_extraccion,
    COALESCE({number('precio_oferta_crc')}, {number('precio_lista_crc')}) AS precio_final_crc,
    {key('producto')} AS producto_normalizado,
    {key('retailer')} AS retailer_normalizado
  FROM scan)"""

USABLE = """usable AS (
  SELECT * FROM prepared
  WHERE producto_normalizado IS NOT NULL AND precio_final_crc IS NOT NULL
    AND presentacion_ml IS NOT NULL AND precio_final_crc > 0)"""


def _clean_cte(name: str, extra_partition: str = "") -> str:
    part = f"{extra_partition}, " if extra_partition else ""
    eq = cents_round("precio_final_crc / NULLIF(presentacion_ml, 0) * 750")
    return f"""{name} AS (
  SELECT *, {segment('precio_equivalente_750ml_crc')} AS segmento_precio FROM (
    SELECT *, {eq} AS precio_equivalente_750ml_crc FROM usable
    QUALIFY row_number() OVER (
      PARTITION BY {part}retailer_normalizado, producto_normalizado, precio_final_crc
      ORDER BY seq) = 1))"""


CLEAN = _clean_cte("clean")
WITH_CLEAN = f"WITH {SCAN},\n{PREPARED},\n{USABLE},\n{CLEAN}\n"
WITH_PREPARED = f"WITH {SCAN},\n{PREPARED}\n"

CLEAN_COLUMNS = (
    "seq, fecha_extraccion, retailer, categoria, producto, precio_lista_crc, precio_oferta_crc, "
    "descuento_pct, presentacion_ml, url_fuente, tipo_extraccion, precio_final_crc, "
    "producto_normalizado, retailer_normalizado, precio_equivalente_750ml_crc, segmento_precio"
)

CSV_SCAN = f"WITH {SCAN} SELECT * FROM scan"

PREVIEW = f"WITH {SCAN} SELECT * FROM scan ORDER BY seq LIMIT 5"

COERCE_NUMERIC = (
    WITH_PREPARED
    + "SELECT seq, precio_lista_crc, precio_oferta_crc, presentacion_ml, descuento_pct FROM prepared"
)

FINAL_PRICE = WITH_PREPARED + "SELECT seq, precio_final_crc FROM prepared"

EQUIVALENT_PRICE = (
    WITH_PREPARED
    + "SELECT seq, "
    + cents_round("precio_final_crc / NULLIF(presentacion_ml, 0) * 750")
    + " AS precio_equivalente_750ml_crc FROM prepared"
)

PRICE_SEGMENT = (
    WITH_PREPARED
    + ", eq AS (SELECT seq, "
    + cents_round("precio_final_crc / NULLIF(presentacion_ml, 0) * 750")
    + " AS p FROM prepared) SELECT seq, "
    + segment("p")
    + " AS segmento_precio FROM eq"
)

NORMALIZE_KEYS = WITH_PREPARED + "SELECT seq, producto_normalizado, retailer_normalizado FROM prepared"

TIDY_PRODUCT_NAMES = (
    f"WITH {SCAN} SELECT seq, regexp_replace(regexp_replace(producto, '{WS}+', ' ', 'g'), "
    "'^[ |,.;:-]+|[ |,.;:-]+$', '', 'g') AS producto_tidy FROM scan"
)

_DIGITS = "regexp_replace(precio_lista_crc, '[^0-9.,]', '', 'g')"

PARSE_PRICES = f"""WITH {SCAN},
t AS (SELECT seq, {_DIGITS} AS t FROM scan),
p AS (SELECT seq, t, strpos(reverse(t), ',') AS c, strpos(reverse(t), '.') AS d,
             length(t) - length(replace(t, '.', '')) AS dots FROM t),
x AS (SELECT seq, CASE
    WHEN t = '' THEN NULL
    WHEN c > 0 AND d > 0 AND c < d THEN replace(replace(t, '.', ''), ',', '.')
    WHEN c > 0 AND d > 0 THEN replace(t, ',', '')
    WHEN c = 4 THEN replace(t, ',', '')
    WHEN c > 0 THEN replace(t, ',', '.')
    WHEN dots > 1 THEN replace(t, '.', '')
    WHEN d = 4 THEN replace(t, '.', '')
    ELSE t END AS x FROM p)
SELECT seq, CASE WHEN regexp_matches(x, '^([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(x AS DOUBLE) END AS price
FROM x"""

_PACK = rf"(?i)([0-9]+){WS}*Unidades{WS}*/{WS}*([0-9]+(?:[.,][0-9]+)?){WS}*(ml|l)\b"
_SINGLE = rf"([0-9]+(?:[.,][0-9]+)?){WS}*(ml|mL|ML|l|L|litro|litros)\b"

PARSE_VOLUMES = f"""WITH {SCAN},
m AS (SELECT seq, producto,
  regexp_extract(producto, '{_PACK}', 1) AS pc,
  regexp_extract(producto, '{_PACK}', 2) AS ps,
  lower(regexp_extract(producto, '{_PACK}', 3)) AS pu,
  regexp_extract(producto, '{_SINGLE}', 1) AS ss,
  lower(regexp_extract(producto, '{_SINGLE}', 2)) AS su
  FROM scan)
SELECT seq, CASE
  WHEN producto IS NULL THEN NULL
  WHEN pc <> '' THEN CAST(pc AS DOUBLE) * CAST(replace(ps, ',', '.') AS DOUBLE)
       * CASE WHEN pu = 'ml' THEN 1.0 ELSE 1000.0 END
  WHEN su <> '' THEN CAST(replace(ss, ',', '.') AS DOUBLE) * CASE WHEN su = 'ml' THEN 1.0 ELSE 1000.0 END
  ELSE 750.0 END AS presentacion_ml
FROM m"""

USABLE_LISTINGS = (
    f"WITH {SCAN},\n{PREPARED},\n{USABLE}\n"
    "SELECT seq, producto_normalizado, precio_final_crc, presentacion_ml FROM usable"
)

DEDUP_LISTINGS = f"""WITH {SCAN},
{PREPARED},
{USABLE}
SELECT seq, retailer_normalizado, producto_normalizado, precio_final_crc,
  CAST(count(*) OVER (PARTITION BY retailer_normalizado, producto_normalizado, precio_final_crc) AS BIGINT) AS dups
FROM usable
QUALIFY row_number() OVER (PARTITION BY retailer_normalizado, producto_normalizado, precio_final_crc ORDER BY seq) = 1"""

CLEAN_LISTINGS = WITH_CLEAN + f"SELECT {CLEAN_COLUMNS} FROM clean"

_REASON = """CASE
    WHEN producto_normalizado IS NULL THEN 'no_product'
    WHEN precio_final_crc IS NULL THEN 'no_price'
    WHEN presentacion_ml IS NULL THEN 'no_volume'
    WHEN precio_final_crc <= 0 THEN 'non_positive_price' END"""

OUTCOME = f"""outcome AS (
  SELECT p.seq, p.retailer_normalizado,
    COALESCE({_REASON.replace('producto_normalizado', 'p.producto_normalizado').replace('precio_final_crc', 'p.precio_final_crc').replace('presentacion_ml', 'p.presentacion_ml')},
             CASE WHEN p.seq = f.first_seq THEN 'kept' ELSE 'duplicate' END) AS reason,
    CASE WHEN {_REASON.replace('producto_normalizado', 'p.producto_normalizado').replace('precio_final_crc', 'p.precio_final_crc').replace('presentacion_ml', 'p.presentacion_ml')} IS NULL
              AND p.seq <> f.first_seq THEN f.first_seq END AS kept_seq
  FROM prepared p LEFT JOIN (
    SELECT retailer_normalizado, producto_normalizado, precio_final_crc, min(seq) AS first_seq
    FROM usable GROUP BY ALL) f
  ON p.retailer_normalizado IS NOT DISTINCT FROM f.retailer_normalizado
     AND p.producto_normalizado = f.producto_normalizado
     AND p.precio_final_crc = f.precio_final_crc)"""

QUARANTINE_REJECTED_LISTINGS = (
    f"WITH {SCAN},\n{PREPARED},\n{USABLE},\n{OUTCOME}\n"
    "SELECT seq, reason, kept_seq FROM outcome WHERE reason <> 'kept'"
)

DROP_REASON_BREAKDOWN = (
    f"WITH {SCAN},\n{PREPARED},\n{USABLE},\n{OUTCOME}\n"
    "SELECT retailer_normalizado, reason, CAST(count(*) AS BIGINT) AS rows FROM outcome GROUP BY ALL"
)
