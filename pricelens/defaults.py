"""Default parameters shared by the jobs.

These values fix the observable behaviour of extraction and cleaning; every
job takes them as arguments so a different market can override them.
"""

# Product keyword searched for in page text and rendered lines.
KEYWORD = "Vino"

# What stands before an amount: the currency's sign and its ISO code.
CURRENCY_MARKERS = ("₡", "CRC")

# Hosts whose pages are read from their rendered (browser) text rather than
# from HTML; matched as substrings of the lower-cased URL.
RENDERED_HOST_MARKERS = ("preciosclub.example",)

# Volume assumed when a product name states none, in ml.
BASE_VOLUME_ML = 750.0

# Price segments of the rounded 750 ml price: (label, lower bound exclusive,
# upper bound inclusive), in ascending order.
PRICE_SEGMENTS = (
    ("económico", 0.0, 5000.0),
    ("medio", 5000.0, 10000.0),
    ("premium", 10000.0, 15000.0),
    ("super premium", 15000.0, 999999.0),
)

# Number of equal-width bins of the price histogram.
HISTOGRAM_BINS = 10

# Label shown for a configured retailer without chartable prices.
NO_DATA_LABEL = "Sin datos"

# Constant written in tipo_extraccion for rows extracted from pages.
EXTRACTION_KIND = "web_scraping_live"

# Columns a raw listings table must have before cleaning.
REQUIRED_RAW_COLUMNS = (
    "precio_lista_crc",
    "precio_oferta_crc",
    "presentacion_ml",
    "producto",
    "retailer",
    "categoria",
)

# Columns the chart tables need from a clean listings table.
REQUIRED_CHART_COLUMNS = ("retailer", "precio_equivalente_750ml_crc")

# Text tokens that a saved CSV file uses for a missing value; a field equal
# to one of them (case-sensitive, untrimmed) reads as NULL.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Raw listing columns in their saved order.
RAW_COLUMNS = (
    "fecha_extraccion",
    "retailer",
    "categoria",
    "producto",
    "precio_lista_crc",
    "precio_oferta_crc",
    "descuento_pct",
    "presentacion_ml",
    "url_fuente",
    "tipo_extraccion",
)

# Indicator request range, dd/MM/yyyy, both ends included.
INDICATOR_START = "01/01/2025"
INDICATOR_END = "30/06/2025"

# Names, in the indicator list, of the dollar buying and selling rates.
USD_BUY_NAME = "usd_compra"
USD_SELL_NAME = "usd_venta"

# Name, in the indicator list, of the consumer-price index.
CPI_NAME = "ipc_general"
