"""Indicator responses: XML scan, range, daily series, as-of dollar prices."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators import indicators as I

# Made-up responses for the test; element names follow the saved layout.
GOOD = (
    '<?xml version="1.0"?><series indicador="317">'
    "<obs><fecha>2024-12-31</fecha><valor>507.5</valor></obs>"
    "<obs><fecha>2025-01-01</fecha></obs>"
    "<obs><fecha>2025-01-02</fecha><valor>509.25</valor></obs>"
    "</series>"
)
REVISED = (
    '<series indicador="317"><obs><fecha>2025-01-02</fecha><valor>510</valor></obs>'
    "<obs><fecha>2025-01-03</fecha><valor/></obs></series>"
)
TRUNCATED = '<series indicador="318"><obs><fecha>2025-01-02</fecha><valor>5'


@pytest.fixture(scope="module")
def tables(spark):
    names = spark.createDataFrame([("usd_compra", 317), ("usd_venta", 318)], "name string, code int")
    t = dt.datetime
    responses = spark.createDataFrame(
        [
            (1, 317, t(2025, 1, 5), "01/01/2025", "02/01/2025", 200, GOOD),
            (2, 317, t(2025, 1, 9), "02/01/2025", "03/01/2025", 200, REVISED),
            (3, 318, t(2025, 1, 9), "02/01/2025", "03/01/2025", 200, TRUNCATED),
            (4, 318, t(2025, 1, 9), "02/01/2025", "03/01/2025", 500, None),
            (5, 999, t(2025, 1, 9), "02/01/2025", "03/01/2025", 200, GOOD),
        ],
        "response_id long, code int, requested_at timestamp, start_date string, "
        "end_date string, status int, xml string",
    )
    return responses, names


def test_xml_scan(tables):
    responses, names = tables
    rows = I.indicator_xml_scan(responses, names).orderBy("response_id", "obs_pos").collect()
    assert [(r["response_id"], r["obs_pos"], r["valor"], r["indicador"]) for r in rows] == [
        (1, 1, 507.5, "usd_compra"),
        (1, 2, None, "usd_compra"),
        (1, 3, 509.25, "usd_compra"),
        (2, 1, 510.0, "usd_compra"),
        (2, 2, None, "usd_compra"),
        (5, 1, 507.5, None),
        (5, 2, None, None),
        (5, 3, 509.25, None),
    ]


def test_range_and_daily(tables):
    responses, names = tables
    obs = I.indicator_xml_scan(responses, names)
    ranged = I.indicator_range(obs, names, "01/01/2025", "02/01/2025")
    assert sorted((r["response_id"], r["obs_pos"]) for r in ranged.collect()) == [(1, 2), (1, 3), (2, 1)]
    daily = I.indicator_daily_series(I.indicator_range(obs, names), responses).collect()
    assert [(r["fecha"], r["valor"], r["responses"]) for r in daily] == [
        (dt.date(2025, 1, 2), 510.0, 2)
    ]
    missing = I.indicator_missing_values(I.indicator_range(obs, names)).orderBy("fecha").collect()
    assert [(r["fecha"], r["rows"]) for r in missing] == [(dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 3), 1)]


def test_union_is_a_bag(tables):
    responses, names = tables
    obs = I.indicator_xml_scan(responses, names)
    union = I.union_indicators(I.split_by_indicator(obs, [317, 318]))
    assert union.count() == 5


def test_load_quarantines_and_fails_without_usable_response(spark, tables, tmp_path):
    responses, names = tables
    with pytest.raises(I.MissingIndicatorError):
        I.load_indicators(spark, responses, names, str(tmp_path / "q1"))
    quarantine = spark.read.parquet(str(tmp_path / "q1")).orderBy("response_id").collect()
    assert [(r["response_id"], r["reason"]) for r in quarantine] == [
        (3, "malformed xml"),
        (4, "status 500"),
        (5, "code not requested"),
    ]
    only_buy = names.where(F.col("code") == 317)
    loaded = I.load_indicators(spark, responses, only_buy, str(tmp_path / "q2"))
    assert loaded.count() == 4


def test_usd_prices_use_rate_in_force(spark):
    names = spark.createDataFrame([("usd_venta", 318)], "name string, code int")
    daily = spark.createDataFrame(
        [(318, "usd_venta", dt.date(2025, 1, 2), 500.0, 1), (318, "usd_venta", dt.date(2025, 1, 6), 510.0, 1)],
        "codigo_indicador int, indicador string, fecha date, valor double, responses long",
    )
    clean = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), 5000.0), (2, dt.date(2025, 1, 5), 5000.0), (3, dt.date(2025, 1, 6), 1275.0), (4, None, 10.0)],
        "seq long, fecha_extraccion date, precio_equivalente_750ml_crc double",
    )
    rows = I.usd_equivalent_prices(clean, daily, names).orderBy("seq").collect()
    assert [(r["seq"], r["rate_fecha"], r["precio_750ml_usd"]) for r in rows] == [
        (1, None, None),
        (2, dt.date(2025, 1, 2), 10.0),
        (3, dt.date(2025, 1, 6), 2.5),
    ]
