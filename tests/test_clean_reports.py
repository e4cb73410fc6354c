"""Cleaning and reports on a hand-built raw table with odd rows."""

import pytest
from pyspark.sql import functions as F

from pricelens.operators import clean as C
from pricelens.operators import reports as R
from pricelens.sources.csv import scan_text_listings

RAW_SCHEMA = (
    "seq long, fecha_extraccion string, retailer string, categoria string, producto string, "
    "precio_lista_crc string, precio_oferta_crc string, descuento_pct string, "
    "presentacion_ml string, url_fuente string, tipo_extraccion string"
)

# (seq, retailer, categoria, producto, list, offer, ml)
ROWS = [
    (1, "A", "tinto", "Vino Uno", "5000", None, "750"),
    (2, "a", "blanco", "VINO uno", "5000", None, "375"),
    (3, "A", "tinto", "Vino Dos", "12000", "10000", "750"),
    (4, "A", "blanco", "Vino Tres", "3495", None, "1500"),
    (5, "B", "tinto", "Vino Uno", "7500", None, "375"),
    (6, "B", "tinto", "Vino Cuatro", "20995", "x", "750"),
    (7, "B", "tinto", "Vino Cinco", "8000", "0", "750"),
    (8, "B", "tinto", "Vino Seis", "n/d", None, "750"),
    (9, "B", "tinto", None, "4000", None, "750"),
    (10, "B", "tinto", "Vino Siete", "4000", None, None),
    (11, "B", None, "Vino Ocho", "6000", None, "750"),
]


@pytest.fixture(scope="module")
def raw(spark):
    data = [
        (s, "2025-01-06", r, c, p, lp, op, "0", ml, "https://shop.example", "web_scraping_live")
        for s, r, c, p, lp, op, ml in ROWS
    ]
    return scan_text_listings(spark.createDataFrame(data, RAW_SCHEMA))


@pytest.fixture(scope="module")
def clean(raw):
    return C.clean_listings(raw).cache()


def test_clean_rows(clean):
    got = {
        r["seq"]: (r["precio_equivalente_750ml_crc"], r["segmento_precio"])
        for r in clean.collect()
    }
    assert got == {
        1: (5000.0, "económico"),
        3: (10000.0, "medio"),
        4: (1747.5, "económico"),
        5: (15000.0, "premium"),
        6: (20995.0, "super premium"),
        11: (6000.0, "medio"),
    }


def test_clean_columns_in_order(clean):
    assert clean.columns == [
        "seq", "fecha_extraccion", "retailer", "categoria", "producto", "precio_lista_crc",
        "precio_oferta_crc", "descuento_pct", "presentacion_ml", "url_fuente", "tipo_extraccion",
        "precio_final_crc", "producto_normalizado", "retailer_normalizado",
        "precio_equivalente_750ml_crc", "segmento_precio",
    ]


def test_cleaning_twice_equals_once(clean):
    again = C.clean_listings(clean)
    assert sorted(again.collect()) == sorted(clean.collect())


def test_partitioning_does_not_change_cleaning(raw, clean):
    shuffled = C.clean_listings(raw.repartition(5, "producto"))
    assert sorted(shuffled.collect()) == sorted(clean.collect())


def test_missing_columns_fail_sorted(raw):
    with pytest.raises(C.MissingColumnsError) as err:
        C.clean_listings(raw.drop("retailer", "categoria"))
    assert err.value.missing == ["categoria", "retailer"]


def test_summary(clean):
    got = sorted(tuple(r) for r in R.retailer_category_summary(clean).collect())
    assert got == [
        ("A", "blanco", 1, 1747.5, 1747.5, 1747.5),
        ("A", "tinto", 2, 7500.0, 5000.0, 10000.0),
        ("B", "tinto", 2, 17997.5, 15000.0, 20995.0),
    ]


def test_quality_report(raw, clean):
    rows = R.quality_report(C.prepare(raw), clean).collect()
    assert [r["metrica"] for r in rows] == list(R.QUALITY_METRICS)
    assert [r["valor"] for r in rows] == [11.0, 6.0, 1.0, 2.0, 2.0, 1747.5, 9790.42, 8000.0, 20995.0]


def test_means_ranking_coverage(spark, clean):
    chart = R.chartable_prices(clean)
    means = {r["retailer"]: r[R.PRICE] for r in R.retailer_mean_price(chart).collect()}
    assert means["A"] == pytest.approx(5582.5)
    assert means["B"] == pytest.approx(13998.333333333334)
    ranking = [(r["rank"], r["retailer"]) for r in R.retailer_price_ranking(clean).orderBy("rank").collect()]
    assert ranking == [(1, "A"), (2, "B")]
    catalog = spark.createDataFrame(
        [(1, "B", True, []), (2, "C", None, []), (3, "A", True, None), (4, "D", False, [])],
        "retailer_id long, retailer string, enabled boolean, categories array<struct<name:string,url:string>>",
    )
    cov = R.retailer_coverage(catalog, R.retailer_mean_price(chart)).orderBy("retailer_id").collect()
    assert [(r["retailer"], r["plot_value"] > 0, r["label"]) for r in cov] == [
        ("B", True, None),
        ("C", False, "Sin datos"),
        ("A", True, None),
    ]


def test_histogram(clean):
    hist = R.price_histogram(R.chartable_prices(clean)).orderBy("bin").collect()
    assert [r["n"] for r in hist] == [1, 1, 1, 0, 1, 0, 1, 0, 0, 1]
    assert hist[0]["lower"] == 1747.5 and hist[-1]["upper"] == 20995.0
    assert hist[1]["lower"] == pytest.approx(1747.5 + 1924.75)


def test_histogram_single_value(spark):
    df = spark.createDataFrame([("A", 100.0), ("B", 100.0)], f"retailer string, {R.PRICE} double")
    hist = R.price_histogram(df).orderBy("bin").collect()
    assert hist[0]["lower"] == 99.5 and hist[-1]["upper"] == 100.5
    assert sum(r["n"] for r in hist) == 2 and hist[5]["n"] == 2


def test_quarantine_and_breakdown(raw, clean):
    rejected = {r["seq"]: (r["reason"], r["kept_seq"]) for r in C.rejected_listings(raw).collect()}
    assert rejected == {
        2: ("duplicate", 1),
        7: ("non_positive_price", None),
        8: ("no_price", None),
        9: ("no_product", None),
        10: ("no_volume", None),
    }
    kept = {r["seq"] for r in clean.collect()}
    assert kept | set(rejected) == {r[0] for r in ROWS} and not kept & set(rejected)
    breakdown = {
        (r["retailer_normalizado"], r["reason"]): r["rows"]
        for r in C.drop_reason_breakdown(raw).collect()
    }
    assert breakdown[("a", "kept")] == 3 and breakdown[("a", "duplicate")] == 1
    assert sum(breakdown.values()) == len(ROWS)


def test_chartable_requires_rows(spark):
    empty = spark.createDataFrame([], f"retailer string, {R.PRICE} double")
    with pytest.raises(R.NoChartableRowsError):
        R.require_rows(R.chartable_prices(empty))


def test_segment_share_sums_to_one(clean):
    shares = R.segment_share_by_retailer(clean).groupBy("retailer").agg(F.sum("share").alias("s"))
    assert all(r["s"] == pytest.approx(1.0) for r in shares.collect())


def test_input_checks_report_and_enforce(spark, raw):
    from pricelens.operators.checks import enforce, input_checks

    empty_catalog = spark.createDataFrame(
        [(1, "A", False, [("x", "u")])],
        "retailer_id long, retailer string, enabled boolean, categories array<struct<name:string,url:string>>",
    )
    checks = input_checks(raw.drop("retailer", "producto"), empty_catalog)
    assert checks == [
        ("raw_columns", False, "producto, retailer"),
        ("chart_columns", False, ""),
        ("catalog_sources", False, ""),
    ]
    with pytest.raises(C.MissingColumnsError) as err:
        enforce(checks)
    assert err.value.missing == ["producto", "retailer"]


def test_exact_median_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    cases = [
        rng.integers(0, 10, size=1001),
        rng.integers(100, 10_000_000, size=2000),
        np.array([5, 5, 5, 5]),
        np.array([1, 10**9]),
        np.concatenate([np.full(3000, 42), rng.integers(0, 100, size=11)]),
    ]
    for values in cases:
        df = spark.createDataFrame([(int(v),) for v in values] + [(None,)], "v long")
        assert R.exact_median(df, "v", max_buckets=64) == float(np.median(values))
    empty = spark.createDataFrame([(None,)], "v long")
    assert R.exact_median(empty, "v") is None


def test_market_report_writes_csv_outputs(spark, raw, tmp_path):
    import os

    from pricelens.plans import market as M

    catalog = spark.createDataFrame(
        [(1, "A", True, [("tinto", "u")]), (2, "B", None, [("tinto", "v")])],
        "retailer_id long, retailer string, enabled boolean, categories array<struct<name:string,url:string>>",
    )
    out = str(tmp_path / "reports")
    counts = dict(M.market_report(spark, raw, catalog, out, fmt="csv").collect())
    assert counts == {
        "clean_listings": 6,
        "retailer_category_summary": 3,
        "quality_report": 9,
        "retailer_mean_price": 2,
        "retailer_coverage": 2,
        "price_histogram": 10,
    }
    summary_dir = os.path.join(out, "retailer_category_summary")
    parts = [f for f in os.listdir(summary_dir) if f.endswith(".csv")]
    assert parts and all(
        open(os.path.join(summary_dir, f), "rb").read(3) == b"\xef\xbb\xbf" for f in parts
    )
