"""Whole runs with settings of their own, replays, and pages whose markup or prices are odd.

All shops, pages and prices here are made up for the test.
"""

import datetime as dt
import os

import pytest

from pricelens import jobs
from pricelens.__main__ import main
from pricelens.plans.market import REPORT_OUTPUTS, RunSettings

SHOP = "https://tienda.example/tintos"
LONG = "9" * 400
PAGES = [
    (1, "<p>Cava Alta 375 ml € 5.20</p><p>Vino Bajo ₡ 3.100</p><p>Cava Baja EUR 4.00</p>"),
    (2, f"<p>Vino Largo ₡ {LONG}</p><p>Vino Corto ₡ 4.650</p>"),
    (3, "<template>" * 7 + "<p>Vino Oculto ₡ 1.000</p>" + "</template>" * 7 + "<p>Vino Visible &#8353 5&period;200</p>"),
]


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("market"))
    when = dt.datetime(2025, 1, 6, 12, 0)
    spark.createDataFrame(
        [(page, SHOP, when, 200, html, None) for page, html in PAGES],
        "page_id long, url string, fetched_at timestamp, status int, html string, rendered_text string",
    ).write.parquet(f"{folder}/collected_pages.parquet")
    spark.createDataFrame(
        [(1, "Tienda", True, [("Tinto", SHOP)])],
        "retailer_id int, retailer string, enabled boolean, categories array<struct<name:string,url:string>>",
    ).write.parquet(f"{folder}/retail_catalog.parquet")
    return folder


def files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names}


def test_another_market_leaves_csv_files_that_a_rerun_replaces(spark, shop_dir, tmp_path):
    out = str(tmp_path / "cava")
    cava = RunSettings(keyword="Cava", currency=("€", "EUR"), out_dir=out, fmt="csv")
    want = [("Tienda", "Tinto", 2, 7.2, 4.0, 10.4)]
    assert [tuple(r) for r in jobs.custom_market_run(spark, shop_dir, cava).collect()] == want
    assert sorted(os.listdir(out)) == sorted(["raw_listings", *REPORT_OUTPUTS])
    assert [tuple(r) for r in jobs.custom_market_run(spark, shop_dir, cava).collect()] == want
    kept = files(out)
    with pytest.raises(jobs.EmptyExtractionError):
        jobs.custom_market_run(spark, shop_dir, RunSettings(keyword="Sidra", out_dir=out, fmt="csv"))
    assert files(out) == kept


def test_replay_of_a_saved_snapshot_reads_no_pages(spark, shop_dir, tmp_path):
    live = jobs.numbered(spark, jobs.extracted(spark, shop_dir))
    saved = str(tmp_path / "saved")
    jobs.M.save_snapshot(spark, live, saved, "csv")
    bare = str(tmp_path / "without-pages")
    spark.read.parquet(f"{shop_dir}/retail_catalog.parquet").write.parquet(f"{bare}/retail_catalog.parquet")
    report = {r["metrica"]: r["valor"] for r in jobs.replay_live_snapshot(spark, bare, saved).collect()}
    assert report == {r["metrica"]: r["valor"] for r in jobs.replay_live_snapshot(spark, shop_dir).collect()}
    assert (report["filas_raw"], report["precio_min_750ml"], report["precio_max_750ml"]) == (3.0, 3100.0, 5200.0)
    out = str(tmp_path / "summary")
    assert main(["replay_saved_raw", bare, "--saved-raw", saved, "--output", out]) == 0
    assert spark.read.parquet(out).where("output = 'clean_listings'").first()["rows"] == 3


def test_odd_entities_templates_and_endless_prices(spark, shop_dir):
    listings = jobs.extract_listings(spark, shop_dir).collect()
    assert sorted((r["producto"], r["precio_lista_crc"]) for r in listings) == [
        ("Vino Bajo", 3100.0), ("Vino Corto", 4650.0), ("Vino Visible", 5200.0),
    ]
    report = {r["output"]: r["rows"] for r in jobs.full_market_run(spark, shop_dir).collect()}
    assert report["price_histogram"] == 10
    text = {r["page_id"]: r["text"] for r in jobs.html_visible_text(spark, shop_dir).collect()}
    assert text[3] == "Vino Visible ₡ 5.200"
