"""Page jobs on a small collection written by hand, with the rows each must give.

All shops, pages and prices here are made up for the test.
"""

import datetime as dt

import pytest

from pricelens import jobs

SHOP, CLUB = "https://tienda.example/tintos", "https://www.preciosclub.example/vinos"
BLOCK = '{"@type":"Product","name":"Vino Alto 1,5 L","offers":{"price":"5.200"}}'
PAGES = [
    (1, SHOP, 200, f'<script type="application/ld+json">{BLOCK}</script><p>Vino Alto 1,5 L ₡ 5.200</p><p>Vino Bajo ₡ 3.100</p>', None),
    (2, SHOP, 200, "<p>Oferta</p><p>Vino Solo₡4.000</p>", None),
    (3, SHOP, 503, "<p>Vino Caído ₡ 9.999</p>", None),
    (4, CLUB, None, None, "Vino Club\n375 ml\n₡2.500\nQueso\n₡1.000"),
    (5, "https://otra.example/", 200, "<p>Vino Ajeno ₡ 7.000</p>", None),
]


@pytest.fixture(scope="module")
def shop_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    when = dt.datetime(2025, 1, 6, 12, 0)
    pages = spark.createDataFrame(
        [(page, url, when, status, html, text) for page, url, status, html, text in PAGES],
        "page_id long, url string, fetched_at timestamp, status int, html string, rendered_text string",
    )
    pages.unionByName(pages.where("page_id = 1")).write.parquet(f"{folder}/collected_pages.parquet")
    catalog = spark.createDataFrame(
        [(1, "Tienda", True, [("Tinto", SHOP)]), (2, "Club", True, [("Vinos", CLUB), ("Sin página", None)])],
        "retailer_id int, retailer string, enabled boolean, categories array<struct<name:string,url:string>>",
    )
    catalog.write.parquet(f"{folder}/retail_catalog.parquet")
    return folder


def _rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_structured_data(spark, shop_dir):
    assert _rows(jobs.jsonld_blocks(spark, shop_dir), "page_id", "block_pos", "body") == [(1, 1, BLOCK)]
    assert _rows(jobs.jsonld_products(spark, shop_dir), "page_id", "block_pos", "prod_pos", "name") == [(1, 1, 1, "Vino Alto 1,5 L")]
    assert _rows(jobs.offer_prices(spark, shop_dir), "name", "price_text", "price") == [("Vino Alto 1,5 L", "5.200", 5200.0)]


def test_text_and_rendered_candidates(spark, shop_dir):
    pairs = jobs.text_price_pairs(spark, shop_dir)
    assert _rows(pairs, "page_id", "pair_pos", "name") == [
        (1, 1, "Vino Alto 1,5 L"), (1, 2, "Vino Bajo"), (3, 1, "Vino Caído"), (5, 1, "Vino Ajeno"),
    ]
    assert _rows(jobs.text_chunk_fallback(spark, shop_dir), "page_id", "chunk_pos", "price_text") == [(2, 2, "4.000")]
    assert _rows(jobs.rendered_line_pairs(spark, shop_dir), "page_id", "line_no", "name", "price_text") == [(4, 1, "Vino Club", "₡2.500")]


def test_listings(spark, shop_dir):
    candidates = jobs.raw_listing_rows(spark, shop_dir)
    assert _rows(candidates, "page_id", "cand_pos", "precio_lista_crc") == [
        (1, 1, 5200.0), (1, 2, 5200.0), (1, 3, 3100.0), (2, 1, 4000.0), (4, 1, 2500.0),
    ]
    assert _rows(jobs.dedup_page(spark, shop_dir), "page_id", "cand_pos") == [(1, 1), (1, 3), (2, 1), (4, 1)]
    columns = ["retailer", "categoria", "page_id", "pos", "producto", "precio_lista_crc", "presentacion_ml"]
    assert _rows(jobs.extract_listings(spark, shop_dir), *columns) == [
        ("Club", "Vinos", 4, 1, "Vino Club", 2500.0, 750.0),
        ("Tienda", "Tinto", 1, 1, "Vino Alto 1,5 L", 5200.0, 1500.0),
        ("Tienda", "Tinto", 1, 2, "Vino Bajo", 3100.0, 750.0),
        ("Tienda", "Tinto", 2, 1, "Vino Solo", 4000.0, 750.0),
    ]


def test_yield_and_full_run(spark, shop_dir):
    assert _rows(jobs.source_yield(spark, shop_dir), "retailer", "category", "pages", "skipped", "n") == [
        ("Club", "Sin página", 0, 0, 0), ("Club", "Vinos", 1, 0, 1), ("Tienda", "Tinto", 3, 1, 3),
    ]
    counts = {row.output: row.rows for row in jobs.full_market_run(spark, shop_dir).collect()}
    assert (counts["raw_listings"], counts["clean_listings"], counts["retailer_mean_price"]) == (4, 4, 2)
