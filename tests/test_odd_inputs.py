"""Odd prices, script blocks and markup must not stop or distort a run.

All pages and blocks here are made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.functions.html import jsonld_bodies, visible_text, without_comments
from pricelens.functions.jsonld import block_products, offer_price
from pricelens.functions.numbers import to_cents
from pricelens.operators.reports import exact_median


@pytest.fixture()
def page(spark):
    def run(html, column):
        return spark.createDataFrame([(html,)], "html string").select(column(F.col("html"))).first()[0]

    return run


def test_half_an_emoji_becomes_a_replacement_character():
    rows = block_products('{"@type": "Product", "name": "Vino \\ud83c", "offers": {"price": 5}}')
    assert [row["name"] for row in rows] == ["Vino �"]


def test_deep_offers_are_searched():
    assert offer_price(json.loads("[" * 600 + '{"price": 7}' + "]" * 600)) == 7


def test_nan_is_no_json():
    assert block_products('{"@type": "Product", "name": "x", "offers": {"price": NaN}}') == []


def test_huge_prices_have_exact_cents(spark):
    prices = spark.createDataFrame([(5.2e19,), (12.34,), (float("inf"),), (None,)], "x double")
    assert [row[0] for row in prices.select(to_cents(F.col("x"))).collect()] == [52 * 10**20, 1234, None, None]


def test_median_with_far_outlier(spark):
    values = spark.range(1001).select(F.col("id").cast("decimal(28,0)").alias("x"))
    outlier = spark.sql("select cast('5200000000000000000000' as decimal(28,0)) x")
    assert exact_median(values, "x") == 500
    assert exact_median(values.unionByName(outlier), "x") == 500.5
    assert exact_median(values.where("x is null"), "x") is None


def test_comment_marks_inside_scripts_are_text(page):
    block = '<script type="application/ld+json">{"name": "a <!-- n --> b"}</script>'
    html = f'<script>var s="<!--";</script>{block}<!-- {block} -->'
    assert page(html, lambda c: jsonld_bodies(without_comments(c))) == ['{"name": "a <!-- n --> b"}']


def test_apostrophes_in_unquoted_values_hide_nothing(page):
    html = "<a href=/l'ermitage>Vino ₡ 5.200</a><a href=/d'arenberg>tres</a><b title='x > y'>z</b><i '>w</i>"
    assert page(html, visible_text) == "Vino ₡ 5.200 tres z w"


def test_nested_templates_are_left_out(page):
    html = "a<template><p>b</p><template>c</template>d</template>e<template>f"
    assert page(html, visible_text) == "a e"


def test_a_long_number_after_the_price_does_not_stop_the_reports(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/raw_listings.parquet")
    huge = raw.limit(1).withColumns({"precio_lista_crc": F.lit("5.2e19"), "precio_oferta_crc": F.lit(""), "producto": F.lit("x 750 ml")})
    raw.unionByName(huge).write.parquet(f"{tmp_path}/raw_listings.parquet")
    spark.read.parquet(f"{small_dir}/retail_catalog.parquet").write.parquet(f"{tmp_path}/retail_catalog.parquet")
    spark.conf.set("spark.pricelens.output.dir", f"{tmp_path}/out")
    try:
        for _ in range(2):
            counts = {row.output: row.rows for row in jobs.market_report(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.pricelens.output.dir")
    assert counts["clean_listings"] == spark.read.parquet(f"{tmp_path}/out/market_report/clean_listings").count()


def test_market_report_needs_an_enabled_source(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/raw_listings.parquet").write.parquet(f"{tmp_path}/raw_listings.parquet")
    catalog = spark.read.parquet(f"{small_dir}/retail_catalog.parquet").withColumn("enabled", F.lit(False))
    catalog.write.parquet(f"{tmp_path}/retail_catalog.parquet")
    with pytest.raises(RuntimeError, match="catalog"):
        jobs.market_report(spark, str(tmp_path))
