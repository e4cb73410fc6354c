"""Discounts that pages show as a struck-out old price before the current one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.defaults import CURRENCY_MARKERS, KEYWORD, RENDERED_HOST_MARKERS
from pricelens.functions.candidates import mark_struck_amounts, named_products, struck_price_pairs
from pricelens.functions.html import has_struck_text, shown_markup, text_marking_struck
from pricelens.functions.numbers import parse_price, utc_date
from pricelens.functions.text import tidy_product_name
from pricelens.sources.pages import failure_reason, match_sources, route


def page_promotions(
    catalog: DataFrame,
    pages: DataFrame,
    keyword: str = KEYWORD,
    markers: Sequence[str] = RENDERED_HOST_MARKERS,
    currency: Sequence[str] = CURRENCY_MARKERS,
) -> DataFrame:
    """One row per promotion on a readable static page, under each source that claims the page.

    Pages without struck-out text are dropped before any of their text is read.
    Repeated deliveries are removed on the promotions alone, so no page body is shuffled.
    """
    kind = route(F.col("url"), markers)
    static = pages.where((kind == "static") & failure_reason(kind).isNull() & has_struck_text(F.col("html")))
    page = ["page_id", "url", "fetched_at"]
    text = text_marking_struck(F.col("markup"), lambda node: mark_struck_amounts(node, currency))
    marked = (
        static.select(*page, shown_markup(F.col("html")).alias("markup"))
        .select(*page, text.alias("text"))
        .select(*page, named_products(F.col("text"), keyword).alias("text"))
    )
    priced = F.transform(
        struck_price_pairs(F.col("text"), keyword, currency),
        lambda p: F.struct(
            tidy_product_name(p["name"]).alias("producto"),
            parse_price(p["old_text"]).alias("old"),
            parse_price(p["new_text"]).alias("new"),
        ),
    )
    found = (
        marked.select(*page, priced.alias("priced"))
        .select(*page, F.filter("priced", lambda p: (p["new"] > 0) & (p["new"] < p["old"])).alias("promotions"))
        .where(F.size("promotions") > 0)
        .dropDuplicates(["page_id"])
    )
    return match_sources(catalog, found).select("*", F.posexplode("promotions").alias("at", "p")).select(
        "retailer_id",
        "cat_pos",
        "page_id",
        (F.col("at") + 1).cast("int").alias("pos"),
        utc_date(F.col("fetched_at")).alias("fecha_extraccion"),
        "p.producto",
        F.col("p.old").alias("precio_lista_crc"),
        F.col("p.new").alias("precio_oferta_crc"),
        ((F.col("p.old") - F.col("p.new")) / F.col("p.old") * 100.0).alias("descuento_pct"),
    )
