"""Collected pages to raw listing rows.

Plan, per delivered page row and without any shuffle of page bodies:

1. route the page (rendered host or static HTML) and decide if it is readable;
2. build its candidate array: JSON-LD products, then text pairs (or the
   chunk fallback when no pair matched) for static pages, rendered line
   pairs for rendered pages;
3. tidy names, parse prices and volumes inside the array, and mark the first
   candidate per lower-cased name and price (the page-level deduplication,
   which depends only on the page, since retailer and category are
   constant within a source page).

Only then are repeated deliveries of a page removed (a shuffle of these
compact rows) and pages joined to catalog sources by URL; the explode into
listing rows comes last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.defaults import CURRENCY_MARKERS, EXTRACTION_KIND, KEYWORD, RENDERED_HOST_MARKERS
from pricelens.functions.candidates import rendered_pairs, split_lines, text_chunks, text_pairs
from pricelens.functions.html import joined_text, jsonld_bodies, text_nodes, without_comments
from pricelens.functions.jsonld import PRODUCT_TYPE, jsonld_products
from pricelens.functions.numbers import parse_price, utc_date
from pricelens.functions.text import tidy_product_name
from pricelens.functions.volume import parse_volume
from pricelens.sources.catalog import source_catalog
from pricelens.sources.pages import failure_reason, route

PAIR = T.StructType([T.StructField("name", T.StringType()), T.StructField("price_text", T.StringType())])
CHUNK = T.StructType(
    [
        T.StructField("chunk_pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_text", T.StringType()),
    ]
)
LINE = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_text", T.StringType()),
    ]
)


def _empty(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def _or_empty(arr: Column, element: T.DataType) -> Column:
    return F.coalesce(arr, _empty(element))


def page_features(
    pages: DataFrame,
    keyword: str = KEYWORD,
    markers: Sequence[str] = RENDERED_HOST_MARKERS,
    currency: Sequence[str] = CURRENCY_MARKERS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Per delivered page row: route, failure reason, visible text and every extraction array.

    Columns of ``pages`` named in ``also`` stay.  Built in projection stages so that
    each page-sized value (text, lines, comment-free HTML) is computed once and then
    only referenced.
    """
    r = route(F.col("url"), markers)
    staged = pages.select(
        "page_id",
        "url",
        "fetched_at",
        "status",
        "html",
        "rendered_text",
        *also,
        r.alias("route"),
        failure_reason(r).alias("reason"),
    ).select(
        "*",
        F.when(F.col("route") == "static", text_nodes(F.col("html"))).alias("nodes"),
        without_comments(F.col("html")).alias("bare_html"),
        F.when(
            (F.col("route") == "rendered") & F.col("rendered_text").isNotNull(),
            split_lines(F.col("rendered_text")),
        ).alias("line_list"),
    )
    # From here on rows are compact: both Python steps see text nodes and script bodies only.
    compact = staged.select(
        "*",
        jsonld_bodies(F.col("bare_html")).alias("bodies"),
        rendered_pairs(F.col("line_list"), keyword, currency=currency).alias("lines"),
    ).drop("html", "rendered_text", "bare_html", "line_list")
    read = compact.select(
        "*", joined_text(F.col("nodes")).alias("text"), jsonld_products(F.col("bodies")).alias("products")
    ).drop("nodes")
    with_pairs = read.select("*", _or_empty(text_pairs(F.col("text"), keyword, currency), PAIR).alias("pairs"))
    return with_pairs.select(
        "*",
        F.when(
            F.col("text").isNotNull() & (F.size("pairs") == 0), text_chunks(F.col("text"), keyword, currency)
        ).alias("chunks"),
    )


def _tag(arr: Column, method: str) -> Column:
    return F.transform(
        arr,
        lambda x: F.struct(
            F.lit(method).alias("method"), x["name"].alias("name"), x["price_text"].alias("price_text")
        ),
    )


def candidates() -> Column:
    """Candidate array of a page, in the order that decides which duplicate survives."""
    jsonld = _tag(
        F.filter(_or_empty(F.col("products"), PRODUCT_TYPE), lambda p: p["usable"]), "jsonld"
    )
    text = F.when(F.size("pairs") > 0, _tag(F.col("pairs"), "text_pair")).otherwise(
        _tag(_or_empty(F.col("chunks"), CHUNK), "text_chunk")
    )
    static = F.concat(jsonld, text)
    rendered = _tag(_or_empty(F.col("lines"), LINE), "rendered")
    return F.when(F.col("route") == "rendered", rendered).otherwise(static)


def _parsed(cands: Column) -> Column:
    """Number candidates, tidy names, parse prices and volumes."""
    parsed = F.transform(
        cands,
        lambda c, i: F.struct(
            (i + 1).alias("cand_pos"),
            c["method"].alias("method"),
            c["name"].alias("name"),
            c["price_text"].alias("price_text"),
            tidy_product_name(c["name"]).alias("producto"),
            parse_price(c["price_text"]).alias("price"),
        ),
    )
    return F.transform(
        parsed,
        lambda c: F.struct(
            c["cand_pos"].alias("cand_pos"),
            c["method"].alias("method"),
            c["name"].alias("name"),
            c["price_text"].alias("price_text"),
            c["producto"].alias("producto"),
            c["price"].alias("price"),
            parse_volume(c["producto"]).alias("ml"),
        ),
    )


def _dedup_key(c: Column) -> Column:
    """Page-level duplicate key of a priced candidate: lower-cased name and price."""
    return F.when(
        c["price"].isNotNull(),
        F.concat(F.lower(c["producto"]), F.lit("\u0001"), c["price"].cast("string")),
    )


def with_candidates(features: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Add ``cands``: each readable page's candidates with ``keep`` marking page-level survivors.

    A candidate survives when it has a price and is the first of its page
    with that lower-cased name and price (``array_position`` over the page's
    key array, computed once per page).
    """
    parsed = features.select(
        *also,
        "page_id",
        "url",
        "fetched_at",
        "route",
        "reason",
        F.when(F.col("reason").isNull(), _parsed(candidates())).alias("parsed"),
    )
    keyed = parsed.select("*", F.transform("parsed", _dedup_key).alias("keys"))
    return keyed.select(
        *also,
        "page_id",
        "url",
        "fetched_at",
        "route",
        "reason",
        F.transform(
            "parsed",
            lambda c, i: F.struct(
                *[c[f].alias(f) for f in ("cand_pos", "method", "name", "price_text", "producto", "price", "ml")],
                (
                    c["price"].isNotNull()
                    & (F.array_position(F.col("keys"), _dedup_key(c)) == i + 1)
                ).alias("keep"),
            ),
        ).alias("cands"),
    )


def page_candidates(
    pages: DataFrame,
    keyword: str = KEYWORD,
    markers: Sequence[str] = RENDERED_HOST_MARKERS,
    currency: Sequence[str] = CURRENCY_MARKERS,
) -> DataFrame:
    """One compact row per distinct page: facts plus its enriched candidate array.

    Candidates are built on every delivered row (repeated deliveries are
    about 1%), then copies of a page are removed on these compact rows, so no
    page body crosses the network.
    """
    return with_candidates(page_features(pages, keyword, markers, currency)).dropDuplicates(["page_id"])


def claimed_pages(pages: DataFrame, catalog: DataFrame, max_urls: int = 200_000) -> DataFrame:
    """Pages whose URL some enabled source claims, when the source URL list is provably small.

    Pruning before extraction saves the HTML work for orphan pages.  The URL
    list is broadcast into a semi-join only after a bounded count shows at
    most ``max_urls`` URLs; a larger catalog leaves the pages as they are,
    and the join after extraction drops the orphans instead (no page body is
    shuffled either way).
    """
    urls = source_catalog(catalog).where(F.col("url").isNotNull()).select("url").distinct()
    if urls.limit(max_urls + 1).count() > max_urls:
        return pages
    return pages.join(F.broadcast(urls), "url", "left_semi")


def scanned_sources(catalog: DataFrame, page_cands: DataFrame) -> DataFrame:
    """Readable (source, page) pairs with their candidates: sources joined to pages by URL."""
    sources = source_catalog(catalog).where(F.col("url").isNotNull())
    return sources.join(page_cands.where(F.col("reason").isNull()), "url", "inner")


def union_candidates(scanned: DataFrame) -> DataFrame:
    """Every candidate of each readable (source, page), numbered in survival order."""
    return scanned.select(
        "retailer_id", "cat_pos", "page_id", F.explode("cands").alias("c")
    ).select(
        "retailer_id",
        "cat_pos",
        "page_id",
        F.col("c.cand_pos").cast("int").alias("cand_pos"),
        F.col("c.method").alias("method"),
        F.col("c.name").alias("name"),
        F.col("c.price_text").alias("price_text"),
    )


def _raw_fields(c: str = "c") -> list[Column]:
    return [
        utc_date(F.col("fetched_at")).alias("fecha_extraccion"),
        F.col("retailer"),
        F.col("category").alias("categoria"),
        F.col(f"{c}.producto").alias("producto"),
        F.col(f"{c}.price").alias("precio_lista_crc"),
        F.lit(None).cast("double").alias("precio_oferta_crc"),
        F.lit(0.0).alias("descuento_pct"),
        F.col(f"{c}.ml").alias("presentacion_ml"),
        F.col("url").alias("url_fuente"),
        F.lit(EXTRACTION_KIND).alias("tipo_extraccion"),
    ]


def raw_listing_rows(scanned: DataFrame) -> DataFrame:
    """Each candidate as a ten-column raw listing row (before page deduplication)."""
    return scanned.select("*", F.explode("cands").alias("c")).select(
        "retailer_id",
        "cat_pos",
        "page_id",
        F.col("c.cand_pos").cast("int").alias("cand_pos"),
        *_raw_fields(),
    )


def dedup_page(scanned: DataFrame) -> DataFrame:
    """Survivors of the page-level deduplication, keyed by their candidate position."""
    return scanned.select(
        "retailer_id",
        "cat_pos",
        "page_id",
        F.explode(F.filter("cands", lambda c: c["keep"])).alias("c"),
    ).select(
        "retailer_id",
        "cat_pos",
        "page_id",
        F.col("c.cand_pos").cast("int").alias("cand_pos"),
        F.col("c.producto").alias("producto"),
        F.col("c.price").alias("precio_lista_crc"),
        F.col("c.ml").alias("presentacion_ml"),
    )


def extract_listings(scanned: DataFrame) -> DataFrame:
    """Raw listing rows of every readable source page; ``pos`` counts survivors from 1."""
    return scanned.select(
        "*", F.posexplode(F.filter("cands", lambda c: c["keep"])).alias("p0", "c")
    ).select(
        "retailer_id",
        "cat_pos",
        "page_id",
        (F.col("p0") + 1).cast("int").alias("pos"),
        *_raw_fields(),
    )


def with_order_column(listings: DataFrame) -> DataFrame:
    """Add ``seq``, a number that grows in extraction order: by source, page and position."""
    ordered = listings.orderBy("retailer_id", "cat_pos", "page_id", "pos")
    return ordered.select(F.monotonically_increasing_id().alias("seq"), *listings.columns)


def source_yield(catalog: DataFrame, page_cands: DataFrame) -> DataFrame:
    """Per catalog source: distinct pages at its URL, how many were skipped, and listing rows."""
    kept = F.size(F.filter("cands", lambda c: c["keep"]))
    per_url = page_cands.groupBy("url").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason").isNotNull()).alias("skipped"),
        F.sum(F.when(F.col("reason").isNull(), kept)).alias("n"),
    )
    totals = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("pages", "skipped", "n")]
    return source_catalog(catalog).join(per_url, "url", "left").select(
        "retailer_id", "cat_pos", "retailer", "category", "url", *totals
    )


def method_yield(scanned: DataFrame) -> DataFrame:
    """Candidates and page-dedup survivors per retailer and extraction method."""
    return (
        scanned.select("retailer_id", F.explode("cands").alias("c"))
        .groupBy("retailer_id", F.col("c.method").alias("method"))
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count_if(F.col("c.keep")).alias("kept"),
        )
    )


def price_source_conflicts(scanned: DataFrame) -> DataFrame:
    """Products of a source page whose structured-data price differs from the one in its visible text.

    Candidates with the same lower-cased name are one product; each side's price is its
    first one in candidate order.  Both readings come out of one aggregation.
    """
    priced = scanned.select("retailer_id", "cat_pos", "page_id", F.explode("cands").alias("c")).where(
        F.col("c.price").isNotNull() & F.col("c.producto").isNotNull()
    )

    def first_price(*methods: str) -> Column:
        return F.min(F.when(F.col("c.method").isin(*methods), F.struct("c.cand_pos", "c.price")))["price"]

    prices = priced.groupBy("retailer_id", "cat_pos", "page_id", F.lower("c.producto").alias("producto")).agg(
        first_price("jsonld").alias("structured_price"), first_price("text_pair", "text_chunk").alias("text_price")
    )
    return prices.where(F.col("structured_price") != F.col("text_price"))
