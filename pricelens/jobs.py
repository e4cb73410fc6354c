"""Runnable jobs: one function of ``(spark, data_dir)`` per report or table.

``data_dir`` is a collection folder holding the parquet tables
``retail_catalog``, ``collected_pages``, ``raw_listings``, ``indicator_list``
and ``indicator_responses``.  Jobs that write tables write them under a new
folder inside the cluster's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.defaults import RAW_COLUMNS
from pricelens.functions.numbers import parse_price, utc_date
from pricelens.functions.text import normalize_key, tidy_product_name
from pricelens.functions.volume import parse_volume
from pricelens.functions.html import jsonld_bodies, visible_text, without_comments
from pricelens.functions import jsonld as J
from pricelens.operators import clean as C
from pricelens.operators.checks import checks_table
from pricelens.operators import extract as X
from pricelens.operators import history as H
from pricelens.operators import indicators as I
from pricelens.operators import exchange
from pricelens.operators import monitoring
from pricelens.operators import reports as R
from pricelens.operators import promotions
from pricelens.operators.products import same_product_candidates as same_products
from pricelens.plans import market as M
from pricelens.plans.incremental import LISTING_ORDER, update_history
from pricelens.sources import pages as P
from pricelens.sources.catalog import source_catalog as flatten_catalog
from pricelens.sources.csv import read_listings_csv, scan_text_listings, write_csv
from pricelens.sources.tables import job_output_dir, new_output_dir, read_table, spread

# A date range, dd/MM/yyyy, that holds every indicator value.
ALL_DAYS = ("01/01/1900", "31/12/2999")


# ---------------------------------------------------------------- inputs


def raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved raw listings as a CSV reader sees them (text, missing tokens as NULL)."""
    return scan_text_listings(spread(read_table(spark, data_dir, "raw_listings")))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings of the saved raw listings (not written)."""
    return C.clean_listings(raw_text(spark, data_dir))


def _written_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- scans and sinks


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings read with a declared all-text schema, missing tokens as NULL."""
    return raw_text(spark, data_dir)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw listings as CSV (BOM, header, doubled quotes) and read the result back."""
    out = job_output_dir(spark, "csv_sink")
    raw = read_table(spark, data_dir, "raw_listings")
    write_csv(raw, out)
    return read_listings_csv(spark, out)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five saved raw rows in file order."""
    return R.preview(raw_text(spark, data_dir))


# ---------------------------------------------------------------- column jobs


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price, offer, volume and discount as numbers (plain number parsing, invalid text NULL)."""
    return C.coerce_numeric(raw_text(spark, data_dir)).select(
        "seq", "precio_lista_crc", "precio_oferta_crc", "presentacion_ml", "descuento_pct"
    )


def final_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer price when present, else list price, per raw row."""
    return C.with_final_price(C.coerce_numeric(raw_text(spark, data_dir))).select(
        "seq", "precio_final_crc"
    )


def equivalent_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per 750 ml of each raw row, rounded to cents (binary, ties to even)."""
    df = C.with_final_price(C.coerce_numeric(raw_text(spark, data_dir)))
    return df.select(
        "seq",
        C.equivalent_price(F.col("precio_final_crc"), F.col("presentacion_ml")).alias(
            "precio_equivalente_750ml_crc"
        ),
    )


def price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price segment of each raw row's rounded 750 ml price."""
    df = equivalent_price(spark, data_dir)
    return df.select("seq", C.price_segment(F.col("precio_equivalente_750ml_crc")).alias("segmento_precio"))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and retailer matching keys of each raw row."""
    return raw_text(spark, data_dir).select(
        "seq",
        normalize_key(F.col("producto")).alias("producto_normalizado"),
        normalize_key(F.col("retailer")).alias("retailer_normalizado"),
    )


def tidy_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names with white space collapsed and edge punctuation trimmed."""
    return raw_text(spark, data_dir).select(
        "seq", tidy_product_name(F.col("producto")).alias("producto_tidy")
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price text with mixed separators parsed to a number."""
    return raw_text(spark, data_dir).select("seq", parse_price(F.col("precio_lista_crc")).alias("price"))


def parse_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume in ml read from each product name."""
    return raw_text(spark, data_dir).select("seq", parse_volume(F.col("producto")).alias("presentacion_ml"))


def usable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that can support a price comparison."""
    return C.usable_listings(C.prepare(raw_text(spark, data_dir))).select(
        "seq", "producto_normalizado", "precio_final_crc", "presentacion_ml"
    )


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First usable row per retailer key, product key and final price, with group size."""
    usable = C.usable_listings(C.prepare(raw_text(spark, data_dir)))
    return C.dedup_listings(usable).select(
        "seq", "retailer_normalizado", "producto_normalizado", "precio_final_crc", "dups"
    )


# ---------------------------------------------------------------- cleaning and reports


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings, written as a parquet table and read back."""
    out = job_output_dir(spark, "clean_listings")
    return _written_parquet(spark, clean_table(spark, data_dir), f"{out}/clean_listings")


def table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and row checks of the inputs, one row per check (see ``operators.checks``)."""
    return checks_table(spark, raw_text(spark, data_dir), read_table(spark, data_dir, "retail_catalog"))


def retailer_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer and category: products and mean, min, max 750 ml price."""
    return R.retailer_category_summary(clean_table(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine data-quality metrics of raw against clean listings."""
    raw = raw_text(spark, data_dir)
    return R.quality_report(C.prepare(raw), C.clean_listings(raw))


def chartable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with a retailer and a positive 750 ml price; fails when none remain."""
    out = job_output_dir(spark, "chartable_prices")
    chart = R.chartable_prices(clean_table(spark, data_dir)).select("seq", "retailer", R.PRICE)
    return R.require_rows(_written_parquet(spark, chart, f"{out}/chartable_prices"))


def retailer_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean 750 ml price per retailer over chartable rows."""
    return R.retailer_mean_price(R.chartable_prices(clean_table(spark, data_dir)))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chartable 750 ml prices counted in ten equal-width bins."""
    return R.price_histogram(R.chartable_prices(clean_table(spark, data_dir)))


def retailer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled catalog retailer with its mean price or a no-data label."""
    means = R.retailer_mean_price(R.chartable_prices(clean_table(spark, data_dir)))
    return R.retailer_coverage(read_table(spark, data_dir, "retail_catalog"), means)


def retailer_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailers ranked by ascending mean 750 ml price."""
    return R.retailer_price_ranking(clean_table(spark, data_dir))


def segment_share_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each price segment per retailer."""
    return R.segment_share_by_retailer(clean_table(spark, data_dir))


def retailer_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each pack size per retailer key."""
    return R.retailer_volume_mix(clean_table(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the 750 ml price per category."""
    return R.approx_price_quantiles(clean_table(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct product keys per retailer key."""
    return R.approx_distinct_products(clean_table(spark, data_dir))


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys written several ways, with their most common spelling."""
    return R.name_variant_clusters(C.with_keys(raw_text(spark, data_dir)))


def quarantine_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with their first reason, written as the quarantine table."""
    out = job_output_dir(spark, "quarantine")
    rejected = C.rejected_listings(raw_text(spark, data_dir))
    return _written_parquet(spark, rejected, f"{out}/quarantine")


def drop_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per retailer key by cleaning outcome."""
    return C.drop_reason_breakdown(raw_text(spark, data_dir))


# ---------------------------------------------------------------- pages and extraction


class NoSourcesError(RuntimeError):
    """The catalog has no enabled source page."""


class EmptyExtractionError(RuntimeError):
    """Extraction gave no listing row."""


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_catalog")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "collected_pages"))


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    pages = X.claimed_pages(_pages(spark, data_dir), catalog)
    return X.scanned_sources(catalog, X.page_candidates(pages))


def _features_once(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Selected feature columns, one row per distinct page."""
    return X.page_features(_pages(spark, data_dir)).select("page_id", *cols).dropDuplicates(["page_id"])


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One source row per category page of each enabled retailer."""
    return flatten_catalog(_catalog(spark, data_dir))


def route_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is read from rendered text or from HTML."""
    return P.route_pages(_pages(spark, data_dir))


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable pages of catalog sources, with retailer and category."""
    return P.page_scan(_catalog(spark, data_dir), _pages(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages no enabled source claims, with the reason."""
    return P.orphan_pages(_catalog(spark, data_dir), _pages(spark, data_dir))


def failed_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable catalog pages per retailer, fetch date and reason."""
    return P.failed_page_report(_catalog(spark, data_dir), _pages(spark, data_dir))


def html_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of each page's HTML."""
    pages = _pages(spark, data_dir).where(F.col("html").isNotNull())
    return pages.select("page_id", visible_text(F.col("html")).alias("text")).dropDuplicates(["page_id"])


def jsonld_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured-data script bodies of each page, in document order."""
    pages = _pages(spark, data_dir).where(F.col("html").isNotNull())
    bare = pages.select("page_id", without_comments(F.col("html")).alias("bare"))
    blocks = bare.select("page_id", jsonld_bodies(F.col("bare")).alias("bodies")).dropDuplicates(
        ["page_id"]
    )
    return blocks.select("page_id", F.posexplode("bodies").alias("p0", "body")).select(
        "page_id", (F.col("p0") + 1).cast("int").alias("block_pos"), "body"
    )


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir).where(F.col("html").isNotNull())
    bare = pages.select("page_id", without_comments(F.col("html")).alias("bare"))
    bodies = bare.select("page_id", jsonld_bodies(F.col("bare")).alias("bodies"))
    prods = bodies.select("page_id", J.jsonld_products(F.col("bodies")).alias("products")).dropDuplicates(
        ["page_id"]
    )
    return prods.select("page_id", F.explode("products").alias("p"))


def jsonld_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product objects found in each structured-data block."""
    return _products(spark, data_dir).select(
        "page_id",
        F.col("p.block_pos").alias("block_pos"),
        F.col("p.prod_pos").alias("prod_pos"),
        F.col("p.name").alias("name"),
        F.col("p.offers").alias("offers"),
    )


def offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First usable offer price of each structured-data product."""
    return _products(spark, data_dir).where(F.col("p.usable")).select(
        "page_id",
        F.col("p.block_pos").alias("block_pos"),
        F.col("p.prod_pos").alias("prod_pos"),
        F.col("p.name").alias("name"),
        F.col("p.price_text").alias("price_text"),
        parse_price(F.col("p.price_text")).alias("price"),
    )


def text_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-then-amount pairs in the text of static pages."""
    feats = _features_once(spark, data_dir, ["route", "pairs"])
    return (
        feats.where(F.col("route") == "static")
        .select("page_id", F.posexplode("pairs").alias("p0", "p"))
        .select(
            "page_id",
            (F.col("p0") + 1).cast("int").alias("pair_pos"),
            F.col("p.name").alias("name"),
            F.col("p.price_text").alias("price_text"),
        )
    )


def text_chunk_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk candidates of static pages where no pair matched."""
    feats = _features_once(spark, data_dir, ["route", "chunks"])
    return (
        feats.where(F.col("route") == "static")
        .select("page_id", F.explode("chunks").alias("c"))
        .select(
            "page_id",
            F.col("c.chunk_pos").cast("int").alias("chunk_pos"),
            F.col("c.name").alias("name"),
            F.col("c.price_text").alias("price_text"),
        )
    )


def rendered_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines of rendered pages paired with their price line."""
    feats = _features_once(spark, data_dir, ["lines"])
    return feats.select("page_id", F.explode("lines").alias("l")).select(
        "page_id",
        F.col("l.line_no").cast("int").alias("line_no"),
        F.col("l.name").alias("name"),
        F.col("l.price_text").alias("price_text"),
    )


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of each readable source page, in survival order."""
    return X.union_candidates(_scanned(spark, data_dir))


def raw_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate as a raw listing row, before page deduplication."""
    return X.raw_listing_rows(_scanned(spark, data_dir))


def dedup_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates that survive the page-level deduplication."""
    return X.dedup_page(_scanned(spark, data_dir))


def extracted(spark: SparkSession, data_dir: str, settings: M.RunSettings = M.RunSettings()) -> DataFrame:
    """Listing rows of all readable source pages; fails when the catalog has no enabled source."""
    catalog = _catalog(spark, data_dir)
    if flatten_catalog(catalog).where(F.col("url").isNotNull()).isEmpty():
        raise NoSourcesError("the catalog has no enabled source page")
    pages = X.claimed_pages(_pages(spark, data_dir), catalog)
    looked_for = settings.keyword, settings.rendered_hosts, settings.currency
    return X.extract_listings(X.scanned_sources(catalog, X.page_candidates(pages, *looked_for)))


def numbered(spark: SparkSession, listings: DataFrame) -> DataFrame:
    """Extracted rows with their order column; fails when there are none.

    The rows are stored once as they come, so that neither this check nor the sort
    extracts them again, and no earlier output is touched before they are there.
    """
    path = f"{new_output_dir(spark, 'extraction')}/listings"
    rows = _written_parquet(spark, listings, path)
    if rows.isEmpty():
        raise EmptyExtractionError("extraction gave no listing row")
    return X.with_order_column(rows)


def save_raw_snapshot(spark: SparkSession, listings: DataFrame, path: str) -> DataFrame:
    """Write extracted rows with their order column as the raw snapshot, replacing the last one."""
    return M.save_snapshot(spark, numbered(spark, listings), path)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw listings, write them as the raw snapshot (with ``seq``), return them."""
    out = job_output_dir(spark, "extract_listings")
    snapshot = save_raw_snapshot(spark, extracted(spark, data_dir), f"{out}/raw_listings")
    return snapshot.drop("seq")


def source_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, skipped pages and listing rows per catalog source."""
    catalog = _catalog(spark, data_dir)
    return X.source_yield(catalog, X.page_candidates(X.claimed_pages(_pages(spark, data_dir), catalog)))


def method_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and survivors per retailer and extraction method."""
    return X.method_yield(_scanned(spark, data_dir))


def price_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose structured-data price differs from the price in the page's visible text."""
    return X.price_source_conflicts(_scanned(spark, data_dir))


def page_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts shown as a struck-out old price before the current one."""
    return promotions.page_promotions(_catalog(spark, data_dir), _pages(spark, data_dir))


def source_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates on which a catalog source gave no listings, or unusually few, with the cause."""
    catalog, pages = _catalog(spark, data_dir), _pages(spark, data_dir)
    run_dates = read_table(spark, data_dir, "collected_pages").select(utc_date(F.col("fetched_at")).alias("fecha")).distinct()
    return monitoring.source_gap_report(catalog, run_dates, X.page_candidates(X.claimed_pages(pages, catalog)))


def implausible_price_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted listings whose 750 ml price is far from the median of their category.

    The clean listings are stored first, so that the pages are read once.
    """
    listings = X.extract_listings(_scanned(spark, data_dir)).withColumn("seq", F.struct(*LISTING_ORDER))
    out = new_output_dir(spark, "implausible_price_review")
    return monitoring.implausible_prices(_written_parquet(spark, C.clean_listings(listings), f"{out}/clean_listings"))


# ---------------------------------------------------------------- end-to-end runs


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, clean and write every report output from the saved raw listings."""
    out = job_output_dir(spark, "market_report")
    return M.market_report(spark, raw_text(spark, data_dir), _catalog(spark, data_dir), out)


def replay_saved_raw(spark: SparkSession, data_dir: str, saved_raw: str | None = None) -> DataFrame:
    """Reload a saved raw listings CSV and produce every report output from it.

    Without the path ``saved_raw``, the table ``raw_listings`` is saved as CSV first.
    """
    out = job_output_dir(spark, "replay_saved_raw")
    if saved_raw:
        return M.replay_snapshot(spark, saved_raw, _catalog(spark, data_dir), f"{out}/reports")
    raw = read_table(spark, data_dir, "raw_listings")
    return M.replay_saved_raw(spark, raw, _catalog(spark, data_dir), out)


def charts_from_saved_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the chart tables from a saved clean listings CSV; returns the histogram."""
    out = job_output_dir(spark, "charts_from_saved_clean")
    return M.charts_from_saved_clean(spark, raw_text(spark, data_dir), _catalog(spark, data_dir), out)


def full_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings, save the raw snapshot, then produce every report output from it."""
    out = job_output_dir(spark, "full_market_run")
    snapshot = save_raw_snapshot(spark, extracted(spark, data_dir), f"{out}/raw_listings")
    report = M.market_report(spark, snapshot, _catalog(spark, data_dir), f"{out}/reports")
    raw_row = spark.createDataFrame([("raw_listings", snapshot.count())], "output string, rows bigint")
    return raw_row.unionByName(report)


def custom_market_run(
    spark: SparkSession, data_dir: str, settings: M.RunSettings = M.RunSettings(keyword="Espumoso", fmt="csv")
) -> DataFrame:
    """Extract and report with another market's settings, by default sparkling wines as CSV files.

    The output folder then holds ``raw_listings`` and every report under its own name,
    replacing those of an earlier run; returns the category summary read from there.
    """
    out = settings.out_dir or job_output_dir(spark, "custom_market_run")
    listings = numbered(spark, extracted(spark, data_dir, settings))
    typed = M.save_snapshot(spark, listings, f"{new_output_dir(spark, 'custom_market_run')}/raw_listings")
    catalog = _catalog(spark, data_dir)
    M.check_inputs(typed, catalog)
    M.write_output(typed.select("seq", *RAW_COLUMNS), f"{out}/raw_listings", settings.fmt)
    M.market_report(spark, typed, catalog, out, settings.fmt)
    summary = R.retailer_category_summary(C.clean_listings(typed)).schema
    return M.read_output(spark, f"{out}/retailer_category_summary", settings.fmt, summary)


def replay_live_snapshot(spark: SparkSession, data_dir: str, saved_raw: str | None = None) -> DataFrame:
    """Rebuild every report from the raw CSV of an earlier live run; returns the quality report.

    The pages are only read when no path ``saved_raw`` is given: then a live run's
    snapshot is extracted and saved first.
    """
    out = job_output_dir(spark, "replay_live_snapshot")
    if not saved_raw:
        saved_raw = f"{out}/raw_listings"
        M.save_snapshot(spark, numbered(spark, extracted(spark, data_dir)), saved_raw, "csv")
    M.replay_snapshot(spark, saved_raw, _catalog(spark, data_dir), f"{out}/reports")
    return spark.read.parquet(f"{out}/reports/quality_report")


# ---------------------------------------------------------------- indicators


def _indicator_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "indicator_responses"),
        read_table(spark, data_dir, "indicator_list"),
    )


def indicator_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows of every readable indicator response."""
    responses, names = _indicator_inputs(spark, data_dir)
    return I.indicator_xml_scan(responses, names)


def indicator_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of listed indicators inside the default date range."""
    responses, names = _indicator_inputs(spark, data_dir)
    return I.indicator_range(I.indicator_xml_scan(responses, names), names)


def union_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-indicator observation tables of the listed codes, combined by column name."""
    responses, names = _indicator_inputs(spark, data_dir)
    obs = I.indicator_xml_scan(responses, names)
    # The indicator list is a request parameter of a few codes.
    codes = [r["code"] for r in names.select("code").distinct().orderBy("code").collect()]
    return I.union_indicators(I.split_by_indicator(obs, codes))


def indicator_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested indicators in the default range; unusable responses go to a quarantine table."""
    responses, names = _indicator_inputs(spark, data_dir)
    out = job_output_dir(spark, "indicator_load")
    return I.load_indicators(spark, responses, names, f"{out}/quarantine")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    responses, names = _indicator_inputs(spark, data_dir)
    ranged = I.indicator_range(I.indicator_xml_scan(responses, names), names)
    return I.indicator_daily_series(ranged, responses)


def _all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series of every listed indicator, without a date limit."""
    responses, names = _indicator_inputs(spark, data_dir)
    return I.indicator_daily_series(I.indicator_range(I.indicator_xml_scan(responses, names), names, *ALL_DAYS), responses)


def indicator_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per indicator and day, the latest request winning."""
    return _daily(spark, data_dir)


def indicator_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean, min and max of each indicator's daily values."""
    return I.indicator_monthly_average(_daily(spark, data_dir))


def fx_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dollar selling minus buying rate."""
    return I.fx_spread_daily(_daily(spark, data_dir), read_table(spark, data_dir, "indicator_list"))


def indicator_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator days present in responses but never with a value."""
    responses, names = _indicator_inputs(spark, data_dir)
    return I.indicator_missing_values(I.indicator_range(I.indicator_xml_scan(responses, names), names))


def usd_equivalent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean 750 ml prices in dollars at the selling rate in force."""
    return I.usd_equivalent_prices(
        clean_table(spark, data_dir), _daily(spark, data_dir), read_table(spark, data_dir, "indicator_list")
    )


# ---------------------------------------------------------------- weekly history


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean listings of every run date, as the history table holds them."""
    return H.clean_by_run_date(raw_text(spark, data_dir))


def listing_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run date of the raw listings into the history table and return it."""
    out = job_output_dir(spark, "history")
    return H.merge_snapshots(spark, raw_text(spark, data_dir), f"{out}/history")


def daily_category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category summary per run date from the history."""
    return H.daily_category_price_index(_history(spark, data_dir))


def top_cheapest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cheapest listings per run date and category."""
    return H.top_cheapest_per_category(_history(spark, data_dir))


def cross_retailer_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest and dearest price of products sold by several retailers."""
    return H.cross_retailer_price_gap(_history(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes of a retailer's product between its run dates."""
    return H.price_change_events(_history(spark, data_dir))


def new_and_delisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products appearing at or leaving a retailer between run dates."""
    return H.new_and_delisted_products(_history(spark, data_dir))


def category_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median 750 ml price per category and run date, and its change over seven days."""
    return H.category_price_trend(_history(spark, data_dir))


def real_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly chained price index of the same products, also net of consumer-price inflation."""
    monthly = I.indicator_monthly_average(_all_days(spark, data_dir))
    return H.real_price_index(_history(spark, data_dir), I.monthly_cpi(monthly, read_table(spark, data_dir, "indicator_list")))


def exchange_rate_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a change in the dollar's selling rate reaches prices after 0 to 8 weeks."""
    out = new_output_dir(spark, "exchange_rate_pass_through")
    steps = _written_parquet(spark, exchange.price_steps(_history(spark, data_dir)), f"{out}/price_steps")
    rates = I.named_series(_all_days(spark, data_dir), read_table(spark, data_dir, "indicator_list"))
    return exchange.exchange_rate_pass_through(steps, rates)


def incremental_history_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the price history up to date with newly arrived pages, redoing only the run dates they touch.

    With a fixed output folder, a later run continues where the last one ended.
    """
    out = job_output_dir(spark, "incremental_history")
    return update_history(_pages(spark, data_dir), _catalog(spark, data_dir), f"{out}/history", f"{out}/deliveries")


def retailer_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retailer's prices relative to the market median per run date."""
    return H.retailer_price_index(_history(spark, data_dir))


def same_product_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of differently written product names that may mean the same product."""
    # The names are read several times; from a stored table, each reading is a small plan.
    out = job_output_dir(spark, "same_product_candidates")
    names = clean_table(spark, data_dir).select("presentacion_ml", "producto_normalizado").distinct()
    return same_products(_written_parquet(spark, names, f"{out}/product_names"))


def offer_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and depth of real offers per retailer and category."""
    return R.offer_discount_summary(clean_table(spark, data_dir))
