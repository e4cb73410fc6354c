"""Collected pages: routing, readability and matching to catalog sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.defaults import RENDERED_HOST_MARKERS
from pricelens.functions.numbers import utc_date
from pricelens.sources.catalog import disabled_urls, source_catalog


def route(url: Column, markers: Sequence[str] = RENDERED_HOST_MARKERS) -> Column:
    """``rendered`` when the lower-cased URL contains a rendered-host marker, else ``static``."""
    hit = F.lit(False)
    for m in markers:
        hit = hit | F.lower(url).contains(m.lower())
    return F.when(hit, F.lit("rendered")).otherwise(F.lit("static"))


def failure_reason(route_col: Column) -> Column:
    """Why a page cannot be read, or NULL when it can.

    A static page fails on an HTTP status of 400 or more (``status N``), an
    unknown status, or a missing body; a rendered page only when its
    rendered text is missing, whatever its status.
    """
    status = F.col("status")
    return (
        F.when(
            route_col == "rendered",
            F.when(F.col("rendered_text").isNull(), F.lit("no rendered text")),
        )
        .when(status.isNull(), F.lit("status unknown"))
        .when(status >= 400, F.concat(F.lit("status "), status.cast("string")))
        .when(F.col("html").isNull(), F.lit("no html"))
    )


def route_pages(pages: DataFrame, markers: Sequence[str] = RENDERED_HOST_MARKERS) -> DataFrame:
    """One row per distinct page with its route; status and body do not matter."""
    return (
        pages.select("page_id", "url")
        .dropDuplicates(["page_id"])
        .select("page_id", "url", route(F.col("url"), markers).alias("route"))
    )


def page_status(pages: DataFrame, markers: Sequence[str] = RENDERED_HOST_MARKERS) -> DataFrame:
    """Narrow per-page facts, one row per distinct page_id (copies of a page are equal).

    Only small columns are kept, so removing repeated deliveries shuffles no
    page bodies.
    """
    r = route(F.col("url"), markers)
    return (
        pages.select(
            "page_id",
            "url",
            "fetched_at",
            r.alias("route"),
            failure_reason(r).alias("reason"),
        )
        .dropDuplicates(["page_id"])
    )


def match_sources(catalog: DataFrame, page_facts: DataFrame) -> DataFrame:
    """Pages matched to every enabled source whose URL equals the page URL exactly.

    Both sides are one row per source or page; Spark picks the join strategy
    from their sizes at run time (adaptive execution broadcasts a small
    catalog, else sort-merge with skew splitting).
    """
    sources = source_catalog(catalog).where(F.col("url").isNotNull())
    return sources.join(page_facts, "url", "inner")


def page_scan(catalog: DataFrame, pages: DataFrame, markers=RENDERED_HOST_MARKERS) -> DataFrame:
    """Readable pages of catalog sources, with retailer and category; failed pages are left out."""
    matched = match_sources(catalog, page_status(pages, markers))
    return matched.where(F.col("reason").isNull()).select(
        "retailer_id",
        "cat_pos",
        "page_id",
        "retailer",
        "category",
        "url",
        "fetched_at",
        (F.col("route") == "rendered").alias("rendered"),
    )


def failed_page_report(catalog: DataFrame, pages: DataFrame, markers=RENDERED_HOST_MARKERS) -> DataFrame:
    """Unreadable catalog pages per retailer, UTC fetch date and reason (each page once per retailer)."""
    matched = match_sources(catalog, page_status(pages, markers))
    failed = matched.where(F.col("reason").isNotNull()).select(
        "retailer_id",
        utc_date(F.col("fetched_at")).alias("fetched_on"),
        "reason",
        "page_id",
    )
    return (
        failed.dropDuplicates(["retailer_id", "page_id"])
        .groupBy("retailer_id", "fetched_on", "reason")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def orphan_pages(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages no enabled source claims: ``disabled_retailer`` or ``not_in_catalog``."""
    facts = pages.select("page_id", "url", "fetched_at").dropDuplicates(["page_id"])
    claimed = source_catalog(catalog).where(F.col("url").isNotNull()).select("url").distinct()
    orphans = facts.join(claimed, "url", "left_anti")
    disabled = disabled_urls(catalog).withColumn("disabled", F.lit(True))
    return orphans.join(disabled, "url", "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.when(F.col("disabled"), F.lit("disabled_retailer"))
        .otherwise(F.lit("not_in_catalog"))
        .alias("reason"),
    )
