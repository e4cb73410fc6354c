"""The shop catalog: retailers and their category pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enabled_entries(catalog: DataFrame) -> DataFrame:
    """Catalog entries that are enabled; a NULL flag means enabled."""
    return catalog.where(F.coalesce(F.col("enabled"), F.lit(True)))


def source_catalog(catalog: DataFrame) -> DataFrame:
    """One source row per category page of each enabled retailer, in catalog order.

    ``cat_pos`` is the page's position in the entry's categories from 1;
    NULL or empty categories give no rows, and repeated URLs or retailer
    names stay separate rows.  Catalog order is ``retailer_id, cat_pos``.
    """
    return enabled_entries(catalog).select(
        "retailer_id",
        "retailer",
        F.posexplode("categories").alias("pos0", "cat"),
    ).select(
        "retailer_id",
        (F.col("pos0") + 1).cast("int").alias("cat_pos"),
        "retailer",
        F.col("cat.name").alias("category"),
        F.col("cat.url").alias("url"),
    )


def disabled_urls(catalog: DataFrame) -> DataFrame:
    """Distinct category URLs of disabled catalog entries."""
    return (
        catalog.where(F.col("enabled") == F.lit(False))
        .select(F.explode("categories").alias("cat"))
        .select(F.col("cat.url").alias("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
