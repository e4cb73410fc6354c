"""Keeping a price history up to date with pages as they are delivered.

Pages arrive in deliveries, one per UTC date of ``ingested_at``, and a delivery may
hold late pages of earlier run dates.  ``update_history`` finds the deliveries that its
ledger does not know, extracts the run dates of their pages again from all pages of
those dates, and replaces these dates in the history.  The history is written before the
ledger, so a run that stops in between is simply done again with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numbers import utc_date
from pricelens.operators import extract as X
from pricelens.operators.clean import clean_listings
from pricelens.operators.history import read_history, replace_dates

LISTING_ORDER = ("retailer_id", "cat_pos", "page_id", "pos")
COLUMNS = LISTING_ORDER + (
    "fecha_extraccion",
    "retailer",
    "categoria",
    "producto",
    "producto_normalizado",
    "retailer_normalizado",
    "presentacion_ml",
    "precio_final_crc",
    "precio_equivalente_750ml_crc",
    "segmento_precio",
)
DELIVERY = ("delivery", "pages", "checksum")


def deliveries(pages: DataFrame) -> DataFrame:
    """Each delivery with its number of page rows and a checksum of their ids.

    A delivery that is still being filled changes both, and so counts as new again.
    """
    return pages.groupBy(utc_date(F.col("ingested_at")).alias("delivery")).agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page_id", "fetched_at")).alias("checksum")
    )


def clean_run_dates(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean listings of every run date in ``pages``, each date on its own, in extraction order."""
    claimed = X.claimed_pages(pages, catalog)
    listings = X.extract_listings(X.scanned_sources(catalog, X.page_candidates(claimed)))
    ordered = listings.withColumn("seq", F.struct(*LISTING_ORDER))
    return clean_listings(ordered, extra_keys=("fecha_extraccion",)).select(*COLUMNS)


def update_history(pages: DataFrame, catalog: DataFrame, history_path: str, ledger_path: str) -> DataFrame:
    """Bring the history at ``history_path`` up to date with ``pages``, all pages that have arrived.

    Only run dates with pages in deliveries missing from the ledger at ``ledger_path``
    are worked on; without any, nothing is written.  A date left without usable rows is
    emptied.  Returns the history as read back.
    """
    spark = pages.sparkSession
    arrived = deliveries(pages)
    # Starts the ledger where there is none yet, and leaves an existing one alone.
    spark.createDataFrame([], arrived.schema).write.mode("ignore").parquet(ledger_path)
    done = spark.read.schema(arrived.schema).parquet(ledger_path)
    # One row per day of deliveries.
    new = arrived.join(done, list(DELIVERY), "left_anti").collect()
    if new:
        run_date = utc_date(F.col("fetched_at"))
        touched = pages.where(utc_date(F.col("ingested_at")).isin([row["delivery"] for row in new]))
        days = [row["day"] for row in touched.select(run_date.alias("day")).distinct().collect()]
        # The plain range reaches the scan and skips files of other months.
        first, last = F.timestamp_seconds(F.lit(_seconds(min(days)))), F.timestamp_seconds(F.lit(_seconds(max(days)) + 86_400))
        due = pages.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < last) & run_date.isin(days))
        loaded = spark.createDataFrame([(day,) for day in days], "fecha_extraccion date")
        replace_dates(clean_run_dates(due, catalog), loaded, history_path)
        spark.createDataFrame(new, arrived.schema).coalesce(1).write.mode("append").parquet(ledger_path)
    return read_history(spark, history_path, COLUMNS)


def _seconds(day) -> int:
    """Seconds from the epoch to the start of a UTC day."""
    return (day.toordinal() - 719_163) * 86_400
