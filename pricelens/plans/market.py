"""Market runs: check, clean, and write every report output.

The clean table is written once and read back before the reports are built,
so the six outputs share it instead of recomputing the cleaning, and its
lineage is cut at a durable table (a lost executor recomputes from it, not
from the raw scan).  Each output is a separate write that replaces the
previous one, and nothing is written before the inputs have passed all checks.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelens.defaults import (
    CURRENCY_MARKERS,
    KEYWORD,
    RAW_COLUMNS,
    RENDERED_HOST_MARKERS,
    REQUIRED_CHART_COLUMNS,
)
from pricelens.operators import clean as C
from pricelens.operators import reports as R
from pricelens.operators.checks import enforce, input_checks
from pricelens.sources.csv import (
    read_listings_csv,
    read_report_csv,
    scan_text_listings,
    write_csv,
)
from pricelens.sources.tables import new_output_dir

REPORT_OUTPUTS = (
    "clean_listings",
    "retailer_category_summary",
    "quality_report",
    "retailer_mean_price",
    "retailer_coverage",
    "price_histogram",
)


@dataclass(frozen=True)
class RunSettings:
    """What a run looks for in pages, and where and how it leaves its tables."""

    keyword: str = KEYWORD
    currency: tuple[str, ...] = CURRENCY_MARKERS
    rendered_hosts: tuple[str, ...] = RENDERED_HOST_MARKERS
    out_dir: str | None = None
    fmt: str = "parquet"


def write_output(df: DataFrame, path: str, fmt: str) -> None:
    """Write a table as Parquet or CSV, replacing what was at ``path``."""
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_output(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read back what ``write_output`` wrote."""
    return read_report_csv(spark, path, schema) if fmt == "csv" else spark.read.parquet(path)


def check_inputs(raw: DataFrame, catalog: DataFrame) -> None:
    """Fail when required columns, every enabled source page or every chartable price is missing.

    Looks for the price before duplicates are removed, so it stops at the first one.
    """
    enforce(input_checks(raw, catalog))
    R.require_rows(R.chartable_prices(C.with_price_columns(C.usable_listings(C.prepare(raw)))))


def save_snapshot(spark: SparkSession, listings: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Save extracted listings, which have ``seq``, as the raw snapshot at ``path``; returns it with its types.

    For a CSV the rows are kept as a typed table as well, in a new folder, for the reports.
    """
    table = path if fmt == "parquet" else f"{new_output_dir(spark, 'snapshot')}/raw_listings"
    listings.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    if fmt == "csv":
        write_csv(written.select("seq", *RAW_COLUMNS), path)
    return written


def market_report(
    spark: SparkSession,
    raw: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Validate raw listings, clean them and write every report under ``out_dir``.

    Returns one row per written output with its row count.  Fails before
    any work when required columns or every enabled source page are missing, and
    when no chartable price remains.
    """
    check_inputs(raw, catalog)
    paths = {name: os.path.join(out_dir, name) for name in REPORT_OUTPUTS}

    table = paths["clean_listings"] if fmt == "parquet" else f"{new_output_dir(spark, 'clean')}/clean_listings"
    C.clean_listings(raw).write.mode("overwrite").parquet(table)
    clean = spark.read.parquet(table)
    chart = R.require_rows(R.chartable_prices(clean))
    if fmt == "csv":
        write_csv(clean, paths["clean_listings"])
    means = R.retailer_mean_price(chart)
    outputs = {
        "retailer_category_summary": R.retailer_category_summary(clean),
        "quality_report": R.quality_report(C.prepare(raw), clean),
        "retailer_mean_price": means,
        "retailer_coverage": R.retailer_coverage(catalog, means),
        "price_histogram": R.price_histogram(chart),
    }
    counts = {"clean_listings": clean.count()}

    def write_and_count(name: str) -> int:
        write_output(outputs[name], paths[name], fmt)
        return read_output(spark, paths[name], fmt, outputs[name].schema).count()

    # The five reports are independent small jobs over the same clean table;
    # submitting them from several threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for name, n in zip(outputs, pool.map(write_and_count, list(outputs))):
            counts[name] = n
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in REPORT_OUTPUTS], "output string, rows bigint"
    )


def replay_snapshot(
    spark: SparkSession, path: str, catalog: DataFrame, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Run the market report on the raw listings CSV that an earlier run saved at ``path``."""
    return market_report(spark, read_listings_csv(spark, path), catalog, out_dir, fmt)


def replay_saved_raw(
    spark: SparkSession, raw: DataFrame, catalog: DataFrame, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Save raw listings as CSV, read them back as a saved file, and run the market report."""
    saved = os.path.join(out_dir, "raw_listings_csv")
    write_csv(raw.select("seq", *RAW_COLUMNS), saved)
    return replay_snapshot(spark, saved, catalog, os.path.join(out_dir, "reports"), fmt)


def charts_from_saved_clean(
    spark: SparkSession, raw: DataFrame, catalog: DataFrame, out_dir: str
) -> DataFrame:
    """Rebuild the chart tables from a saved clean CSV; returns the histogram.

    The clean listings are written as CSV and read back as text, so the
    chart price goes through numeric coercion as a saved file would.
    """
    saved = os.path.join(out_dir, "clean_listings_csv")
    clean = C.clean_listings(raw)
    write_csv(clean, saved)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in clean.schema.fields])
    reread = scan_text_listings(read_report_csv(spark, saved, text_schema))
    C.require_columns(reread, REQUIRED_CHART_COLUMNS, "clean listings")
    chart = R.require_rows(R.chartable_prices(reread))
    coverage = R.retailer_coverage(catalog, R.retailer_mean_price(chart))
    coverage.write.mode("overwrite").parquet(os.path.join(out_dir, "retailer_coverage"))
    hist_path = os.path.join(out_dir, "price_histogram")
    R.price_histogram(chart).write.mode("overwrite").parquet(hist_path)
    return spark.read.parquet(hist_path)
