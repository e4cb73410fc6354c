"""Input checks run before the market jobs: required columns and a non-empty catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.defaults import REQUIRED_CHART_COLUMNS, REQUIRED_RAW_COLUMNS
from pricelens.operators.clean import MissingColumnsError, clean_listings, missing_columns
from pricelens.sources.catalog import source_catalog

CHECKS_SCHEMA = "check_name string, ok boolean, missing string"


def input_checks(raw: DataFrame, catalog: DataFrame) -> list[tuple[str, bool, str]]:
    """``(check_name, ok, missing)`` for the raw columns, the chart columns and the catalog.

    ``missing`` lists absent column names in ascending order, joined by a
    comma and a space.  Column checks read only schemas; the catalog check
    runs a limit-1 job.
    """
    raw_missing = missing_columns(raw, REQUIRED_RAW_COLUMNS)
    chart_missing = [] if raw_missing else missing_columns(clean_listings(raw), REQUIRED_CHART_COLUMNS)
    has_sources = not source_catalog(catalog).isEmpty()
    return [
        ("raw_columns", not raw_missing, ", ".join(raw_missing)),
        ("chart_columns", not raw_missing and not chart_missing, ", ".join(chart_missing)),
        ("catalog_sources", has_sources, ""),
    ]


def checks_table(spark: SparkSession, raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """The input checks as a three-row table."""
    return spark.createDataFrame(input_checks(raw, catalog), CHECKS_SCHEMA)


def enforce(checks: list[tuple[str, bool, str]]) -> None:
    """Stop with the failed check's message (missing names in sorted order)."""
    for name, ok, missing in checks:
        if not ok:
            if missing:
                raise MissingColumnsError(name, missing.split(", "))
            raise RuntimeError(f"{name} failed: the catalog has no enabled source page")
