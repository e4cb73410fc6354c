"""Spark jobs against their reference SQL, run by DuckDB on the odd and sf0.01 tables."""

import os

import pytest

from pricelens import jobs
from pricelens.operators import clean_sql, history_sql, products_sql, reports_sql
from pricelens.sources import pages_sql, xml_sql

from sql_compare import compare, duck

CASES = {
    "csv_scan": (jobs.csv_scan, clean_sql.CSV_SCAN),
    "preview": (jobs.preview, clean_sql.PREVIEW),
    "coerce_numeric": (jobs.coerce_numeric, clean_sql.COERCE_NUMERIC),
    "final_price": (jobs.final_price, clean_sql.FINAL_PRICE),
    "equivalent_price": (jobs.equivalent_price, clean_sql.EQUIVALENT_PRICE),
    "price_segment": (jobs.price_segment, clean_sql.PRICE_SEGMENT),
    "normalize_keys": (jobs.normalize_keys, clean_sql.NORMALIZE_KEYS),
    "tidy_product_names": (jobs.tidy_product_names, clean_sql.TIDY_PRODUCT_NAMES),
    "parse_prices": (jobs.parse_prices, clean_sql.PARSE_PRICES),
    "parse_volumes": (jobs.parse_volumes, clean_sql.PARSE_VOLUMES),
    "usable_listings": (jobs.usable_listings, clean_sql.USABLE_LISTINGS),
    "dedup_listings": (jobs.dedup_listings, clean_sql.DEDUP_LISTINGS),
    "clean_listings": (jobs.clean_table, clean_sql.CLEAN_LISTINGS),
    "quarantine_rejected_listings": (jobs.quarantine_rejected_listings, clean_sql.QUARANTINE_REJECTED_LISTINGS),
    "drop_reason_breakdown": (jobs.drop_reason_breakdown, clean_sql.DROP_REASON_BREAKDOWN),
    "retailer_category_summary": (jobs.retailer_category_summary, reports_sql.RETAILER_CATEGORY_SUMMARY),
    "quality_report": (jobs.quality_report, reports_sql.QUALITY_REPORT),
    "chartable_prices": (jobs.chartable_prices, reports_sql.CHARTABLE_PRICES),
    "retailer_mean_price": (jobs.retailer_mean_price, reports_sql.RETAILER_MEAN_PRICE),
    "retailer_coverage": (jobs.retailer_coverage, reports_sql.RETAILER_COVERAGE),
    "price_histogram": (jobs.price_histogram, reports_sql.PRICE_HISTOGRAM),
    "retailer_price_ranking": (jobs.retailer_price_ranking, reports_sql.RETAILER_PRICE_RANKING),
    "segment_share_by_retailer": (jobs.segment_share_by_retailer, reports_sql.SEGMENT_SHARE_BY_RETAILER),
    "retailer_volume_mix": (jobs.retailer_volume_mix, reports_sql.RETAILER_VOLUME_MIX),
    "name_variant_clusters": (jobs.name_variant_clusters, reports_sql.NAME_VARIANT_CLUSTERS),
    "table_contract": (jobs.table_contract, reports_sql.TABLE_CONTRACT),
    "listing_snapshot_merge": (jobs.listing_snapshot_merge, history_sql.LISTING_SNAPSHOT_MERGE),
    "daily_category_price_index": (jobs.daily_category_price_index, history_sql.DAILY_CATEGORY_PRICE_INDEX),
    "top_cheapest_per_category": (jobs.top_cheapest_per_category, history_sql.TOP_CHEAPEST_PER_CATEGORY),
    "cross_retailer_price_gap": (jobs.cross_retailer_price_gap, history_sql.CROSS_RETAILER_PRICE_GAP),
    "price_change_events": (jobs.price_change_events, history_sql.PRICE_CHANGE_EVENTS),
    "new_and_delisted_products": (jobs.new_and_delisted_products, history_sql.NEW_AND_DELISTED_PRODUCTS),
    "source_catalog": (jobs.source_catalog, pages_sql.SOURCE_CATALOG),
    "route_pages": (jobs.route_pages, pages_sql.ROUTE_PAGES),
    "page_scan": (jobs.page_scan, pages_sql.PAGE_SCAN),
    "failed_page_report": (jobs.failed_page_report, pages_sql.FAILED_PAGE_REPORT),
    "orphan_pages": (jobs.orphan_pages, pages_sql.ORPHAN_PAGES),
    "offer_discount_summary": (jobs.offer_discount_summary, reports_sql.OFFER_DISCOUNT_SUMMARY),
    "retailer_price_index": (jobs.retailer_price_index, history_sql.RETAILER_PRICE_INDEX),
    "category_price_trend": (jobs.category_price_trend, history_sql.CATEGORY_PRICE_TREND),
    "same_product_candidates": (jobs.same_product_candidates, products_sql.SAME_PRODUCT_CANDIDATES),
    "csv_sink": (jobs.csv_sink, clean_sql.CSV_SCAN),
    "charts_from_saved_clean": (jobs.charts_from_saved_clean, reports_sql.PRICE_HISTOGRAM),
    "market_report": (jobs.market_report, reports_sql.MARKET_REPORT_COUNTS),
    "replay_saved_raw": (jobs.replay_saved_raw, reports_sql.MARKET_REPORT_COUNTS),
    "indicator_xml_scan": (jobs.indicator_xml_scan, xml_sql.INDICATOR_XML_SCAN),
    "indicator_range": (jobs.indicator_range, xml_sql.INDICATOR_RANGE),
    "union_indicators": (jobs.union_indicators, xml_sql.UNION_INDICATORS),
    "indicator_load": (jobs.indicator_load, xml_sql.INDICATOR_LOAD),
    "indicator_daily_series": (jobs.indicator_daily_series, xml_sql.INDICATOR_DAILY_SERIES),
    "indicator_monthly_average": (jobs.indicator_monthly_average, xml_sql.INDICATOR_MONTHLY_AVERAGE),
    "fx_spread_daily": (jobs.fx_spread_daily, xml_sql.FX_SPREAD_DAILY),
    "indicator_missing_values": (jobs.indicator_missing_values, xml_sql.INDICATOR_MISSING_VALUES),
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    compare(job(spark, data_dir), duck(data_dir), sql)


XML_CASES = sorted(n for n in CASES if n.startswith(("indicator", "union_ind", "fx_")))


@pytest.mark.parametrize("name", XML_CASES)
def test_xml_layout_check_agrees_at_larger_scale(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.1")
    job, sql = CASES[name]
    compare(job(spark, data_dir), duck(data_dir), sql)
