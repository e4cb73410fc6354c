"""Alerts on falling prices while pages stream in.

The last seen price of every retailer's product is kept in the query's state, with
its progress in the checkpoint folder.  Pages count in the order of their arrival
(``ingested_at``, then ``page_id``), whatever the batches are; the file sink's commit
log makes every alert appear once.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelens.functions.text import normalize_key
from pricelens.operators import extract as X
from pricelens.sources.catalog import source_catalog
from pricelens.streaming.pages import _start, page_stream

ALERTS = "retailer_id bigint, producto_normalizado string, page_id bigint, fetched_us bigint, prev_price double, price double"

# Last seen products of a retailer, with the time and the price of each.
LAST_SEEN = "products array<string>, fetched_us array<bigint>, prices array<double>"

# Groups of state into which a retailer's products are dealt.
PARTS = 32


def page_prices(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every priced product of each readable page, under each retailer that claims the page."""
    claims = source_catalog(catalog).where(F.col("url").isNotNull()).select("url", "retailer_id").distinct()
    arrived = pages.withColumn("arrival", F.unix_micros("ingested_at"))
    cands = X.with_candidates(X.page_features(arrived, also=["arrival"]), also=["arrival"])
    # The outer explode brings no filter on the array's size, which Spark would push below
    # the steps that build the array and so build it again, out of single expressions.
    return (
        cands.where(F.col("reason").isNull())
        .join(claims, "url")
        .select("retailer_id", "page_id", "arrival", F.unix_micros("fetched_at").alias("fetched_us"), F.explode_outer("cands").alias("c"))
        .where(F.col("c.keep") & (F.col("c.price") > 0))
        .select("retailer_id", normalize_key(F.col("c.producto")).alias("producto_normalizado"), "page_id", "arrival", "fetched_us", "c.price")
        .where(F.col("retailer_id").isNotNull() & F.col("producto_normalizado").isNotNull())
    )


def _dropped(prev: float, price: float, percent: int) -> bool:
    """Whether ``price`` is at least ``percent`` percent below ``prev``, as the two are written."""
    return Decimal(repr(price)) * 100 <= Decimal(repr(prev)) * (100 - percent)


def price_drops(prices: DataFrame, percent: int = 10) -> DataFrame:
    """Pages on which a product costs at least ``percent`` percent less than when it was last seen.

    A page that was not fetched after the one last seen changes nothing, so late and
    redelivered pages raise no alert.  A retailer's products are kept in ``PARTS`` groups
    of state, since calling Python for every single product takes most of the time.
    """

    def alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A page's price is its lowest; only one number per product and page is held.
        pages: dict[tuple, float] = {}
        for batch in batches:
            for name, *at, price in zip(*(batch[c].tolist() for c in ("producto_normalizado", "arrival", "page_id", "fetched_us", "price"))):
                page = name, *at
                pages[page] = min(price, pages.get(page, float("inf")))
        seen = {name: (last, prev) for name, last, prev in zip(*state.get)} if state.exists else {}
        found = []
        for (name, _, page_id, fetched), price in sorted(pages.items()):
            last, prev = seen.get(name, (None, None))
            if last is not None and fetched <= last:
                continue
            if last is not None and _dropped(prev, price, percent):
                found.append((key[0], name, page_id, fetched, prev, price))
            seen[name] = fetched, price
        state.update((list(seen), [last for last, _ in seen.values()], [prev for _, prev in seen.values()]))
        if found:
            yield pd.DataFrame(found, columns=["retailer_id", "producto_normalizado", "page_id", "fetched_us", "prev_price", "price"])

    return (
        prices.withColumn("part", F.pmod(F.xxhash64("producto_normalizado"), F.lit(PARTS)))
        .groupBy("retailer_id", "part")
        .applyInPandasWithState(alerts, ALERTS, LAST_SEEN, "append", GroupStateTimeout.NoTimeout)
        .select(
            "retailer_id", "producto_normalizado", "page_id", F.timestamp_micros("fetched_us").alias("fetched_at"), "prev_price", "price"
        )
    )


def start_price_drop_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    percent: int = 10,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append an alert for every price drop to the parquet table at ``out_dir``.

    Files must land in the order in which their pages arrived.
    """
    pages = X.claimed_pages(page_stream(spark, landing_dir, max_files_per_trigger), catalog)
    writer = (
        price_drops(page_prices(pages, catalog), percent)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, interval, spark, state_partitions)
