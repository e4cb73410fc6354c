"""Weekly history of clean listings and the analyses built on it.

The history is a parquet table partitioned by run date.  Loading run dates
cleans each date on its own (deduplication within the date) and overwrites
exactly the partitions of the dates being loaded (dynamic partition
overwrite), so reloading a date replaces it, dates can be loaded in any
order, and a rerun after a failure converges to the same table.

Analyses aggregate first and only then use windows, so a window never holds
more than one row per (retailer, product, date) or (retailer, date).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelens.functions.numbers import cents_mean, iso_date, to_cents
from pricelens.operators.clean import clean_listings

HISTORY_COLUMNS = (
    "seq",
    "fecha_extraccion",
    "retailer",
    "categoria",
    "producto",
    "precio_final_crc",
    "producto_normalizado",
    "retailer_normalizado",
    "presentacion_ml",
    "precio_equivalente_750ml_crc",
    "segmento_precio",
)
PRICE = "precio_equivalente_750ml_crc"


def clean_by_run_date(raw: DataFrame) -> DataFrame:
    """Clean listings of each run date on its own; rows with no valid date are left out."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    day = iso_date(F.col("fecha_extraccion"), types.get("fecha_extraccion"))
    dated = raw.where(day.isNotNull())
    return clean_listings(dated, extra_keys=("fecha_extraccion",)).select(*HISTORY_COLUMNS)


def merge_snapshots(spark: SparkSession, raw: DataFrame, history_path: str) -> DataFrame:
    """Upsert the run dates present in ``raw`` into the history table at ``history_path``.

    Each date's partition is replaced, never appended to.  A row that holds only
    the date is written with it, so a date reloaded without any usable row loses
    its former rows too.  Returns the whole history as read back from storage.
    """
    clean = clean_by_run_date(raw)
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    day = iso_date(F.col("fecha_extraccion"), types.get("fecha_extraccion"))
    replace_dates(clean, raw.select(day.alias("fecha_extraccion")).dropna().distinct(), history_path)
    return read_history(spark, history_path)


def replace_dates(clean: DataFrame, loaded: DataFrame, history_path: str) -> None:
    """Replace the partitions of the run dates in ``loaded`` by the rows of ``clean``, which hold no others."""
    (
        clean.unionByName(loaded, allowMissingColumns=True)
        .hint("rebalance", "fecha_extraccion")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fecha_extraccion")
        .parquet(history_path)
    )


def merge_run_date(spark: SparkSession, raw: DataFrame, run_date: str, history_path: str) -> DataFrame:
    """Upsert one run date (ISO text) into the history: that date's partition is replaced.

    This is the weekly load; ``merge_snapshots`` is the same upsert for every
    date present in ``raw`` at once (a backfill).
    """
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    day = iso_date(F.col("fecha_extraccion"), types.get("fecha_extraccion"))
    return merge_snapshots(spark, raw.where(day == F.to_date(F.lit(run_date))), history_path)


def read_history(
    spark: SparkSession, history_path: str, columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """The clean listings of the history; they all have a final price, unlike the rows that mark a load."""
    return spark.read.parquet(history_path).where(F.col("precio_final_crc").isNotNull()).select(*columns)


def daily_category_price_index(history: DataFrame) -> DataFrame:
    """Per run date, retailer and category: rows, and mean (cents, ties to even), min, max price."""
    cents = to_cents(F.col(PRICE))
    return (
        history.where(
            F.col("fecha_extraccion").isNotNull()
            & F.col("retailer").isNotNull()
            & F.col("categoria").isNotNull()
        )
        .groupBy("fecha_extraccion", "retailer", "categoria")
        .agg(
            F.count(F.lit(1)).alias("productos"),
            cents_mean(F.sum(cents), F.count(cents)).alias("precio_promedio_750ml_crc"),
            F.min(PRICE).alias("precio_min_750ml_crc"),
            F.max(PRICE).alias("precio_max_750ml_crc"),
        )
    )


def top_cheapest_per_category(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cheapest rows per run date and category (price, then seq).

    ``row_number() <= k`` plans as a group limit applied before and after the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    order = Window.partitionBy("fecha_extraccion", "categoria").orderBy(F.col(PRICE).asc(), F.col("seq").asc())
    ranked = history.where(F.col("categoria").isNotNull() & F.col(PRICE).isNotNull()).select(
        "fecha_extraccion", "categoria", "seq", "retailer", "producto", PRICE,
        F.row_number().over(order).alias("rank"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "fecha_extraccion", "categoria", F.col("rank").cast("int").alias("rank"),
        "seq", "retailer", "producto", PRICE,
    )


def cross_retailer_price_gap(history: DataFrame) -> DataFrame:
    """Products sold by 2+ retailer keys on a run date: cheapest and dearest price, cheapest retailer.

    Two aggregations (per retailer, then per product) keep a hot product's
    rows combined before any shuffle.
    """
    per_retailer = (
        history.where(F.col(PRICE).isNotNull() & F.col("retailer_normalizado").isNotNull())
        .groupBy("fecha_extraccion", "producto_normalizado", "retailer_normalizado")
        .agg(F.min(PRICE).alias("lo"), F.max(PRICE).alias("hi"))
    )
    per_product = per_retailer.groupBy("fecha_extraccion", "producto_normalizado").agg(
        F.count(F.lit(1)).alias("retailers"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        F.min(F.struct("lo", "retailer_normalizado")).alias("cheapest"),
    )
    return per_product.where(F.col("retailers") >= 2).select(
        "fecha_extraccion",
        "producto_normalizado",
        "retailers",
        "min_price",
        "max_price",
        (F.col("max_price") - F.col("min_price")).alias("gap"),
        F.col("cheapest.retailer_normalizado").alias("cheapest_retailer"),
    )


def price_change_events(history: DataFrame) -> DataFrame:
    """Price changes of a retailer's product between the run dates it was seen on.

    The price on a date is the lowest final price of the pair's rows that
    date; one row per date whose price differs from the previous appearance.
    """
    daily = (
        history.where(F.col("retailer_normalizado").isNotNull())
        .groupBy("retailer_normalizado", "producto_normalizado", "fecha_extraccion")
        .agg(F.min("precio_final_crc").alias("price"))
    )
    w = Window.partitionBy("retailer_normalizado", "producto_normalizado").orderBy("fecha_extraccion")
    with_prev = daily.select(
        "*",
        F.lag("fecha_extraccion").over(w).alias("prev_fecha"),
        F.lag("price").over(w).alias("prev_price"),
    )
    return with_prev.where(
        F.col("prev_fecha").isNotNull() & (F.col("price") != F.col("prev_price"))
    ).select(
        "retailer_normalizado",
        "producto_normalizado",
        "fecha_extraccion",
        "prev_fecha",
        "prev_price",
        "price",
        ((F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100.0).alias("change_pct"),
    )


def new_and_delisted_products(history: DataFrame) -> DataFrame:
    """Product keys that appear at, or disappear from, a retailer between consecutive run dates."""
    present = (
        history.where(F.col("retailer_normalizado").isNotNull())
        .select("retailer_normalizado", "fecha_extraccion", "producto_normalizado")
        .distinct()
    )
    runs = present.select("retailer_normalizado", "fecha_extraccion").distinct()
    # One row per retailer and run date: the window orders run dates only.
    w = Window.partitionBy("retailer_normalizado").orderBy("fecha_extraccion")
    steps = runs.select(
        "retailer_normalizado",
        F.col("fecha_extraccion").alias("d"),
        F.lag("fecha_extraccion").over(w).alias("p"),
    ).where(F.col("p").isNotNull())
    cur = present.select(
        "retailer_normalizado", F.col("fecha_extraccion").alias("d"), "producto_normalizado"
    )
    prev = present.select(
        "retailer_normalizado", F.col("fecha_extraccion").alias("p"), "producto_normalizado"
    )
    key_cur = ["retailer_normalizado", "d", "producto_normalizado"]
    key_prev = ["retailer_normalizado", "p", "producto_normalizado"]
    on_d = cur.join(steps, ["retailer_normalizado", "d"], "inner")
    new = on_d.join(prev, key_prev, "left_anti").select(*key_cur, F.lit("new").alias("change"))
    on_p = prev.join(steps, ["retailer_normalizado", "p"], "inner")
    gone = on_p.join(cur, key_cur, "left_anti").select(*key_cur, F.lit("delisted").alias("change"))
    return new.unionByName(gone).select(
        "retailer_normalizado",
        F.col("d").alias("fecha_extraccion"),
        "producto_normalizado",
        "change",
    )


def retailer_price_index(history: DataFrame) -> DataFrame:
    """Per run date and retailer key: how its prices compare with other retailers for the same products.

    For each product key sold by two or more retailers on a date, each
    retailer's lowest 750 ml price is divided by the median of those
    retailers' prices; ``price_index`` is the mean ratio over the retailer's
    shared products (1.0 means it prices like the market, 1.1 ten percent
    above).  Three aggregations, each partial-aggregated, and one join on
    (date, product); no step gathers a product's raw rows in one task.
    """
    per_retailer = (
        history.where(F.col(PRICE).isNotNull() & F.col("retailer_normalizado").isNotNull())
        .groupBy("fecha_extraccion", "producto_normalizado", "retailer_normalizado")
        .agg(F.min(PRICE).alias("price"))
    )
    per_product = (
        per_retailer.groupBy("fecha_extraccion", "producto_normalizado")
        .agg(F.count(F.lit(1)).alias("retailers"), F.median("price").alias("median_price"))
        .where((F.col("retailers") >= 2) & (F.col("median_price") > 0))
    )
    ratios = per_retailer.join(per_product, ["fecha_extraccion", "producto_normalizado"], "inner")
    return ratios.groupBy("fecha_extraccion", "retailer_normalizado").agg(
        F.count(F.lit(1)).alias("shared_products"),
        F.avg(F.col("price") / F.col("median_price")).alias("price_index"),
    )


def category_price_trend(history: DataFrame) -> DataFrame:
    """Per run date and category as written: the median 750 ml price and its change over seven days.

    Rows are first counted per price, so the median's window holds one row per
    distinct price of a category and date, however many listings share it.  Medians
    are exact over whole cents and rounded to the cent with ties to even.
    ``prev_median`` is that of the date exactly seven days earlier, or NULL.
    """
    counts = (
        history.where(F.col("categoria").isNotNull() & F.col(PRICE).isNotNull())
        .groupBy("fecha_extraccion", "categoria", to_cents(F.col(PRICE)).alias("cents"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("fecha_extraccion", "categoria")
    ranked = counts.select(
        "fecha_extraccion", "categoria", "cents",
        F.sum("n").over(group.orderBy("cents")).alias("upto"),
        F.sum("n").over(group).alias("total"),
    )
    # Twice the upper rank of a value reaches the total first at the lower middle
    # value, and exceeds it first at the upper one; both are one for odd totals.
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("cents")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("cents")))
    medians = ranked.groupBy("fecha_extraccion", "categoria").agg(
        (F.rint((lower + upper).cast("double") / 2) / 100.0).alias("median_price")
    )
    week_before = Window.partitionBy("categoria").orderBy(F.unix_date("fecha_extraccion")).rangeBetween(-7, -7)
    prev = F.first("median_price").over(week_before)
    return medians.select("*", prev.alias("prev_median")).select(
        "*",
        (F.try_divide(F.col("median_price") - F.col("prev_median"), F.col("prev_median")) * 100.0).alias("change_pct"),
    )


def real_price_index(history: DataFrame, monthly_cpi: DataFrame) -> DataFrame:
    """Monthly index of what the same products cost, chained from month to month, also net of inflation.

    An item is a retailer's product, its price in a month the mean of its rows.  From
    one month to the next the index grows by the geometric mean price ratio of the
    items priced in both; months without such items end the chain (NULL from then on).
    ``monthly_cpi`` has one consumer-price value, ``cpi``, per ``mes``.  ``real_index``
    takes the first month with such a value as its base.

    An item's window holds one row per month, and the chain runs over months only.
    """
    items = (
        history.where(F.col("retailer_normalizado").isNotNull() & (F.col(PRICE) > 0))
        .groupBy(F.trunc("fecha_extraccion", "month").alias("mes"), "retailer_normalizado", "producto_normalizado")
        .agg(F.avg(PRICE).alias("price"))
    )
    by_month = Window.partitionBy("retailer_normalizado", "producto_normalizado").orderBy("mes")
    steps = items.select(
        "mes",
        F.lag("mes").over(by_month).alias("last_mes"),
        F.log(F.col("price") / F.lag("price").over(by_month)).alias("growth"),
    )
    # An item matches only if its last month is the table's last month, so sums are kept by both.
    sums = steps.groupBy("mes", "last_mes").agg(F.count("growth").alias("matched"), F.sum("growth").alias("growth"))
    calendar = Window.orderBy("mes")
    months = sums.groupBy("mes").agg(F.collect_list(F.struct("last_mes", "matched", "growth")).alias("steps"))
    chained = months.select("mes", "steps", F.lag("mes").over(calendar).alias("before")).select(
        "mes", "before", F.get(F.filter("steps", lambda s: s["last_mes"] == F.col("before")), F.lit(0)).alias("step")
    )
    linked = chained.join(monthly_cpi, "mes", "left").select(
        "mes", "cpi",
        F.coalesce("step.matched", F.lit(0)).cast("bigint").alias("matched"),
        F.when(F.col("before").isNull(), F.lit(0.0)).otherwise(F.col("step.growth") / F.col("step.matched")).alias("growth"),
    )
    unbroken = F.count_if(F.col("growth").isNull()).over(calendar) == 0
    index = F.when(unbroken, F.exp(F.sum("growth").over(calendar)) * 100.0)
    whole = calendar.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first("cpi", ignorenulls=True).over(whole)
    return linked.select("mes", "matched", index.alias("price_index"), "cpi", base.alias("base")).select(
        "mes", "matched", "price_index", "cpi", (F.col("price_index") * F.col("base") / F.col("cpi")).alias("real_index")
    )
