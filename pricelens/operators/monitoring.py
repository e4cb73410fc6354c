"""What to look into after extraction: sources that gave too little, and prices that are hardly right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numbers import utc_date
from pricelens.functions.text import normalize_key
from pricelens.sources.catalog import source_catalog

PRICE = "precio_equivalente_750ml_crc"


def source_gap_report(
    catalog: DataFrame, run_dates: DataFrame, page_cands: DataFrame, latest: int = 4, share: float = 0.5
) -> DataFrame:
    """Run dates on which a catalog source gave no listings, or unusually few, with the cause.

    ``run_dates`` has one row per date ``fecha``; ``page_cands`` comes from
    ``extract.page_candidates``.  A source's yield on a date, ``n``, is that of its best
    page.  ``usual`` is the median yield of the ``latest`` earlier dates that gave any;
    less than ``share`` of it is unusually few.

    Every source is set against every run date, since missing pages are to be reported;
    this table has a row per source and day, however many pages there are.
    """
    kept = F.size(F.filter("cands", lambda c: c["keep"]))
    fetched = page_cands.groupBy("url", utc_date(F.col("fetched_at")).alias("fecha")).agg(
        F.count_if(F.col("reason").isNull()).alias("readable"),
        F.max(F.when(F.col("reason").isNull(), kept)).alias("n"),
    )
    sources = source_catalog(catalog).select("retailer_id", "cat_pos", "url")
    days = (
        sources.crossJoin(F.broadcast(run_dates))
        .join(fetched, ["url", "fecha"], "left")
        .select("retailer_id", "cat_pos", "fecha", "readable", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
    # Numbering the dates by how many before them gave listings turns "the latest such
    # dates" into a range of numbers.
    source = Window.partitionBy("retailer_id", "cat_pos")
    before = source.orderBy("fecha").rowsBetween(Window.unboundedPreceding, -1)
    numbered = days.withColumn("number", F.count_if(F.col("n") > 0).over(before))
    recent = source.orderBy("number").rangeBetween(-latest, -1)
    # A date that gave listings is itself the next number.
    numbered = numbered.withColumn("number", F.col("number") + 1)
    yields = F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.col("n"))).over(recent))
    size = F.size("yields")
    middle = (F.get("yields", F.floor((size - 1) / 2).cast("int")) + F.get("yields", F.floor(size / 2).cast("int"))) / 2
    cause = (
        F.when(F.col("readable").isNull(), "not_fetched")
        .when(F.col("readable") == 0, "unreadable")
        .when(F.col("n") == 0, "no_listings")
        .when(F.col("n") < F.col("usual") * share, "few_listings")
    )
    return (
        numbered.withColumn("yields", yields)
        .withColumn("usual", F.when(size > 0, middle))
        .select("retailer_id", "cat_pos", "fecha", cause.alias("cause"), "n", "usual")
        .where(F.col("cause").isNotNull())
    )


def category_medians(priced: DataFrame) -> DataFrame:
    """``lower`` and ``upper`` middle price of each ``categoria_normalizada``; equal for odd counts.

    Rows are first counted per price, so the window holds one row per distinct price.
    """
    counts = priced.groupBy("categoria_normalizada", PRICE).agg(F.count(F.lit(1)).alias("rows"))
    category = Window.partitionBy("categoria_normalizada")
    ranked = counts.select(
        "categoria_normalizada",
        PRICE,
        F.sum("rows").over(category.orderBy(PRICE)).alias("upto"),
        F.sum("rows").over(category).alias("total"),
    )
    return ranked.groupBy("categoria_normalizada").agg(
        F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col(PRICE))).alias("lower"),
        F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col(PRICE))).alias("upper"),
    )


def implausible_prices(clean: DataFrame, times: int = 5) -> DataFrame:
    """Listings whose 750 ml price is over ``times`` the median of their category, or under that part of it.

    Categories are compared without regard to case and white space.  ``clean`` is read
    twice, so it should be a stored table.  Prices are compared in whole cents, so
    exactly ``times`` the median is not over it.
    """
    key = normalize_key(F.col("categoria")).alias("categoria_normalizada")
    priced = clean.where(F.col("categoria").isNotNull() & F.col(PRICE).isNotNull()).select("*", key)
    cents = lambda name: F.rint(F.col(name) * 100.0)
    twice_median = cents("lower") + cents("upper")
    far = (cents(PRICE) * 2 > twice_median * times) | (cents(PRICE) * 2 * times < twice_median)
    return priced.join(category_medians(priced), "categoria_normalizada").where(far).select(
        "retailer_id",
        "cat_pos",
        "page_id",
        "pos",
        "categoria_normalizada",
        "producto",
        "presentacion_ml",
        "precio_final_crc",
        PRICE,
        ((F.col("lower") + F.col("upper")) / 2).alias("median_price"),
    )
