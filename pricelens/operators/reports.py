"""Reports over clean listings: summaries, quality metrics, chart tables, rankings.

Every report is an aggregation with map-side partial aggregation, so skewed
retailers or categories are combined before the shuffle.  Windows run only
over already-aggregated tables (one row per retailer, segment or bin).
Exact means are taken over whole cents as integers, which makes them
independent of partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelens.defaults import HISTOGRAM_BINS, NO_DATA_LABEL, REQUIRED_CHART_COLUMNS
from pricelens.functions.numbers import cents_mean, coerce_number, to_cents
from pricelens.operators.clean import require_columns
from pricelens.sources.catalog import enabled_entries
from pricelens.sources.tables import shared_dir

PRICE = "precio_equivalente_750ml_crc"


class NoChartableRowsError(RuntimeError):
    """No clean listing has a retailer and a positive 750 ml price."""


def _exact_mean(price_col: str = PRICE):
    """Unrounded exact mean of whole-cent prices: sum of cents / (100 * count)."""
    cents = to_cents(F.col(price_col))
    return F.try_divide(F.sum(cents).cast("double"), (F.count(cents) * 100).cast("double"))


def _rounded_mean(price_col: str = PRICE):
    """Exact mean of whole-cent prices rounded to the cent, ties to even."""
    cents = to_cents(F.col(price_col))
    return cents_mean(F.sum(cents), F.count(cents))


def retailer_category_summary(clean: DataFrame) -> DataFrame:
    """Per retailer and category as written: product count, mean, min and max 750 ml price."""
    return (
        clean.where(F.col("retailer").isNotNull() & F.col("categoria").isNotNull())
        .groupBy("retailer", "categoria")
        .agg(
            F.count("producto").alias("productos"),
            _rounded_mean().alias("precio_promedio_750ml_crc"),
            F.min(PRICE).alias("precio_min_750ml_crc"),
            F.max(PRICE).alias("precio_max_750ml_crc"),
        )
    )


QUALITY_METRICS = (
    "filas_raw",
    "filas_clean",
    "faltantes_precio_final_raw",
    "retailers",
    "categorias",
    "precio_min_750ml",
    "precio_promedio_750ml",
    "precio_mediana_750ml",
    "precio_max_750ml",
)


def exact_median(df: DataFrame, col: str, max_buckets: int = 65536) -> float | None:
    """Exact median of a whole-number column (mean of the two middle values), NULLs ignored.

    The range of values is cut into buckets, the one that holds the middle rank
    into buckets again, until a bucket is a single value.  Each pass brings at
    most ``max_buckets`` counts to the driver, whatever the values are.
    """
    v = F.col(col).cast("decimal(38,0)")
    stats = df.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if not stats["n"]:
        return None
    rank, low, high = (stats["n"] - 1) // 2, int(stats["lo"]), int(stats["hi"])
    number = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    while low < high:
        width = -(-(high - low + 1) // max_buckets)
        bucket = F.call_function("div", v - number(low), number(width))
        counted = df.where(v.between(number(low), number(high))).groupBy(bucket.alias("bucket")).count()
        for row in sorted(counted.collect()):
            if rank < row["count"]:
                low += row["bucket"] * width
                high = min(high, low + width - 1)
                break
            rank -= row["count"]
    if stats["n"] % 2:
        return float(low)
    middle = number(low)
    after = df.agg(F.count_if(v <= middle).alias("seen"), F.min(F.when(v > middle, v)).alias("next")).first()
    return (low + int(low if after["seen"] > stats["n"] // 2 else after["next"])) / 2.0


def quality_report(prepared_raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Nine metrics comparing raw and clean listings, one row each.

    ``prepared_raw`` is the raw table after coercion and final price (see
    ``clean.prepare``).  Mean and median are exact over whole cents and
    rounded to the cent with ties to even; the median comes from
    ``exact_median``, whose state is bounded by the price range.  The metrics
    are a handful of small aggregations, so the clean rows are kept
    (memory, then disk) while they run.
    """
    spark = clean.sparkSession
    cents = to_cents(F.col(PRICE))
    kept = clean.select("retailer", "categoria", PRICE, cents.alias("cents")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        raw_stats = prepared_raw.agg(
            F.count(F.lit(1)).alias("filas_raw"),
            F.count_if(F.col("precio_final_crc").isNull()).alias("faltantes"),
        ).first()
        stats = kept.agg(
            F.count(F.lit(1)).alias("filas_clean"),
            F.count_distinct("retailer").alias("retailers"),
            F.count_distinct("categoria").alias("categorias"),
            F.min(PRICE).alias("mn"),
            F.max(PRICE).alias("mx"),
            cents_mean(F.sum("cents"), F.count("cents")).alias("mean"),
        ).first()
        median_cents = exact_median(kept, "cents")
    finally:
        kept.unpersist()
    median = None if median_cents is None else float(round(median_cents)) / 100.0
    values = [
        raw_stats["filas_raw"],
        stats["filas_clean"],
        raw_stats["faltantes"],
        stats["retailers"],
        stats["categorias"],
        stats["mn"],
        stats["mean"],
        median,
        stats["mx"],
    ]
    rows = [(m, None if x is None else float(x)) for m, x in zip(QUALITY_METRICS, values)]
    return spark.createDataFrame(rows, "metrica string, valor double")


def chartable_prices(clean: DataFrame) -> DataFrame:
    """Clean rows with a retailer and a positive 750 ml price (the chart input).

    The price is coerced as a number when it arrives as text.
    """
    require_columns(clean, REQUIRED_CHART_COLUMNS, "clean listings")
    types = dict((f.name, f.dataType) for f in clean.schema.fields)
    out = clean.withColumn(PRICE, coerce_number(F.col(PRICE), types[PRICE]))
    return out.where(F.col("retailer").isNotNull() & F.col(PRICE).isNotNull() & (F.col(PRICE) > 0))


def require_rows(df: DataFrame) -> DataFrame:
    """Fail when no chartable row remains (a limit-1 job)."""
    if df.isEmpty():
        raise NoChartableRowsError("no clean listing has a retailer and a positive 750 ml price")
    return df


def retailer_mean_price(chartable: DataFrame) -> DataFrame:
    """Unrounded mean 750 ml price per retailer (exact text)."""
    return chartable.groupBy("retailer").agg(_exact_mean().alias(PRICE))


def retailer_coverage(catalog: DataFrame, means: DataFrame) -> DataFrame:
    """Every enabled catalog entry with its retailer's mean price, or 0 and a no-data label.

    Entries sharing a name get the same value; retailers no entry names drop out.
    """
    spine = enabled_entries(catalog).select("retailer_id", "retailer")
    joined = spine.join(means, "retailer", "left")
    value = F.col(PRICE)
    return joined.select(
        "retailer_id",
        "retailer",
        value.alias(PRICE),
        F.coalesce(value, F.lit(0.0)).alias("plot_value"),
        F.when(value.isNull(), F.lit(NO_DATA_LABEL)).alias("label"),
    )


def histogram_edges(lo: float, hi: float, bins: int = HISTOGRAM_BINS) -> list[float]:
    """Bin edges: ``lo + i * w`` for i below ``bins``, then ``hi``; equal ends widen by 0.5."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / float(bins)
    return [lo + float(i) * w for i in range(bins)] + [hi]


def price_histogram(chartable: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of chartable prices in ``bins`` equal-width bins from min to max, empty bins too.

    Rows are counted per price once and these counts stored; they give the
    bounds (none when there are no prices, which is an error) and the bins.
    A value's bin is the number of inner edges at or below it, so the
    maximum falls in the last bin.
    """
    v = F.col(PRICE)
    shared_dir(chartable.sparkSession)
    priced = chartable.groupBy(v).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    bounds = priced.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if bounds["lo"] is None:
        raise NoChartableRowsError("no clean listing has a retailer and a positive 750 ml price")
    edges = histogram_edges(bounds["lo"], bounds["hi"], bins)
    bin_of = sum((F.when(v >= F.lit(edges[i]), 1).otherwise(0) for i in range(1, bins)), F.lit(0))
    counts = priced.groupBy(bin_of.cast("int").alias("bin")).agg(F.sum("rows").alias("n"))
    spine = chartable.sparkSession.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lower double, upper double"
    )
    return spine.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def retailer_price_ranking(clean: DataFrame) -> DataFrame:
    """Retailers by ascending unrounded mean 750 ml price; NULL means last, ties by name."""
    means = (
        clean.where(F.col("retailer").isNotNull())
        .groupBy("retailer")
        .agg(_exact_mean().alias("mean"))
    )
    # One row per retailer: the global window orders an aggregated table.
    order = Window.orderBy(F.asc_nulls_last("mean"), F.asc("retailer"))
    return means.select(F.row_number().over(order).cast("int").alias("rank"), "retailer", "mean")


def preview(raw_text: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in file order (a top-k, not a sort of the table)."""
    return raw_text.orderBy("seq").limit(n)


def segment_share_by_retailer(clean: DataFrame) -> DataFrame:
    """Rows and share of each price segment per retailer; a NULL segment is its own group."""
    counts = (
        clean.where(F.col("retailer").isNotNull())
        .groupBy("retailer", "segmento_precio")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("retailer"))
    return counts.select("retailer", "segmento_precio", "n", (F.col("n") / total).alias("share"))


def retailer_volume_mix(clean: DataFrame) -> DataFrame:
    """Rows and share of each pack size per retailer key."""
    counts = (
        clean.where(F.col("retailer_normalizado").isNotNull())
        .groupBy("retailer_normalizado", "presentacion_ml")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("retailer_normalizado"))
    return counts.select(
        "retailer_normalizado", "presentacion_ml", "n", (F.col("n") / total).alias("share")
    )


def approx_price_quantiles(clean: DataFrame) -> DataFrame:
    """Deciles of the 750 ml price per category: the price at the rank nearest to ``q * n``.

    Rows are counted per category and price first; only these counts are put in
    order, so a large category sends its distinct prices and not its rows.
    """
    counts = (
        clean.where(F.col("categoria").isNotNull() & F.col(PRICE).isNotNull())
        .groupBy("categoria", PRICE)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last = F.sum("n").over(Window.partitionBy("categoria").orderBy(PRICE))
    total = F.sum("n").over(Window.partitionBy("categoria"))
    ranked = counts.select("categoria", PRICE, "n", last.alias("last"), total.alias("total"))
    rank = lambda q: F.greatest(F.lit(1), F.round(q * F.col("total")))
    held = lambda q: rank(q).between(F.col("last") - F.col("n") + 1, F.col("last"))
    deciles = F.filter(F.array(*[F.lit(k / 10) for k in range(1, 10)]), held)
    return ranked.select("categoria", F.explode(deciles).alias("q"), F.col(PRICE).alias("value"))


def approx_distinct_products(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct product keys per retailer key."""
    return (
        clean.where(F.col("retailer_normalizado").isNotNull())
        .groupBy("retailer_normalizado")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("producto_normalizado", rsd).alias("products"),
        )
    )


def name_variant_clusters(keyed_raw: DataFrame) -> DataFrame:
    """Product keys written more than one way, with their most common spelling.

    Two aggregations: spellings per key first (partial-aggregated), then one
    row per key, so a popular key never gathers its raw rows in one task.
    """
    spellings = (
        keyed_raw.where(F.col("producto_normalizado").isNotNull())
        .groupBy("producto_normalizado", "producto")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = spellings.groupBy("producto_normalizado").agg(
        F.count("producto").alias("variants"),
        F.sum("n").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("producto").alias("p"))).alias("top"),
    )
    return per_key.where(F.col("variants") >= 2).select(
        "producto_normalizado", "variants", "rows", F.col("top.p").alias("top_spelling")
    )


def offer_discount_summary(clean: DataFrame) -> DataFrame:
    """Per retailer and category: how many clean listings carry a real offer, and how deep it is.

    A real offer is positive and below the list price; ``discount_pct`` is
    ``(list - offer) / list * 100`` averaged over those offers (NULL when none).
    """
    lista, oferta = F.col("precio_lista_crc"), F.col("precio_oferta_crc")
    real = oferta.isNotNull() & lista.isNotNull() & (oferta > 0) & (oferta < lista)
    depth = F.when(real, (lista - oferta) / lista * 100.0)
    return (
        clean.where(F.col("retailer").isNotNull() & F.col("categoria").isNotNull())
        .groupBy("retailer", "categoria")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(real).alias("offers"),
            F.avg(depth).alias("discount_pct"),
        )
        .select(
            "retailer",
            "categoria",
            "listings",
            "offers",
            (F.col("offers") / F.col("listings")).alias("offer_share"),
            "discount_pct",
        )
    )
