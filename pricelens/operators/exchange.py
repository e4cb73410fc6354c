"""How far changes of the dollar rate reach shelf prices, and after how many weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE = "precio_equivalente_750ml_crc"


def price_steps(history: DataFrame) -> DataFrame:
    """Log price changes of all items between two dates, summed up per pair of dates.

    An item is a retailer's product, its price on a date the mean of its rows; each date
    is set against the item's last one.  Gives ``day``, ``last_day``, the number of
    ``items``, and mean, variance, least and greatest of their changes.
    """
    items = (
        history.where(F.col("retailer_normalizado").isNotNull() & (F.col(PRICE) > 0))
        .groupBy("retailer_normalizado", "producto_normalizado", F.col("fecha_extraccion").alias("day"))
        .agg(F.avg(PRICE).alias("price"))
    )
    by_day = Window.partitionBy("retailer_normalizado", "producto_normalizado").orderBy("day")
    changes = items.select(
        "day", F.lag("day").over(by_day).alias("last_day"), F.log(F.col("price") / F.lag("price").over(by_day)).alias("y")
    )
    return changes.where(F.col("last_day").isNotNull()).groupBy("day", "last_day").agg(
        F.count("y").alias("items"),
        F.avg("y").alias("y"),
        F.var_pop("y").alias("spread"),
        F.min("y").alias("least"),
        F.max("y").alias("greatest"),
    )


def rates_in_force(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``rate`` on each ``day``: the latest of ``rates`` (``fecha``, ``valor``) on or before it.

    The window holds one row per calendar day.
    """
    known = rates.where(F.col("valor").isNotNull()).select(F.col("fecha").alias("day"), "valor")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.distinct().join(known, "day", "full").select("day", F.last("valor", ignorenulls=True).over(upto).alias("rate"))


def exchange_rate_pass_through(steps: DataFrame, rates: DataFrame, max_weeks: int = 8) -> DataFrame:
    """Least-squares slope and correlation of price changes on rate changes some weeks earlier.

    ``steps`` comes from ``price_steps`` and is read several times, so it should be a
    stored table.  All items of a pair of dates share one rate change, so sums per pair
    of dates are enough.  One row per lag from 0 to ``max_weeks``; without two different
    rate changes it has no slope.
    """
    lags = steps.sparkSession.range(max_weeks + 1).select(F.col("id").cast("int").alias("lag_weeks"))
    earlier = lambda day: F.date_sub(day, F.col("lag_weeks") * 7)
    lagged = steps.crossJoin(F.broadcast(lags)).select(
        "*", earlier("day").alias("new_day"), earlier("last_day").alias("old_day")
    )
    days = lagged.select(F.explode(F.array("new_day", "old_day")).alias("day"))
    known = rates_in_force(days, rates).where(F.col("rate") > 0)
    new, old = (known.select(F.col("day").alias(f"{at}_day"), F.col("rate").alias(f"{at}_rate")) for at in ("new", "old"))
    points = lagged.join(new, "new_day").join(old, "old_day").withColumn("x", F.log(F.col("new_rate") / F.col("old_rate")))
    n = F.sum("items")
    means = points.groupBy("lag_weeks").agg(
        (F.sum(F.col("items") * F.col("x")) / n).alias("mean_x"), (F.sum(F.col("items") * F.col("y")) / n).alias("mean_y")
    )
    dx, dy = F.col("x") - F.col("mean_x"), F.col("y") - F.col("mean_y")
    sums = points.join(F.broadcast(means), "lag_weeks").groupBy("lag_weeks").agg(
        n.alias("n"),
        F.sum(F.col("items") * dx * dx).alias("xx"),
        F.sum(F.col("items") * dx * dy).alias("xy"),
        F.sum(F.col("items") * (F.col("spread") + dy * dy)).alias("yy"),
        (F.min("x") < F.max("x")).alias("rates_differ"),
        (F.min("least") < F.max("greatest")).alias("prices_differ"),
    )
    return lags.join(sums, "lag_weeks", "left").select(
        "lag_weeks",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("rates_differ"), F.col("xy") / F.col("xx")).alias("pass_through"),
        F.when(F.col("rates_differ") & F.col("prices_differ"), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"),
    )
