"""Economic indicator series from saved responses.

The indicator list is a request parameter (a handful of codes), so it is
broadcast after its size is checked; all other steps are per-row parsing,
aggregations keyed by (code, day), and one calendar table whose size is the
number of days in the requested range, never the number of listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelens.defaults import CPI_NAME, INDICATOR_END, INDICATOR_START, USD_BUY_NAME, USD_SELL_NAME
from pricelens.functions.numbers import round_cents
from pricelens.operators.joins import broadcast_if_small
from pricelens.sources.tables import shared_dir
from pricelens.sources.xml import observations, parsed_response, well_formed

OBS_COLUMNS = ("response_id", "obs_pos", "fecha", "valor", "indicador", "codigo_indicador")


class MissingIndicatorError(RuntimeError):
    """A requested indicator has no usable response."""


def _names(indicator_list: DataFrame) -> DataFrame:
    return broadcast_if_small(
        indicator_list.select(
            F.col("code").cast("int").alias("codigo_indicador"), F.col("name").alias("indicador")
        )
    )


def indicator_xml_scan(responses: DataFrame, indicator_list: DataFrame) -> DataFrame:
    """Observation rows of every readable response, tagged with the list name (NULL if unlisted)."""
    obs = observations(responses)
    return obs.join(_names(indicator_list), "codigo_indicador", "left").select(*OBS_COLUMNS)


def _day(text: str):
    return F.to_date(F.lit(text), "dd/MM/yyyy")


def indicator_range(
    obs: DataFrame,
    indicator_list: DataFrame,
    start: str = INDICATOR_START,
    end: str = INDICATOR_END,
) -> DataFrame:
    """Rows of listed codes whose date lies in ``[start, end]`` (dd/MM/yyyy); NULL dates drop."""
    codes = _names(indicator_list).select("codigo_indicador")
    return obs.join(codes, "codigo_indicador", "left_semi").where(
        F.col("fecha").between(_day(start), _day(end))
    ).select(*OBS_COLUMNS)


def union_indicators(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of per-indicator tables by column name; absent columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def split_by_indicator(obs: DataFrame, codes: Sequence[int]) -> list[DataFrame]:
    """One table per requested indicator code."""
    return [obs.where(F.col("codigo_indicador") == F.lit(int(c))) for c in codes]


def indicator_daily_series(ranged: DataFrame, responses: DataFrame) -> DataFrame:
    """One value per (code, day): the latest request wins, then the larger response and position.

    ``responses`` counts distinct responses with a value that day.  One
    aggregation with partial aggregation: a day repeated in many responses
    is combined before the shuffle.
    """
    requested = responses.select("response_id", "requested_at")
    valued = ranged.where(F.col("valor").isNotNull()).join(requested, "response_id", "inner")
    pick = F.max(F.struct("requested_at", "response_id", "obs_pos", "valor"))
    return valued.groupBy("codigo_indicador", "fecha").agg(
        F.first("indicador").alias("indicador"),
        pick["valor"].alias("valor"),
        F.count_distinct("response_id").alias("responses"),
    ).select("codigo_indicador", "indicador", "fecha", "valor", "responses")


def indicator_monthly_average(daily: DataFrame) -> DataFrame:
    """Days, mean, min and max of each indicator's daily values per calendar month."""
    return daily.groupBy("codigo_indicador", F.trunc("fecha", "month").alias("mes")).agg(
        F.first("indicador").alias("indicador"),
        F.count(F.lit(1)).alias("days"),
        F.avg("valor").alias("mean"),
        F.min("valor").alias("min"),
        F.max("valor").alias("max"),
    ).select("codigo_indicador", "indicador", "mes", "days", "mean", "min", "max")


def named_series(daily: DataFrame, indicator_list: DataFrame, name: str = USD_SELL_NAME) -> DataFrame:
    """``fecha`` and ``valor`` of the indicator that the list calls ``name``."""
    code = broadcast_if_small(_code_of(indicator_list, name))
    return daily.join(code, F.col("codigo_indicador") == F.col("c"), "left_semi").select("fecha", "valor")


def monthly_cpi(monthly: DataFrame, indicator_list: DataFrame, name: str = CPI_NAME) -> DataFrame:
    """``mes`` and ``cpi``: the monthly mean of the indicator that the list calls ``name``."""
    code = broadcast_if_small(_code_of(indicator_list, name))
    named = monthly.join(code, F.col("codigo_indicador") == F.col("c"), "left_semi")
    return named.groupBy("mes").agg(F.max("mean").alias("cpi"))


def _code_of(indicator_list: DataFrame, name: str):
    return indicator_list.where(F.col("name") == name).select(F.col("code").cast("int").alias("c"))


def fx_spread_daily(
    daily: DataFrame,
    indicator_list: DataFrame,
    buy_name: str = USD_BUY_NAME,
    sell_name: str = USD_SELL_NAME,
) -> DataFrame:
    """Selling minus buying dollar rate on days where both have a value."""
    buy = daily.join(
        broadcast_if_small(_code_of(indicator_list, buy_name)),
        F.col("codigo_indicador") == F.col("c"),
        "left_semi",
    ).select("fecha", F.col("valor").alias("compra"))
    sell = daily.join(
        broadcast_if_small(_code_of(indicator_list, sell_name)),
        F.col("codigo_indicador") == F.col("c"),
        "left_semi",
    ).select("fecha", F.col("valor").alias("venta"))
    return buy.join(sell, "fecha", "inner").select(
        "fecha", "compra", "venta", (F.col("venta") - F.col("compra")).alias("spread")
    )


def indicator_missing_values(ranged: DataFrame) -> DataFrame:
    """Indicator days present in responses but never with a value, with their row count."""
    return (
        ranged.groupBy("codigo_indicador", "fecha")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("valor").alias("valued"))
        .where(F.col("valued") == 0)
        .select("codigo_indicador", "fecha", "rows")
    )


def rate_calendar(series: DataFrame, first_day, last_day) -> DataFrame:
    """Rate in force on every day from ``first_day`` to ``last_day``: the latest on or before it.

    One row per calendar day, so its size is fixed by the date range.
    """
    days = (
        series.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    )
    known = series.select(F.col("fecha").alias("day"), F.col("fecha").alias("rate_fecha"), F.col("valor").alias("rate"))
    filled = days.join(known, "day", "left")
    # Ordered over the calendar only (days in range), not over listings.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "day",
        F.last("rate_fecha", ignorenulls=True).over(upto).alias("rate_fecha"),
        F.last("rate", ignorenulls=True).over(upto).alias("rate"),
    )


def usd_equivalent_prices(
    clean: DataFrame,
    daily: DataFrame,
    indicator_list: DataFrame,
    sell_name: str = USD_SELL_NAME,
) -> DataFrame:
    """Each dated clean price in dollars at the selling rate in force on its run date.

    The as-of lookup is an equi-join against the rate calendar, one row per
    day from the first to the last rate date (its size is set by the rate
    series, not by the listings).  A run date after the last rate date looks
    up that last day; one before the first rate date finds no rate.
    """
    priced = clean.where(
        F.col("fecha_extraccion").isNotNull() & F.col("precio_equivalente_750ml_crc").isNotNull()
    ).select("seq", "fecha_extraccion", "precio_equivalente_750ml_crc")
    # The selling-rate series has at most one row per day; it is checkpointed
    # once (into the shared checkpoint folder) so its span, its calendar and
    # the join do not each parse the responses again.
    shared_dir(clean.sparkSession)
    sell = daily.join(
        broadcast_if_small(_code_of(indicator_list, sell_name)),
        F.col("codigo_indicador") == F.col("c"),
        "left_semi",
    ).select("fecha", "valor").checkpoint()
    span = sell.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi")).first()
    if span["lo"] is None:
        return priced.select(
            "seq",
            "fecha_extraccion",
            F.lit(None).cast("date").alias("rate_fecha"),
            F.lit(None).cast("double").alias("rate"),
            F.lit(None).cast("double").alias("precio_750ml_usd"),
        )
    cal = broadcast_if_small(rate_calendar(sell, span["lo"], span["hi"]), max_rows=100_000)
    lookup = F.least(F.col("fecha_extraccion"), F.lit(span["hi"]))
    joined = priced.join(cal, lookup == cal["day"], "left")
    return joined.select(
        "seq",
        "fecha_extraccion",
        "rate_fecha",
        "rate",
        round_cents(F.try_divide(F.col("precio_equivalente_750ml_crc"), F.col("rate"))).alias(
            "precio_750ml_usd"
        ),
    )


def load_indicators(
    spark: SparkSession,
    responses: DataFrame,
    indicator_list: DataFrame,
    quarantine_path: str,
    start: str = INDICATOR_START,
    end: str = INDICATOR_END,
) -> DataFrame:
    """Requested indicators' observations in range; unusable responses go to a quarantine table.

    A response counts when its code is requested, its status is 200 and its
    body is well-formed XML.  Every other response is written to
    ``quarantine_path`` with its id and the first reason it fails.  Fails when a requested code has no counting
    response.
    """
    names = _names(indicator_list)
    requested_codes = names.select(F.col("codigo_indicador").alias("requested_code"), F.lit(True).alias("requested"))
    requested = responses.join(
        names.select("codigo_indicador"), F.col("code") == F.col("codigo_indicador"), "left_semi"
    )
    doc = parsed_response(F.col("xml"))
    checked = responses.join(
        requested_codes, F.col("code") == F.col("requested_code"), "left"
    ).select(
        "response_id",
        "code",
        "status",
        F.when(F.col("requested").isNull(), F.lit("code not requested"))
        .when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("xml").isNull(), F.lit("no body"))
        .when(~well_formed(doc), F.lit("malformed xml"))
        .alias("reason"),
    )
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    usable_codes = checked.where(F.col("reason").isNull()).select(
        F.col("code").cast("int").alias("codigo_indicador")
    ).distinct()
    missing = names.join(usable_codes, "codigo_indicador", "left_anti").collect()
    if missing:
        listed = ", ".join(f"{r['indicador']} ({r['codigo_indicador']})" for r in missing)
        raise MissingIndicatorError(f"no usable response for requested indicators: {listed}")
    obs = indicator_xml_scan(requested, indicator_list)
    return indicator_range(obs, indicator_list, start, end)
