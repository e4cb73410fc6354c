"""Raw listings to clean, comparable 750 ml prices.

Cleaning runs in this order: numeric coercion, final price, matching keys,
usable rows, keep-first deduplication, 750 ml price, price segment.  The
only shuffle is the deduplication, an aggregation on the listing key whose
map-side partial aggregation keeps one row per key and task before the
exchange, so a key holding a third of all rows still shuffles one row per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.defaults import BASE_VOLUME_ML, PRICE_SEGMENTS, REQUIRED_RAW_COLUMNS
from pricelens.functions.numbers import coerce_number, iso_date, round_cents
from pricelens.functions.text import normalize_key

NUMERIC_COLUMNS = ("precio_lista_crc", "precio_oferta_crc", "presentacion_ml", "descuento_pct")
DERIVED_COLUMNS = (
    "precio_final_crc",
    "producto_normalizado",
    "retailer_normalizado",
    "precio_equivalente_750ml_crc",
    "segmento_precio",
)
LISTING_KEY = ("retailer_normalizado", "producto_normalizado", "precio_final_crc")


class MissingColumnsError(RuntimeError):
    """A table lacks columns a job needs; ``missing`` lists them sorted."""

    def __init__(self, what: str, missing: Sequence[str]):
        self.missing = sorted(missing)
        super().__init__(f"{what} lacks required columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required column names absent from ``df``, sorted; extra columns never count."""
    have = set(df.columns)
    return sorted(c for c in required if c not in have)


def require_columns(df: DataFrame, required: Sequence[str], what: str = "table") -> DataFrame:
    """Fail with the sorted missing names when ``df`` lacks a required column."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(what, missing)
    return df


def coerce_numeric(raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Make price, offer, volume and discount numeric; invalid text becomes NULL."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    out = raw
    for name in columns:
        if name in types:
            out = out.withColumn(name, coerce_number(F.col(name), types[name]))
    return out


def final_price(c_offer: Column, c_list: Column) -> Column:
    """The offer price when present (even 0 or above the list price), else the list price."""
    return F.coalesce(c_offer, c_list)


def with_final_price(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "precio_final_crc", final_price(F.col("precio_oferta_crc"), F.col("precio_lista_crc"))
    )


def with_keys(df: DataFrame) -> DataFrame:
    """Add the product and retailer matching keys."""
    return df.withColumn("producto_normalizado", normalize_key(F.col("producto"))).withColumn(
        "retailer_normalizado", normalize_key(F.col("retailer"))
    )


def usable_condition() -> Column:
    """A row can support a price comparison: product key, positive final price, a volume.

    The product key is NULL exactly when ``producto`` is, so the test reads
    ``producto``: a filter pushed below the projection then does not repeat
    the key's regular expressions.
    """
    return (
        F.col("producto").isNotNull()
        & F.col("precio_final_crc").isNotNull()
        & F.col("presentacion_ml").isNotNull()
        & (F.col("precio_final_crc") > 0)
    )


def prepare(raw: DataFrame) -> DataFrame:
    """Coercion, final price and keys on every raw row; nothing is dropped."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    out = raw.drop(*[c for c in DERIVED_COLUMNS if c in raw.columns])
    if "fecha_extraccion" in types:
        out = out.withColumn(
            "fecha_extraccion", iso_date(F.col("fecha_extraccion"), types["fecha_extraccion"])
        )
    return with_keys(with_final_price(coerce_numeric(out)))


def usable_listings(prepared: DataFrame) -> DataFrame:
    """Keep rows with a product key, a positive final price and a volume."""
    return prepared.where(usable_condition())


def dedup_listings(usable: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Keep the first row (smallest ``seq``) per retailer key, product key and final price.

    NULL retailer keys count as equal.  ``dups`` is the size of the survivor's
    group.  Implemented as an aggregation (``min_by`` over the whole row), so
    partial aggregation bounds what a hot key sends through the shuffle.
    ``extra_keys`` narrows the key, e.g. to deduplicate within a run date.
    """
    keys = list(extra_keys) + list(LISTING_KEY)
    others = [c for c in usable.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    agg = usable.groupBy(*keys).agg(
        F.min_by(row, F.col("seq")).alias("_first"), F.count(F.lit(1)).alias("dups")
    )
    ordered = [c for c in usable.columns]
    return agg.select(
        *[(F.col(f"_first.{c}") if c in others else F.col(c)).alias(c) for c in ordered],
        "dups",
    )


def equivalent_price(final: Column, ml: Column, base_ml: float = BASE_VOLUME_ML) -> Column:
    """``final / ml * base_ml`` rounded to cents; NULL for a NULL or zero volume."""
    return round_cents(F.try_divide(final, ml) * F.lit(float(base_ml)))


def price_segment(price: Column, segments=PRICE_SEGMENTS) -> Column:
    """Segment label of a rounded price; intervals open on the left, closed on the right."""
    expr = None
    for label, lower, upper in segments:
        cond = (price > F.lit(lower)) & (price <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def with_price_columns(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "precio_equivalente_750ml_crc",
        equivalent_price(F.col("precio_final_crc"), F.col("presentacion_ml")),
    ).withColumn("segmento_precio", price_segment(F.col("precio_equivalente_750ml_crc")))


CLEAN_ORDER = (
    "seq",
    "fecha_extraccion",
    "retailer",
    "categoria",
    "producto",
    "precio_lista_crc",
    "precio_oferta_crc",
    "descuento_pct",
    "presentacion_ml",
    "url_fuente",
    "tipo_extraccion",
)


def _ordered(df: DataFrame) -> DataFrame:
    lead = [c for c in CLEAN_ORDER if c in df.columns]
    extra = [c for c in df.columns if c not in lead and c not in DERIVED_COLUMNS and c != "dups"]
    tail = [c for c in DERIVED_COLUMNS if c in df.columns]
    return df.select(*lead, *extra, *tail)


def clean_listings(raw: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Raw listings (text or numeric) to clean listings, one row per surviving raw row.

    Fails with the sorted missing names when a required raw column is absent.
    Cleaning a clean table again changes nothing.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "raw listings")
    prepared = prepare(raw)
    survivors = dedup_listings(usable_listings(prepared), extra_keys).drop("dups")
    return _ordered(with_price_columns(survivors))


def cleaning_outcome(raw: DataFrame) -> DataFrame:
    """What cleaning does to every raw row: ``kept`` or the first reason it is dropped.

    Reasons, first that applies: ``no_product``, ``no_price``, ``no_volume``,
    ``non_positive_price``, ``duplicate``.  ``kept_seq`` is the surviving row
    of a duplicate's key.  Columns: seq, retailer_normalizado, reason, kept_seq.
    """
    prepared = prepare(raw)
    reason = (
        F.when(F.col("producto").isNull(), F.lit("no_product"))
        .when(F.col("precio_final_crc").isNull(), F.lit("no_price"))
        .when(F.col("presentacion_ml").isNull(), F.lit("no_volume"))
        .when(F.col("precio_final_crc") <= 0, F.lit("non_positive_price"))
    )
    flagged = prepared.select("seq", *LISTING_KEY, reason.alias("reason"))
    firsts = (
        flagged.where(F.col("reason").isNull())
        .groupBy(*LISTING_KEY)
        .agg(F.min("seq").alias("first_seq"))
        .select(*[F.col(k).alias(f"k_{k}") for k in LISTING_KEY], "first_seq")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in LISTING_KEY]
    joined = flagged.join(firsts, cond, "left")
    valid = F.col("reason").isNull()
    first = F.col("first_seq")
    return joined.select(
        "seq",
        "retailer_normalizado",
        F.coalesce(
            F.col("reason"),
            F.when(F.col("seq") == first, F.lit("kept")).otherwise(F.lit("duplicate")),
        ).alias("reason"),
        F.when(valid & (F.col("seq") != first), first).alias("kept_seq"),
    )


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning rejects, with its first reason (the quarantine).

    Together with ``clean_listings`` these are exactly the raw rows.
    """
    return (
        cleaning_outcome(raw)
        .where(F.col("reason") != "kept")
        .select("seq", "reason", "kept_seq")
    )


def drop_reason_breakdown(raw: DataFrame) -> DataFrame:
    """Raw rows per retailer key by what cleaning did: ``kept`` or the first drop reason.

    NULL retailer keys form one group; a retailer's rows sum to its raw rows.
    """
    return (
        cleaning_outcome(raw)
        .groupBy("retailer_normalizado", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
