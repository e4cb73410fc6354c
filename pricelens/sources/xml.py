"""Saved indicator responses (XML) to observation rows.

Each response body is parsed with Spark's ``from_xml`` against a declared
schema (root ``series`` with repeated ``obs`` children holding ``fecha``
and ``valor``).  A body that is not well-formed XML lands in the corrupt
record field and yields no rows.  Parsing happens per row, so responses are
read in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numbers import coerce_number, iso_date

CORRUPT = "_corrupt_record"

# Declared layout of a response: one child element per observation.
RESPONSE_SCHEMA = f"obs array<struct<fecha:string, valor:string>>, {CORRUPT} string"


def parsed_response(xml: Column, schema: str = RESPONSE_SCHEMA) -> Column:
    """The parsed body as a struct; malformed XML fills the corrupt record field."""
    return F.from_xml(
        xml, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )


def well_formed(parsed: Column) -> Column:
    """True for a parsed body without a corrupt record."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def observations(responses: DataFrame) -> DataFrame:
    """One row per ``obs`` child of each response with status 200 and a well-formed body, numbered from 1.

    Unreadable bodies are told apart in the projection, and their missing lists drop out
    after the explode.  A filter on the parsed body would be moved below the projection
    and parse every body again.
    """
    parsed = responses.where(F.col("status") == 200).select(
        "response_id", "code", parsed_response(F.col("xml")).alias("doc")
    )
    listed = parsed.select("response_id", "code", F.when(well_formed(F.col("doc")), F.col("doc.obs")).alias("obs"))
    return listed.select("response_id", "code", F.posexplode_outer("obs").alias("p0", "o")).where(
        F.col("p0").isNotNull()
    ).select(
        "response_id",
        (F.col("p0") + 1).cast("int").alias("obs_pos"),
        iso_date(F.trim(F.col("o.fecha"))).alias("fecha"),
        coerce_number(F.col("o.valor")).alias("valor"),
        F.col("code").cast("int").alias("codigo_indicador"),
    )
