"""Spans of pattern matches in texts, as DataFrame expressions.

A span has a ``kind``, its ``start`` and ``end`` in characters, end excluded, and
the matched ``value``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` whose value passes ``keep``, in order.

    Matches and the text between them alternate, so adding up their lengths gives
    the places.  A match must not be empty.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    start = lambda seen, part: seen["at"] + part["gap"]
    wanted = lambda hit: hit.isNotNull() if keep is None else F.when(hit.isNotNull(), keep(hit)).otherwise(False)

    def add(seen: Column, part: Column) -> Column:
        end = start(seen, part) + F.length(part["hit"])
        span = F.struct(start(seen, part).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["hit"].alias("value"))
        found = F.when(~wanted(part["hit"]), seen["found"]).otherwise(F.concat(seen["found"], F.array(span)))
        return F.struct(F.coalesce(end, F.lit(0)).alias("at"), found.alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))
    found = F.aggregate(parts, nothing, add, lambda seen: seen["found"])
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of all spans, so that other characters keep their places."""

    def step(seen: Column, span: Column) -> Column:
        start, end = F.greatest(seen["at"], span["start"]), F.greatest(seen["at"], span["end"])
        kept = F.substring(text, seen["at"] + 1, start - seen["at"])
        return F.struct(end.alias("at"), F.concat(seen["out"], kept, F.repeat(F.lit(" "), end - start)).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), begin, step, rest)).otherwise(text)


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with its kind in brackets in place of every span; of overlapping spans the first wins."""

    def step(seen: Column, span: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        inside = span["start"] < seen["at"]
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(inside, seen["out"]).otherwise(F.concat(seen["out"], kept, label)).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, step, rest)).otherwise(text)
