"""Personal data in texts: known forms, and terms that give away whose data it is.

Masking an address or number is not enough when other words of the text name it all
the same.  Over the whole corpus the distinct texts of each term are counted, and
those that also hold a protected value; a term discloses a value when, given the
term, the value is at least as likely as a threshold and much likelier than without
it (pointwise mutual information).  Such terms are generalised everywhere in the
texts that hold the value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.spans import blanked, count, joined, matches, no_spans, replaced
from pricelens.llm.tables import stored
from pricelens.operators.joins import BROADCAST_MAX_ROWS
from pricelens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of its characters starts, or where the last match ended,
# so that long runs without a match are passed over once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

BROADCAST_BYTES = 16 << 20
ENTITY = "struct<a:bigint,b:bigint>"

TERM = r"[\p{L}\p{N}]{3,}"


@dataclass(frozen=True)
class Disclosure:
    """A term discloses a value from these figures on.

    ``texts`` distinct texts hold both, ``share`` of the term's texts hold the
    value, and the term makes the value ``bits`` bits likelier.
    """

    texts: int = 3
    share: float = 0.5
    bits: float = 2.0


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits, blanks and hyphens aside, have a valid check digit."""
    digits = F.reverse(F.regexp_replace(value, "[ -]", ""))

    def weighed(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda seen, at: seen + weighed(at))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def known_values(text: Column) -> Column:
    """Spans of email addresses, IP addresses, card and phone numbers, by kind, then start."""
    digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.concat(
        matches(text, EMAIL, "email"),
        matches(text, IP, "ip", lambda value: value.rlike(_IP_PARTS)),
        matches(text, CARD, "card", _luhn),
        matches(text, PHONE, "phone", lambda value: digits(value).between(9, 15)),
    )


def with_values(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``known`` spans and a ``text_key``, equal for equal texts."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"known": known_values(text), "text_key": F.xxhash64(text)})


def _entities(found: DataFrame, disclosure: Disclosure) -> tuple[DataFrame, DataFrame]:
    """The entities in each distinct text, and in how many texts each entity stands.

    Values that stand in exactly the same texts have the same disclosing terms, so
    they are one entity, named by two hashes of these texts: a list of addresses that
    is copied about counts once, however long it is.  Values in too few texts, or in
    too large a part of them, have no disclosing terms and are left out.
    """
    total = F.broadcast(found.agg(F.count_distinct("text_key").alias("total")))
    value = F.concat_ws(":", "span.kind", F.lower("span.value")).alias("value")
    held = found.select("text_key", F.explode("known").alias("span")).select("text_key", value).distinct()
    texts = [F.bit_xor(F.xxhash64("text_key", F.lit(k))).alias(name) for k, name in enumerate("ab")]
    frequent = (
        held.groupBy("value")
        .agg(F.count("*").alias("with_entity"), *texts)
        .where(F.col("with_entity") >= disclosure.texts)
        .crossJoin(total)
        .where(F.log2(F.col("total") / F.col("with_entity")) >= disclosure.bits)
        .select("value", F.struct("a", "b").alias("entity"), "with_entity", "total")
    )
    frequent = stored(frequent, "frequent-values")
    entities = held.join(frequent.select("value", "entity"), "value").select("text_key", "entity").distinct()
    return stored(entities, "held-entities"), frequent.drop("value").distinct()


def _broadcast_if_light(df: DataFrame, size: Column) -> DataFrame:
    """Mark a stored table for broadcast only where its rows, of ``size`` bytes each, are few and small."""
    rows, total = df.agg(F.count("*"), F.sum(size)).first()
    return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS and (total or 0) <= BROADCAST_BYTES else df


def disclosing_terms(found: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """``text_key`` and the ``telling`` terms that disclose a value in that text.

    ``found`` comes from ``with_values``.  Copies of a text count as one.
    """
    compact = stored(found.select("text_key", "known"), "known-values")
    held, frequent = _entities(compact, disclosure)
    copied = compact.groupBy("text_key").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    entities = held.groupBy("text_key").agg(F.collect_list("entity").alias("entities"))
    known_texts = stored(copied.join(entities, "text_key", "full"), "known-texts")
    terms = F.array_distinct(F.transform(F.regexp_extract_all(blanked(F.col("text"), F.col("known")), F.lit(TERM), F.lit(0)), F.lower))
    # Each text counts once for its terms alone (no entity), and once for every entity in it.
    nothing = F.array(F.lit(None).cast(ENTITY))
    counted = (
        found.join(_broadcast_if_light(known_texts, 16 * F.coalesce(F.size("entities"), F.lit(0))), "text_key", "left")
        .select(
            (1 / F.coalesce("copies", F.lit(1))).alias("part"),
            F.concat(nothing, F.coalesce("entities", F.array().cast(f"array<{ENTITY}>"))).alias("entities"),
            F.explode(terms).alias("term"),
        )
        .select("part", "term", F.explode("entities").alias("entity"))
        .groupBy("entity", "term")
        .agg(F.round(F.sum("part")).cast("bigint").alias("texts"))
        .where(F.col("texts") >= disclosure.texts)
    )
    counted = stored(counted, "term-counts")
    of_term = counted.where(F.col("entity").isNull()).select("term", F.col("texts").alias("with_term"))
    information = F.log2(F.col("texts") * F.col("total") / (F.col("with_term") * F.col("with_entity")))
    telling = (
        counted.where(F.col("entity").isNotNull())
        .join(of_term, "term")
        .where(F.col("texts") >= disclosure.share * F.col("with_term"))
        .join(frequent, "entity")
        .where(information >= disclosure.bits)
        .select("entity", "term")
    )
    told = held.join(stored(telling, "telling-terms"), "entity")
    return told.groupBy("text_key").agg(F.collect_set("term").alias("telling"))


def with_spans(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with the ``known`` spans and all ``spans``, those of disclosing terms included."""
    found = with_values(docs)
    telling = stored(disclosing_terms(found, disclosure), "disclosing")
    terms = matches(
        blanked(F.col("text"), F.col("known")),
        TERM,
        "term",
        lambda value: F.array_contains("telling", F.lower(value)),
    )
    spans = F.concat("known", F.when(F.col("telling").isNotNull(), terms).otherwise(no_spans()))
    telling = _broadcast_if_light(telling, F.octet_length(F.concat_ws(" ", "telling")))
    return found.join(telling, "text_key", "left").withColumn("spans", spans)


def sanitised(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with every known value and disclosing term replaced by its kind in brackets.

    All rows and columns stay.  Null and empty texts are unchanged; equal texts are
    treated alike.
    """
    columns = [F.col(f"row.{name}") for name in docs.columns]
    masked = with_spans(docs.select("text", F.struct("*").alias("row")), disclosure)
    text = replaced(F.col("text"), F.col("spans")).alias("text")
    return masked.select(*[text if name == "text" else column for name, column in zip(docs.columns, columns)])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known forms and the places of all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_spans(docs).select(
        "doc_id",
        *[count(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
