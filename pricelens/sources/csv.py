"""Saved CSV listings and reports.

Files are UTF-8 with a byte-order mark before the header, quotes doubled,
and no trimming of spaces, so that reading one back gives the same table.
A table is written as a folder of part files (one per task), each with its
own header, so writes run in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.defaults import MISSING_VALUE_TOKENS, RAW_COLUMNS

BOM = "\ufeff"

# Declared schema of a saved raw listings file: the order column, then text.
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)


def missing_to_null(c: Column) -> Column:
    """NULL when the whole value is a missing-value token (case-sensitive, untrimmed)."""
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def scan_text_listings(raw: DataFrame, seq_type: str | None = "long") -> DataFrame:
    """Raw listings as a saved file reads: every column but ``seq`` as text, tokens as NULL."""
    seq = F.col("seq").cast(seq_type) if seq_type else F.col("seq")
    cols = [seq.alias("seq")]
    for name in raw.columns:
        if name == "seq":
            continue
        cols.append(missing_to_null(F.col(name).cast("string")).alias(name))
    return raw.select(*cols)


def read_listings_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_TEXT_SCHEMA,
    has_seq: bool = True,
) -> DataFrame:
    """Read a saved listings CSV with a declared schema and map missing tokens to NULL.

    Spark drops the byte-order mark; ``multiLine`` keeps quoted line breaks
    inside a field.  A file saved without the ``seq`` column (``has_seq``
    false) gets its file order as ``seq``: the struct of file path, split
    start and the row's increasing id within the split, which sorts rows in
    file order without a global sort.
    """
    fields = schema.fields if has_seq else [f for f in schema.fields if f.name != "seq"]
    df = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    if not has_seq:
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("row"),
        )
        df = df.select(order.alias("seq"), *[f.name for f in fields])
        return scan_text_listings(df, seq_type=None)
    return scan_text_listings(df)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved report CSV with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, bom: bool = True) -> str:
    """Write ``df`` as CSV with a header, replacing what was at ``path``.

    With ``bom`` the first header name carries U+FEFF, so every part file
    starts with the UTF-8 byte-order mark.  Empty strings are written quoted
    and NULL as nothing, and leading or trailing spaces are kept.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
    return path
