"""Even shards of a text collection by packing vectors of bytes, tokens and rows.

Rows with equal texts form a group and go to one shard.  Groups are gathered in
bundles by hash, so that the number of things to pack does not grow with the
collection; a group too large for that makes several bundles, which still go to
one shard together if any has room for them.  The largest go first, each to the
shard where the dot product of its vector with the shard's residual capacity is
highest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.tables import saved
from pricelens.sources.tables import read_table

# Bytes that a row takes besides its text.
ROW_BYTES = 16
BUNDLES = 1 << 13
# A group larger than this part of a shard, in any dimension, makes several bundles.
PIECES_PER_SHARD = 100


def _load() -> list:
    return [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("row").alias("rows")]


def place(loads: np.ndarray, shards: int, groups: Sequence[np.ndarray] = ()) -> np.ndarray:
    """The shard of each load vector; capacities are even shares of the totals.

    The loads of each of the ``groups``, given by their places, stay together
    unless no shard has room for them all.
    """
    shares = loads / np.maximum(loads.sum(axis=0), 1)
    residual = np.full((shards, loads.shape[1]), 1 / shards)
    placed = np.full(len(loads), -1)
    whole = [(shares[members].sum(axis=0), members) for members in groups]
    for share, members in sorted(whole, key=lambda group: -group[0].max()):
        room = (residual + 1e-9 >= share).all(axis=1)
        if room.any():
            shard = np.argmax(np.where(room, residual @ share, -np.inf))
            placed[members] = shard
            residual[shard] -= share
    for k in np.argsort(-shares.max(axis=1), kind="stable"):
        if placed[k] < 0:
            placed[k] = np.argmax(residual @ shares[k])
            residual[placed[k]] -= shares[k]
    return placed


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Rows with equal texts share a shard unless they fill more than any has room for.

    ``size`` is the text's UTF-8 bytes plus 16; ``slot`` numbers the rows of a
    shard from 0 without gaps.  A null text counts as an empty one, and both are
    one group.  Repeated rows each get a slot.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("tokens"),
            F.xxhash64(text).alias("group"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total = rows.agg(*_load()).first()
    most = [max(1.0, (value or 0) / shards / PIECES_PER_SHARD) for value in total]
    groups = rows.groupBy("group").agg(*_load())
    pieces = F.ceil(F.greatest(*[F.col(name) / limit for name, limit in zip(("bytes", "tokens", "rows"), most)]))
    # At most three times the number of pieces of all shards: a group here fills one in some dimension.
    large = groups.where((pieces > 1) & (F.col("rows") > 1)).select("group", F.least(pieces, "rows").alias("pieces"))
    first, starts = BUNDLES, []
    for group in large.orderBy("group").collect():
        starts.append((group["group"], first, group["pieces"]))
        first += group["pieces"]
    cut = F.broadcast(spark.createDataFrame(starts, "group bigint, first bigint, pieces bigint"))
    bundled = rows.join(cut, "group", "left").withColumn(
        "bundle",
        F.coalesce(F.col("first") + F.pmod(F.xxhash64("row"), "pieces"), F.pmod("group", F.lit(BUNDLES))),
    )
    loads = bundled.groupBy("bundle").agg(*_load()).orderBy("bundle").collect()
    vectors = np.array([load[1:] for load in loads], float).reshape(-1, 3)
    bundles = np.array([load["bundle"] for load in loads], np.int64)
    groups = [np.arange(*np.searchsorted(bundles, (start, start + pieces))) for _, start, pieces in starts]
    filled, places = [0] * shards, []
    for load, shard in zip(loads, place(vectors, shards, groups).tolist()):
        places.append((load["bundle"], shard, filled[shard]))
        filled[shard] += load["rows"]
    placed = F.broadcast(spark.createDataFrame(places, "bundle bigint, shard int, offset bigint"))
    within = F.row_number().over(Window.partitionBy("bundle").orderBy("row")) - 1
    numbered = bundled.withColumn("within", within).join(placed, "bundle")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharded(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
