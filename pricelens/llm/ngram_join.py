"""Exact Jaccard similarity join of documents by their word n-grams.

Two documents link when their sets of distinct n-word shingles have a Jaccard
similarity of at least a threshold; the result is the connected components.

1. Equal sets are one class, whatever the number of copies.
2. Blocking.  The sizes of two linked sets bound the number of shingles in which
   they differ, say by d.  Cut into more than d parts by hash, they agree on a
   whole part.  More parts are cut than that, so linked sets agree on several,
   and each set can do without as many of its most widespread parts: passages
   that many texts share do not tie those texts together.  Classes that agree
   on a part that is left become one family; no link leads out of a family.
3. Inside a family the document by n-gram incidence matrix is multiplied with
   its own transpose, a block of rows at a time, which accumulates the overlap
   counts; pairs below the bound that their sizes set are discarded.  Rows that
   already hang together are not compared again.

Shingles and sets are held as 64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.components import connected_components
from pricelens.llm.tables import saved, stored
from pricelens.llm.words import mix, shingle_set, texts_as_bytes
from pricelens.operators.joins import broadcast_if_small
from pricelens.sources.tables import read_table

# A block of a family holds about this many classes or shingles at most.
BLOCK_CLASSES = 2048
BLOCK_SHINGLES = 1 << 20
# Rows of the incidence matrix that are multiplied at once.
ROWS_AT_ONCE = 16
# Part keys are widespread from this fraction of all rows on, so there are no more of them
# than this; they are found among the keys of every SAMPLED-th class.
WIDESPREAD_KEYS = 10_000
SAMPLED = 64
# Classes whose texts are read again are found by a broadcast up to this number.
BROADCAST_CLASSES = 500_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets link from ``percent`` percent of shared shingles on."""

    words: int = 5
    percent: int = 80

    def band_edges(self, size: int) -> list[int]:
        """Set sizes that start a band; linked sets lie in one band or in neighbours."""
        edges = [1]
        while len(edges) < 3 or edges[-3] <= size:
            edges.append(edges[-1] * 100 // self.percent + 1)
        return edges

    def differing(self, edges: list[int], band: int) -> int:
        """Most shingles in which linked sets of this band and the next can differ."""
        sizes = edges[band + 1] - 1 + edges[band + 2] - 1
        return sizes * (100 - self.percent) // (100 + self.percent)

    def part_keys(self, shingles: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Hashes of the parts of a sorted shingle set, and how many the set can do without.

        The parts are cut twice, for partners in the set's own band and in the one
        below; even and odd keys tell the two apart.  Of the even keys that two
        linked sets share, or of the odd ones, there are more than the surplus
        returned for them.  Empty parts say nothing and lower the surplus.  Sets
        with too many of them also give their first shingles by hash order, of
        which two linked sets share at least one, and have no surplus.
        """
        size = len(shingles)
        edges = self.band_edges(size)
        own = bisect_right(edges, size) - 1
        keys, surplus = [], [0, 0]
        for band in {own, max(own - 1, 0)}:
            differing = self.differing(edges, band)
            spare = 2 + differing // 4
            parts = np.uint64(differing + 1 + spare)
            part = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            sums = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
            found = mix(sums + mix(part[starts] + np.uint64((band + 1) << 32)))
            keys.append(found & ~np.uint64(1) | np.uint64(band % 2))
            surplus[band % 2] = spare - (int(parts) - len(starts))
        if min(surplus) < 0:
            first = size - -(-self.percent * size // 100) + 1
            keys.append(mix(shingles[:first] ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
            surplus = [0, 0]
        return np.concatenate(keys), surplus

    def links(self, overlap: np.ndarray, sizes: np.ndarray, size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (sizes + size - overlap)


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _as_lists(rows: list[np.ndarray | None]) -> pa.Array:
    ends = np.cumsum([0, *[0 if row is None else len(row) for row in rows]], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *[row for row in rows if row is not None]])
    return pa.ListArray.from_arrays(ends, values.view(np.int64))


def shingled(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row its ``doc_id``, ``text_key``, set size and class, and once per task the class's part keys and their surplus."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, classes, keys, surplus = [], [], [], []
            for data in texts_as_bytes(batch.column("text")):
                found = shingle_set(data, similarity.words)
                own = _set_key(found)
                sizes.append(len(found))
                classes.append(own)
                fresh = len(found) and own not in seen
                own_keys, own_surplus = similarity.part_keys(found) if fresh else (None, None)
                keys.append(own_keys)
                surplus.append(own_surplus)
                seen.add(own)
            columns = [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(sizes, pa.int64()),
                pa.array(classes, pa.int64()),
                _as_lists(keys),
                pa.array(surplus, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "class", "keys", "surplus"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(
        shingle,
        "doc_id bigint, text_key bigint, n_shingles bigint, class bigint, keys array<bigint>, surplus array<int>",
    )


def _with_holders(keyed: DataFrame) -> DataFrame:
    """``class`` and ``key`` with the key's number of ``holders``, and whether several classes have it (``shared``).

    The rows of a widespread key stay where they are: only their counts are brought
    together.  All other keys are counted by a window.  Which keys count as widespread
    changes the way they are counted, not the result.
    """
    sample = keyed.where(F.pmod(F.xxhash64("class"), F.lit(SAMPLED)) == 0)
    counts = saved(sample.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"))
    least = sample.count() / WIDESPREAD_KEYS
    widespread = F.broadcast(counts.where(F.col("times") > least).select("key"))
    several = F.min("class"), F.max("class")
    counted = keyed.join(widespread, "key", "left_semi").groupBy("key").agg(
        F.count("*").alias("holders"), (several[0] < several[1]).alias("shared")
    )
    holders = Window.partitionBy("key")
    others = keyed.join(widespread, "key", "left_anti").select(
        "class",
        "key",
        F.count("*").over(holders).alias("holders"),
        (several[0].over(holders) < several[1].over(holders)).alias("shared"),
    )
    return others.unionByName(keyed.join(F.broadcast(saved(counted)), "key"))


def agreeing_parts(rows: DataFrame) -> DataFrame:
    """Edges from each class (``a``) to the part keys (``b``) that tie it to others.

    A class leaves out its most widespread keys, as many as its surplus.  As all
    classes rank keys alike, the rarest key that two linked ones share stays with both.
    """
    shared = _with_holders(rows.select("class", F.explode("keys").alias("key"))).where("shared")
    shared = shared.select("class", "key", "holders").distinct()
    surplus = rows.where("surplus is not null").select("class", "surplus").distinct()
    list_of = F.col("key").bitwiseAND(1)
    widespread_first = Window.partitionBy("class", list_of).orderBy(F.desc("holders"), "key")
    ranked = shared.join(surplus, "class").withColumn("place", F.row_number().over(widespread_first))
    return ranked.where(F.col("place") > F.get("surplus", list_of)).select(
        F.col("class").alias("a"), F.col("key").alias("b")
    )


def linked_groups(similarity: Similarity, classes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest class among those it hangs together with."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    roots = classes.copy()
    waiting = np.argsort(classes)
    while len(waiting):
        seed, waiting = waiting[:1], waiting[1:]
        group, frontier = [seed], seed
        while len(frontier) and len(waiting):
            rows, frontier = frontier[:ROWS_AT_ONCE], frontier[ROWS_AT_ONCE:]
            block = np.zeros((columns.max() + 1, len(rows)), np.uint8)
            for k, row in enumerate(rows):
                block[columns[starts[row] : starts[row] + sizes[row]], k] = 1
            bounds = np.cumsum(sizes[waiting]) - sizes[waiting]
            entries = np.repeat(starts[waiting] - bounds, sizes[waiting]) + np.arange(sizes[waiting].sum())
            overlap = np.add.reduceat(block[columns[entries]], bounds, axis=0, dtype=np.int64)
            linked = similarity.links(overlap, sizes[waiting][:, None], sizes[rows][None, :]).any(axis=1)
            group.append(waiting[linked])
            frontier = np.concatenate([frontier, waiting[linked]])
            waiting = waiting[~linked]
        members = np.concatenate(group)
        roots[members] = classes[members].min()
    return roots


def _class_links(docs: DataFrame, rows: DataFrame, families: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (a, b) between classes that hold every family's linked classes together."""
    listed = rows.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    members = saved(listed.join(families, listed["class"] == families["node"]).drop("node"))
    blocks = members.groupBy("root").agg(
        F.count("*").alias("classes"),
        F.ceil(
            F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks"),
    ).where("classes > 1")
    placed = members.join(blocks, "root").select("class", "doc_id", "root", "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(data, similarity.words) for data in texts_as_bytes(batch.column("text"))]
            classes = pa.array([_set_key(s) for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays([classes, _as_lists(found)], ["class", "shingles"])

    wanted = broadcast_if_small(placed.select("doc_id").distinct(), BROADCAST_CLASSES)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(wanted, "doc_id", "left_semi")
    found = texts.select("text").mapInArrow(sets, "class bigint, shingles array<bigint>")
    own = F.pmod("class", "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = (
        found.join(placed.drop("doc_id"), "class")
        .select("class", "shingles", "root", own.alias("own"), other.alias("other"))
        .select("class", "shingles", "root", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )

    def multiply(group: pa.Table) -> pa.Table:
        classes, first = np.unique(group.column("class").to_numpy(), return_index=True)
        lists = group.column("shingles").combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        roots = linked_groups(similarity, classes, [values[ends[k] : ends[k + 1]] for k in first])
        return pa.table({"a": classes, "b": roots})

    return dealt.groupBy("root", "x", "y").applyInArrow(multiply, "a bigint, b bigint")


def _with_roots(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``root``, which names the component, for every row of ``docs``."""
    rows = stored(shingled(docs, similarity), "shingled")
    families = connected_components(agreeing_parts(rows))
    roots = connected_components(_class_links(docs, rows, families, similarity))
    grouped = rows.drop("keys", "surplus").join(roots, rows["class"] == roots["node"], "left")
    return grouped.select("doc_id", "text_key", "n_shingles", F.coalesce("root", "class").alias("root"))


def near_duplicate_components(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included.  Texts without words (null, empty, white space) link with nothing.
    Repeated rows share a component; rows without ``doc_id`` link with equal sets
    only and count for no minimum.
    """
    grouped = _with_roots(docs, similarity)
    lowest = grouped.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return grouped.join(lowest, "root").select("doc_id", "n_shingles", component.alias("component_id"))


def without_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Exactly one row of ``docs`` per component, with its own columns.

    The smallest ``doc_id`` stays, a row without one only where no other has any.
    Rows that repeat both the id and the text that stay count as one.  An id that
    stands for several texts loses only those that are copies.  Texts without words
    are copies of nothing and stay.
    """
    grouped = _with_roots(docs, similarity).where("n_shingles > 0")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    held = grouped.groupBy("root", row.alias("row")).agg(F.count("*").alias("times"))
    first = held.groupBy("root").agg(F.min("row").alias("first"))
    marked = saved(
        held.join(first, "root")
        .where("row <> first or times > 1")
        .select("row.doc_id", "row.text_key", (F.col("row") == F.col("first")).alias("stays"))
    )

    def matching(marks: DataFrame, how: str) -> DataFrame:
        marks = broadcast_if_small(marks.select("doc_id", "text_key"), BROADCAST_CLASSES).alias("marks")
        same = F.col("docs.doc_id").eqNullSafe(F.col("marks.doc_id")) & (F.xxhash64("docs.text") == F.col("marks.text_key"))
        return docs.alias("docs").join(marks, same, how)

    repeated = matching(marked.where("stays"), "left_semi")
    once = repeated.dropDuplicates(["doc_id", "text"])
    return matching(marked, "left_anti").unionByName(once)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles or more."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), Similarity(words=4, percent=85))
