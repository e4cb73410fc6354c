"""Prepare a document collection for training: filter, deduplicate, decontaminate, mask, encode.

``run(spark, data_dir)`` reads the table ``documents`` and applies ``STAGES`` in
order.  Each stage is a function of ``(spark, docs, data_dir)``; its result is
written as Parquet, and the next stage reads that.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import byte_bpe, decontamination, disclosure, ngram_join, quality_cutoffs
from pricelens.llm.tables import stored
from pricelens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; cutoffs are learned from the table ``labels``."""
    return quality_cutoffs.good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return ngram_join.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return decontamination.uncontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it replaced by their kind."""
    return disclosure.sanitised(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    encoded = byte_bpe.encode_documents(docs, byte_bpe.default_vocabulary())
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded documents that pass all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
