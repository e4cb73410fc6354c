"""Shared steps of the text operators: cutting lineage at stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelens.sources.tables import new_output_dir, shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there.

    Later steps then read stored rows instead of computing them again, also
    after the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``saved``, as a Parquet table, of which later steps read only the columns they use."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
