"""Run a query in Spark and its reference SQL in DuckDB over the same parquet tables."""

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ("retail_catalog", "collected_pages", "raw_listings", "indicator_list", "indicator_responses")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql):
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    assert got_cols == want_cols, (got_cols, want_cols)
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
