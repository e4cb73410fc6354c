"""Saved CSV round trip, history merging, streaming restarts, and a price-format property."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.functions.numbers import parse_price
from pricelens.operators import extract as X
from pricelens.operators import history as H
from pricelens.plans import market
from pricelens.sources.csv import read_listings_csv, scan_text_listings, write_csv
from pricelens.streaming import pages as S

RAW_SCHEMA = (
    "seq long, fecha_extraccion string, retailer string, categoria string, producto string, "
    "precio_lista_crc string, precio_oferta_crc string, descuento_pct string, "
    "presentacion_ml string, url_fuente string, tipo_extraccion string"
)


def test_csv_round_trip_odd_values(spark, tmp_path):
    rows = [
        (1, "2025-01-06", " Tienda A ", "Vino tinto", 'Vino "Gran" Reserva, 750 ml', "5200", "", "0", "750", "u", "k"),
        (2, "2025-01-06", "NA", " NA", "Vino\nde dos líneas", "n/d", None, "0.0", "0.0", "u", "k"),
        (3, "", None, "null", "Vino Ñandú  ", "5,200", "nan", "0", "NA", "u", "k"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    path = str(tmp_path / "raw")
    write_csv(raw, path)
    write_csv(raw, path)
    back = read_listings_csv(spark, path)
    assert sorted(back.collect()) == sorted(scan_text_listings(raw).collect())
    first_bytes = [
        open(os.path.join(path, f), "rb").read(3)
        for f in os.listdir(path)
        if f.endswith(".csv") and os.path.getsize(os.path.join(path, f)) > 0
    ]
    assert first_bytes and all(b == b"\xef\xbb\xbf" for b in first_bytes)


def test_csv_round_trip_whole_table(spark, mid_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(mid_dir, "raw_listings.parquet"))
    path = str(tmp_path / "raw")
    write_csv(raw, path)
    back = read_listings_csv(spark, path)
    assert back.exceptAll(jobs.raw_text(spark, mid_dir)).count() == 0
    assert back.count() == raw.count()


def test_history_reload_replaces_and_order_does_not_matter(spark, mid_dir, tmp_path):
    raw = jobs.raw_text(spark, mid_dir)
    dates = sorted(
        r[0] for r in raw.select("fecha_extraccion").where(F.col("fecha_extraccion").rlike("^2025-")).distinct().collect()
    )
    early = raw.where(F.col("fecha_extraccion").isin(dates[:5]))
    late = raw.where(F.col("fecha_extraccion").isin(dates[3:]))
    a = str(tmp_path / "a")
    H.merge_snapshots(spark, early, a)
    H.merge_snapshots(spark, late, a)
    H.merge_snapshots(spark, early, a)
    b = str(tmp_path / "b")
    H.merge_snapshots(spark, raw, b)
    c = str(tmp_path / "c")
    for day in reversed(dates):
        H.merge_run_date(spark, raw, day, c)
    H.merge_run_date(spark, raw, dates[0], c)
    assert H.read_history(spark, c).exceptAll(H.read_history(spark, b)).count() == 0
    left = H.read_history(spark, a)
    right = H.read_history(spark, b)
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0


def _land(df, landing):
    df.repartition(2).write.mode("append").parquet(landing)


def test_stream_extraction_survives_restart(spark, small_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(small_dir, "collected_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(small_dir, "retail_catalog.parquet"))
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    ordered = pages.orderBy("ingested_at")
    first = ordered.limit(15)
    rest = ordered.exceptAll(first)
    _land(first, landing)
    S.start_extract_stream(spark, landing, catalog, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(rest, landing)
    # A redelivered page in a later batch adds nothing.
    _land(first.limit(3), landing)
    S.start_extract_stream(spark, landing, catalog, out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = X.extract_listings(X.scanned_sources(catalog, X.page_candidates(pages)))
    assert streamed.count() == batch.count()
    assert streamed.select(batch.columns).exceptAll(batch).count() == 0


def test_run_quality_stream_matches_batch_counts(spark, small_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(small_dir, "collected_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(small_dir, "retail_catalog.parquet"))
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _land(pages, landing)
    S.start_run_quality_stream(spark, landing, catalog, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r["fetched_on"]: (r["pages"], r["failed"], r["rows"]) for r in spark.read.parquet(out).collect()}
    listings = X.extract_listings(X.scanned_sources(catalog, X.page_candidates(pages)))
    rows = {r[0]: r[1] for r in listings.groupBy("fecha_extraccion").count().collect()}
    distinct = pages.dropDuplicates(["page_id"])
    per_day = {
        r[0]: r[1]
        for r in distinct.groupBy(F.to_date("fetched_at")).count().collect()
    }
    assert {d: v[0] for d, v in got.items()} == per_day
    assert {d: v[2] for d, v in got.items() if v[2]} == rows


@settings(max_examples=40, deadline=None)
@given(
    st.integers(min_value=1000, max_value=99_999_999),
    st.sampled_from(["dot", "comma", "dot_cents", "comma_cents"]),
)
def test_formatted_price_parses_back(spark, cents_value, style):
    units, cents = divmod(cents_value, 100)
    grouped = f"{units:,}"
    text = {
        "dot": "₡ " + grouped.replace(",", "."),
        "comma": "CRC " + grouped,
        "dot_cents": grouped + f".{cents:02d}",
        "comma_cents": grouped.replace(",", ".") + f",{cents:02d}",
    }[style]
    want = float(units) if style in ("dot", "comma") else float(f"{units}.{cents:02d}")
    got = spark.range(1).select(parse_price(F.lit(text))).first()[0]
    assert got == want, text


def test_daily_page_stream_drops_pages_after_their_day_closed(spark, tmp_path):
    import datetime as dt

    catalog = spark.createDataFrame(
        [(1, "Tienda", True, [("Vino tinto", "https://shop.example/tinto")])],
        "retailer_id long, retailer string, enabled boolean, "
        "categories array<struct<name:string,url:string>>",
    )
    schema = "page_id long, url string, fetched_at timestamp, status int, html string, rendered_text string, ingested_at timestamp"
    url = "https://shop.example/tinto"

    def page(pid, day, hour=10):
        t = dt.datetime(2025, 1, day, hour)
        return (pid, url, t, 200, "<p>x</p>", None, t)

    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))

    def land(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    land([page(1, 1), page(2, 1), page(2, 1)])
    land([page(3, 5)])
    land([page(5, 9)])
    # Late rows are judged against the previous batch's watermark (7 January
    # by now), so this page of the closed first day is dropped.
    land([page(4, 1, 23)])
    land([page(6, 15)])
    S.start_daily_page_stream(
        spark, landing, catalog, out, ckpt, lateness="2 days", max_files_per_trigger=1
    ).awaitTermination()
    got = {(r["fetched_on"].day, r["pages"]) for r in spark.read.parquet(out).collect()}
    assert (1, 2) in got and (5, 1) in got
    assert all(d != 15 for d, _ in got)


def test_csv_without_order_column_keeps_file_order(spark, tmp_path):
    import pandas as pd

    from pricelens.operators import clean as C

    # A raw file as saved without an order column: BOM, header, pandas-style quoting.
    rows = [
        ("2025-01-06", "A", "tinto", f"Vino {i % 7}", str(1000 + (i % 5)), "", "0", "750", "u", "k")
        for i in range(500)
    ]
    cols = ["fecha_extraccion", "retailer", "categoria", "producto", "precio_lista_crc",
            "precio_oferta_crc", "descuento_pct", "presentacion_ml", "url_fuente", "tipo_extraccion"]
    path = tmp_path / "raw.csv"
    pd.DataFrame(rows, columns=cols).to_csv(path, index=False, encoding="utf-8-sig")
    raw = read_listings_csv(spark, str(path), has_seq=False)
    ordered = [r["producto"] for r in raw.orderBy("seq").collect()]
    assert ordered == [r[3] for r in rows]
    clean = C.clean_listings(raw).collect()
    firsts = {}
    for i, r in enumerate(rows):
        firsts.setdefault((r[3].lower(), float(r[4])), i)
    assert len(clean) == len(firsts)


def test_reloaded_date_without_usable_rows_loses_its_old_ones(spark, small_dir, tmp_path):
    raw = jobs.raw_text(spark, small_dir)
    path = str(tmp_path / "history")
    before = {r["fecha_extraccion"]: r["count"] for r in H.merge_snapshots(spark, raw, path).groupBy("fecha_extraccion").count().collect()}
    day = min(before)
    unpriced = raw.withColumns({c: F.lit(None).cast("string") for c in ("precio_lista_crc", "precio_oferta_crc")})
    after = H.merge_run_date(spark, unpriced, str(day), path)
    del before[day]
    assert {r["fecha_extraccion"]: r["count"] for r in after.groupBy("fecha_extraccion").count().collect()} == before


def test_extracted_snapshot_replays_from_csv(spark, small_dir, tmp_path):
    snapshot = jobs.save_raw_snapshot(spark, jobs.extracted(spark, small_dir), str(tmp_path / "snapshot"))
    assert dict(snapshot.dtypes)["seq"] == "bigint"
    rows = snapshot.orderBy("seq").select("retailer_id", "cat_pos", "page_id", "pos").collect()
    assert rows == sorted(rows)
    catalog = spark.read.parquet(f"{small_dir}/retail_catalog.parquet")
    live = market.market_report(spark, snapshot, catalog, str(tmp_path / "live"))
    replayed = market.replay_saved_raw(spark, snapshot, catalog, str(tmp_path / "replayed"))
    assert live.collect() == replayed.collect()
