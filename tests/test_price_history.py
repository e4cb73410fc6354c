"""History updates by delivery, price indexes and product comparisons, with the rows each must give.

All shops, pages, products and prices here are made up for the test.
"""

import datetime as dt
import math
import random

import pytest

from pricelens.operators import extract as X
from pricelens.operators import history as H
from pricelens.operators.products import maybe_similar, same_product_candidates
from pricelens.plans.incremental import update_history
from pricelens.streaming.pages import PAGES_SCHEMA, late_page_report, start_late_page_stream

SHOP = "https://tienda.example/tintos"


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(1, "Tienda", True, [("Tinto", SHOP), ("Vinos", SHOP)]), (2, "Otra", True, [("Tinto", SHOP)])]
    return spark.createDataFrame(
        rows, "retailer_id long, retailer string, enabled boolean, categories array<struct<name:string,url:string>>"
    )


def page(page_id, fetched, ingested, body, url=SHOP, status=200):
    day = lambda text: dt.datetime.fromisoformat(f"2025-01-{text}")
    return page_id, url, day(fetched), status, body, None, day(ingested)


FIRST = page(1, "06T12:00", "06T13:00", "<p>Vino Alto ₡ 5.200</p><p>Vino Bajo ₡ 3.100</p>")
SECOND = page(2, "13T12:00", "13T13:00", "<p>Vino Alto ₡ 5.500</p>")
LATE = page(3, "06T15:00", "13T13:30", "<p>Vino Alto ₡ 5.200</p><p>Vino Nuevo ₡ 9.000</p>")
EMPTY = page(4, "20T12:00", "20T13:00", "<p>Sin productos</p>")


def listed(history):
    return sorted(
        (str(r["fecha_extraccion"]), r["retailer_id"], r["page_id"], r["pos"], r["producto"], r["precio_final_crc"])
        for r in history.collect()
    )


def test_history_redoes_only_dates_with_new_pages(spark, catalog, tmp_path, monkeypatch):
    redone = []
    replace = H.replace_dates

    def watched(clean, loaded, path):
        redone.append(sorted(str(r[0]) for r in loaded.collect()))
        replace(clean, loaded, path)

    monkeypatch.setattr("pricelens.plans.incremental.replace_dates", watched)

    def update(name, *pages):
        arrived = spark.createDataFrame(list(pages), PAGES_SCHEMA)
        return listed(update_history(arrived, catalog, str(tmp_path / name), str(tmp_path / f"{name}-done")))

    alto, bajo = ("2025-01-06", 1, 1, 1, "Vino Alto", 5200.0), ("2025-01-06", 1, 1, 2, "Vino Bajo", 3100.0)
    other = [(*row[:1], 2, *row[2:]) for row in (alto, bajo)]
    assert update("a", FIRST) == [alto, bajo, *other]
    assert update("a", FIRST) == [alto, bajo, *other]
    both = update("a", FIRST, SECOND, LATE, FIRST)
    assert ("2025-01-06", 1, 3, 2, "Vino Nuevo", 9000.0) in both
    assert ("2025-01-06", 1, 3, 1, "Vino Alto", 5200.0) not in both, "the first page has it already"
    assert ("2025-01-13", 1, 2, 1, "Vino Alto", 5500.0) in both
    assert update("a", FIRST, SECOND, LATE, FIRST, EMPTY) == both
    assert redone == [["2025-01-06"], ["2025-01-06", "2025-01-13"], ["2025-01-20"]]
    assert update("b", EMPTY, LATE, SECOND, FIRST) == both, "one large delivery gives the same history"


def test_late_pages_are_set_aside_once(spark, catalog, tmp_path):
    on_time = page(5, "06T23:59", "07T23:59", "")
    late = page(6, "06T00:00", "08T00:00", "<p>late</p>")
    failed = page(7, "06T12:00", "09T00:00", None, status=503)
    orphan = page(8, "06T12:00", "09T00:00", "", url="https://nadie.example/")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "late")
    for batch in ([on_time, late], [late, failed], [failed, orphan, late]):
        spark.createDataFrame(batch, PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_late_page_stream(spark, landing, catalog, out, str(tmp_path / "progress"), state_partitions=2).awaitTermination()
    aside = spark.read.schema(PAGES_SCHEMA).parquet(out)
    assert sorted((r["page_id"], r["html"]) for r in aside.collect()) == [(6, "<p>late</p>"), (7, None)]
    report = sorted(tuple(r) for r in late_page_report(aside, catalog).collect())
    assert report == [(1, dt.date(2025, 1, 6), 2), (2, dt.date(2025, 1, 6), 2)]


def history(spark, rows):
    rows = [(dt.date.fromisoformat(day), *row) for day, *row in rows]
    return spark.createDataFrame(
        rows,
        "fecha_extraccion date, retailer_normalizado string, producto_normalizado string, categoria string, "
        "precio_equivalente_750ml_crc double",
    )


def test_category_median_and_its_weekly_change(spark):
    rows = [("2025-01-06", "a", "x", "Tinto", price) for price in (100.0, 100.0, 300.0, 400.01)]
    rows += [("2025-01-13", "a", "x", "Tinto", 250.0), ("2025-01-27", "a", "x", "Tinto", 50.0)]
    rows += [("2025-01-13", "a", "x", "tinto", 7.0), ("2025-01-13", "a", "x", None, 7.0), ("2025-01-13", "a", "x", "Tinto", None)]
    got = sorted(tuple(r) for r in H.category_price_trend(history(spark, rows)).collect())
    day = lambda d: dt.date(2025, 1, d)
    assert got == [
        (day(6), "Tinto", 200.0, None, None),
        (day(13), "Tinto", 250.0, 200.0, 25.0),
        (day(13), "tinto", 7.0, None, None),
        (day(27), "Tinto", 50.0, None, None),
    ]


def test_price_index_is_chained_over_matched_items(spark):
    rows = [("2025-01-06", "a", "x", "T", 90.0), ("2025-01-13", "a", "x", "T", 110.0), ("2025-01-06", "b", "x", "T", 50.0)]
    rows += [("2025-03-03", "a", "x", "T", 200.0), ("2025-03-03", "b", "x", "T", 100.0), ("2025-03-03", "c", "x", "T", 1.0)]
    rows += [("2025-04-07", "c", "x", "T", 4.0), ("2025-04-07", None, "x", "T", 9.0), ("2025-04-07", "a", "y", "T", 0.0)]
    rows += [("2025-05-05", "a", "x", "T", 9.0), ("2025-06-02", "a", "x", "T", 9.0)]
    cpi = spark.createDataFrame([(dt.date(2025, 3, 1), 50.0), (dt.date(2025, 4, 1), 100.0)], "mes date, cpi double")
    got = sorted(tuple(r) for r in H.real_price_index(history(spark, rows), cpi).collect())
    assert [r[:2] for r in got] == [(dt.date(2025, m, 1), n) for m, n in ((1, 0), (3, 2), (4, 1), (5, 0), (6, 1))]
    want = [(100.0, None, None), (200.0, 50.0, 200.0), (800.0, 100.0, 400.0), (None, None, None), (None, None, None)]
    for row, expected in zip(got, want):
        assert all(a is b is None or math.isclose(a, b) for a, b in zip(row[2:], expected)), row


def test_names_that_share_most_words(spark):
    names = ["vino tinto alto 750ml", "vino tinto alto 750 ml", "tinto vino alto 750 ml roble", "vino", "--", "-- -", "vino blanco"]
    rows = [(750.0, name) for name in names * 2] + [(375.0, "vino tinto alto 750 ml")]
    clean = spark.createDataFrame(rows, "presentacion_ml double, producto_normalizado string")
    got = sorted(tuple(r)[1:] for r in same_product_candidates(clean).collect())
    assert got == [
        ("tinto vino alto 750 ml roble", "vino tinto alto 750 ml", 5 / 6),
        ("tinto vino alto 750 ml roble", "vino tinto alto 750ml", 5 / 6),
        ("vino tinto alto 750 ml", "vino tinto alto 750ml", 1.0),
    ]


def test_conflicting_prices_of_a_page(spark, catalog):
    block = '<script type="application/ld+json">[{}]</script>'
    item = '{{"@type":"Product","name":"{}","offers":{{"price":"{}"}}}}'
    items = ",".join(item.format(*p) for p in (("VINO ALTO", "5.200"), ("Vino Bajo", "3.100"), ("Vino Oculto", "1.000")))
    body = block.replace("{}", items) + "<p>Vino Alto ₡ 5.300</p><p>Vino Alto ₡ 5.200</p><p>Vino Bajo ₡ 3.100</p>"
    pages = spark.createDataFrame([page(9, "06T12:00", "06T13:00", body)], PAGES_SCHEMA)
    got = X.price_source_conflicts(X.scanned_sources(catalog, X.page_candidates(pages))).collect()
    assert sorted(tuple(r) for r in got) == [
        (retailer, pos, 9, "vino alto", 5200.0, 5300.0) for retailer, pos in ((1, 1), (1, 2), (2, 1))
    ]


def test_long_names_of_few_words_are_hardly_compared(spark):
    # Made-up names: most are drawn at random from 90 words, every fifth is a close variant of the one before.
    draw = random.Random(5)
    sets = []
    for k in range(500):
        words = set(sets[-1]) if k % 5 == 4 else set(draw.sample(range(90), draw.randint(3, 40)))
        if k % 5 == 4:
            words ^= set(draw.sample(range(90), draw.randint(1, 5)))
        sets.append(sorted(words))
    rows = [(750.0, k, words) for k, words in enumerate(sets)]
    found = maybe_similar(spark.createDataFrame(rows, "presentacion_ml double, id long, words array<long>"), 80)
    pairs = {(r.a, r.b) for r in found.collect()}
    alike = {
        (a, b)
        for a in range(500)
        for b in range(a, 500)
        if len({*sets[a]} & {*sets[b]}) * 5 >= len({*sets[a]} | {*sets[b]}) * 4
    }
    assert len(alike) > 520 and alike <= pairs
    assert len(pairs) < 1500
