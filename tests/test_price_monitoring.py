"""Promotions, source gaps, implausible prices, price alerts and exchange-rate effects, with the rows each must give.

All shops, pages, products, prices and rates here are made up for the test.
"""

import datetime as dt
import math

import pytest

from pricelens.operators import exchange, monitoring
from pricelens.operators import extract as X
from pricelens.operators.promotions import page_promotions
from pricelens.streaming.alerts import page_prices, start_price_drop_stream
from pricelens.streaming.pages import PAGES_SCHEMA

SHOP, OTHER = "https://tienda.example/tintos", "https://tienda.example/blancos"


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(1, "Tienda", True, [("Tinto", SHOP), ("Blanco", OTHER)]), (2, "Cerrada", False, [("Tinto", SHOP)])]
    return spark.createDataFrame(
        rows, "retailer_id long, retailer string, enabled boolean, categories array<struct<name:string,url:string>>"
    )


def day(text):
    return dt.datetime.fromisoformat(f"2025-{text}")


def page(page_id, fetched, body, url=SHOP, status=200, ingested=None):
    return page_id, url, day(fetched), status, body, None, day(ingested or fetched)


def promotions(spark, catalog, *bodies):
    pages = [page(k + 1, "01-06T12:00", body) for k, body in enumerate(bodies)]
    found = page_promotions(catalog, spark.createDataFrame(pages + pages[:1], PAGES_SCHEMA))
    return sorted(tuple(r)[2:] for r in found.drop("fecha_extraccion").collect())


def test_promotions_are_read_from_struck_prices(spark, catalog):
    got = promotions(
        spark,
        catalog,
        "<p>Vino Alto 750 ml <s>₡ 5.000</s> ₡ 4.000</p><p>VINO Bajo <del><b>CRC 1.000</b></del><b>CRC 900</b></p>",
        # No promotion: not struck, struck twice, dearer, another product or amount in between, no new price.
        "<p>Vino Alto ₡ 5.000 ₡ 4.000</p><p>Vino Alto <s>₡ 5.000 ₡ 4.000</s></p><p>Vino Alto <s>₡ 5.000</s> ₡ 6.000</p>"
        "<p>Vino Alto <s>₡ 5.000</s></p><p>Vino Bajo ₡ 4.000</p><p>Vino Alto <s>₡ 5.000</s></p>",
        # A sign alone may be struck, names start at the last keyword, and vinos are no keyword.
        "<p>Vino y más vino tinto Raro de vinos <strike>₡</strike> 2.000 </p><i>₡ 1.500</i>",
        "<!-- <s> --><p>Vino Alto ₡ 5.000 </p></s><svg/>₡ 4.000<s></s>",
        "<p>Vino 12<s>₡ 5.000</s> ₡ 4.000</p><p>Vino" + " a" * 71 + "<s>₡ 5.000</s> ₡ 4.000</p>",
    )
    assert got == [
        (1, 1, "Vino Alto 750 ml", 5000.0, 4000.0, 20.0),
        (1, 2, "VINO Bajo", 1000.0, 900.0, 10.0),
        (3, 1, "vino tinto Raro de vinos", 2000.0, 1500.0, 25.0),
        (5, 1, "Vino 12", 5000.0, 4000.0, 20.0),
    ]


def test_source_gaps_and_their_causes(spark, catalog):
    def listing(n):
        return "".join(f"<p>Vino Número {k} ₡ {k + 1}.000</p>" for k in range(n))

    given = [8, 2, None, 9, 0, 9, 9, 4, 5]
    dates = [f"01-{k + 1:02}T12:00" for k in range(len(given))]
    pages = [page(k, date, listing(n)) for k, (date, n) in enumerate(zip(dates, given)) if n is not None]
    pages += [page(20, dates[2], None, status=503), page(21, dates[0], listing(1)), page(22, dates[0], listing(1), url=OTHER)]
    pages = spark.createDataFrame(pages, PAGES_SCHEMA)
    days = spark.createDataFrame([(day(date).date(),) for date in dates], "fecha date")
    got = sorted(tuple(r) for r in monitoring.source_gap_report(catalog, days, X.page_candidates(pages)).collect())
    on = lambda k: dt.date(2025, 1, k)
    assert [r[1:] for r in got if r[1] == 1] == [
        (1, on(2), "few_listings", 2, 8.0),
        (1, on(3), "unreadable", 0, 5.0),
        (1, on(5), "no_listings", 0, 8.0),
        (1, on(8), "few_listings", 4, 9.0),
    ]
    assert [r[2:] for r in got if r[1] == 2] == [(on(k), "not_fetched", 0, 1.0) for k in range(2, 10)]


def test_prices_far_from_their_category(spark):
    prices = [100.0, 100.1, 100.3, 501.0, 501.01, 20.04, 20.03, None]
    rows = [(1, 1, 1, k, " Tinto " if k % 2 else "TINTO", "x", 750.0, p, p) for k, p in enumerate(prices)]
    rows += [(1, 1, 2, 1, "Blanco", "x", 750.0, 9000.0, 9000.0), (1, 1, 2, 2, None, "x", 750.0, 1.0, 1.0)]
    rows += [(1, 1, 3, 1, "tinto", "x", 750.0, 100.2, 100.2), (1, 1, 3, 2, "tinto", "x", 750.0, 100.2, 100.2)]
    clean = spark.createDataFrame(
        rows,
        "retailer_id long, cat_pos int, page_id long, pos int, categoria string, producto string, presentacion_ml double,"
        " precio_final_crc double, precio_equivalente_750ml_crc double",
    )
    got = sorted((r.page_id, r.pos, r.categoria_normalizada, r.median_price) for r in monitoring.implausible_prices(clean).collect())
    assert got == [(1, 4, "tinto", 100.2), (1, 6, "tinto", 100.2)]


def test_alerts_follow_arrival_and_survive_restarts(spark, catalog, tmp_path):
    price = lambda *prices: "".join(f"<p>Vino Alto ₡ {p}</p>" for p in prices)
    pages = [
        page(1, "01-06T12:00", price("5.000", "6.000")),
        page(2, "01-07T12:00", price("4.500")),
        page(3, "01-08T12:00", price("4.051")),
        page(4, "01-05T12:00", price("1.000"), ingested="01-09T12:00"),
        page(2, "01-07T12:00", price("4.500"), ingested="01-09T13:00"),
        page(5, "01-10T12:00", "<p>Sin productos</p>"),
        page(6, "01-11T12:00", price("3.000"), url=OTHER),
        page(7, "01-12T12:00", price("3.000"), url="https://nadie.example/"),
    ]

    def alerts(name, *batches):
        for batch in batches:
            spark.createDataFrame(batch, PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            paths = str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-progress")
            start_price_drop_stream(spark, str(tmp_path / name), catalog, *paths, state_partitions=2).awaitTermination()
        found = spark.read.parquet(paths[0])
        return sorted((r.page_id, r.producto_normalizado, r.fetched_at, r.prev_price, r.price) for r in found.collect())

    want = [(2, "vino alto", day("01-07T12:00"), 5000.0, 4500.0), (6, "vino alto", day("01-11T12:00"), 4051.0, 3000.0)]
    assert alerts("once", pages[::-1]) == want
    assert alerts("steps", pages[:2], pages[2:5], pages[5:]) == want


def test_alert_prices_do_not_build_candidates_twice(spark, catalog):
    prices = page_prices(spark.createDataFrame([page(1, "01-06T12:00", "<p>Vino Alto ₡ 5.000</p>")], PAGES_SCHEMA), catalog)
    plan = prices._jdf.queryExecution().optimizedPlan().toString()
    assert "size(transform(" not in plan and "size(CASE" not in plan
    assert [(r.producto_normalizado, r.price) for r in prices.collect()] == [("vino alto", 5000.0)]


def test_price_changes_follow_the_rate_weeks_later(spark):
    rates = {dt.date(2025, 1, 1): 500.0, dt.date(2025, 1, 13): 510.0, dt.date(2025, 1, 20): 530.0, dt.date(2025, 1, 27): 520.0}
    # Prices move by half of what the rate did a week before.
    paid = {"2025-01-13": 500.0, "2025-01-20": 510.0, "2025-01-27": 530.0, "2025-02-03": 520.0}
    rows = [(dt.date.fromisoformat(d), "a", name, scale * math.sqrt(rate)) for d, rate in paid.items() for name, scale in (("x", 9.0), ("y", 40.0))]
    rows += [(dt.date(2025, 2, 3), None, "x", 1.0), (dt.date(2025, 2, 3), "b", "x", 7.0), (dt.date(2025, 2, 3), "a", "z", 0.0)]
    history = spark.createDataFrame(
        rows, "fecha_extraccion date, retailer_normalizado string, producto_normalizado string, precio_equivalente_750ml_crc double"
    )
    series = spark.createDataFrame(list(rates.items()), "fecha date, valor double")
    got = {r.lag_weeks: r for r in exchange.exchange_rate_pass_through(exchange.price_steps(history), series).collect()}
    assert sorted(got) == list(range(9))
    assert [got[k].n for k in range(9)] == [6, 6, 4, 2, 0, 0, 0, 0, 0]
    assert math.isclose(got[1].pass_through, 0.5) and math.isclose(got[1].correlation, 1.0)
    assert got[3].pass_through is None and got[8].correlation is None
    x = [math.log(510 / 510 * 530 / 510), math.log(520 / 530), 0.0]
    y = [math.log(510 / 500) / 2, math.log(530 / 510) / 2, math.log(520 / 530) / 2]
    mx, my = sum(x) / 3, sum(y) / 3
    slope = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
    assert math.isclose(got[0].pass_through, slope)
