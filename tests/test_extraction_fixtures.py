"""Extraction on hand-built pages: text pairs, chunk fallback, rendered lines, JSON-LD, HTML text."""

import json

from pyspark.sql import functions as F

from pricelens.functions.candidates import rendered_pairs, split_lines, text_chunks, text_pairs
from pricelens.functions.html import jsonld_bodies, visible_text, without_comments
from pricelens.functions.jsonld import block_products, page_products
from pricelens.functions.numbers import parse_price
from pricelens.functions.text import tidy_product_name
from pricelens.operators import extract as X


def _pairs(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    rows = df.select(F.inline(text_pairs(F.col("t")))).select(
        tidy_product_name(F.col("name")).alias("n"), parse_price(F.col("price_text")).alias("p")
    )
    return [(r["n"], r["p"]) for r in rows.collect()]


def test_text_pairs_fixtures(spark):
    assert _pairs(
        spark, "Vino Tinto Uno 750 ml ₡ 5.200 Agregar Vino Blanco Dos 1,5 L ₡7.900 Agregar"
    ) == [("Vino Tinto Uno 750 ml", 5200.0), ("Vino Blanco Dos 1,5 L", 7900.0)]
    assert _pairs(spark, "Vino Uno CRC 5.200 Vino Dos CRC 7.900") == [
        ("Vino Uno CRC 5.200 Vino Dos", 7900.0)
    ]
    assert _pairs(spark, "Vino Uno ₡5.000 750 ml") == [("Vino Uno", 5.00075)]
    assert _pairs(spark, "Vino Uno ₡6.000 ₡4.500") == [("Vino Uno", 6000.0)]
    assert _pairs(spark, "Queso Divino Azul ₡3.100") == [("vino Azul", 3100.0)]
    assert _pairs(spark, "Vino Uno₡5.200") == []
    # The unprocessed escape of the colón sign counts as a marker, in any case.
    assert _pairs(spark, "Vino Tres \\U20A1 4.100") == [("Vino Tres", 4100.0)]


def test_chunk_fallback_when_no_pair(spark):
    df = spark.createDataFrame([("Inicio  Vino Uno₡5.200 Agregar",)], "t string")
    rows = df.select(F.inline(text_chunks(F.col("t")))).collect()
    # Splitting at the double space and again before the keyword leaves an
    # empty second chunk, as a regular-expression split does.
    assert [(r["chunk_pos"], r["price_text"]) for r in rows] == [(3, "5.200 ")]
    name = df.select(tidy_product_name(F.lit(rows[0]["name"]))).first()[0]
    assert name == "Vino Uno  Agregar".replace("  ", " ")


def test_chunk_positions_count_leading_empty_chunk(spark):
    # A page whose text starts with the keyword gives an empty first chunk.
    df = spark.createDataFrame([("Vino Uno ₡5.200Vino Dos ₡6.100",)], "t string")
    rows = df.select(F.inline(text_chunks(F.col("t")))).collect()
    assert [r["chunk_pos"] for r in rows] == [2, 3]


def test_rendered_lines_fixture(spark):
    text = "\n".join(["Vino Uno", "", "x", "₡5.795", "Vino Dos", "a", "b", "c", "d", "₡9.000"])
    df = spark.createDataFrame([(text,)], "t string").select(split_lines(F.col("t")).alias("l"))
    rows = df.select(F.inline(rendered_pairs(F.col("l")))).collect()
    assert [(r["line_no"], r["name"], r["price_text"]) for r in rows] == [(1, "Vino Uno", "₡5.795")]


def test_rendered_lines_share_price_and_breaks(spark):
    text = "Vino A\r\nVino B CRC 1,000.00\rVino C\n₡ sin precio"
    df = spark.createDataFrame([(text,)], "t string").select(split_lines(F.col("t")).alias("l"))
    rows = df.select(F.inline(rendered_pairs(F.col("l")))).collect()
    assert [(r["line_no"], r["price_text"]) for r in rows] == [(1, "CRC 1,000.00"), (2, "CRC 1,000.00")]


JSONLD_CASES = [
    ('{"@type":"Product","name":"A","offers":{"price":5200}}', [("A", "5200")]),
    ('{"@graph":[{"name":"A","offers":{"price":5200}}]}', [("A", "5200"), ("A", "5200")]),
    (
        '{"list":[{"item":{"name":"B","offers":{"lowPrice":4100,"highPrice":4900}}}]}',
        [("B", "4100")],
    ),
    ('{"name":"C","offers":[{"price":0},{"price":"6.300"}]}', [("C", "6.300")]),
    ('{"name":"D","offers":{"price":"0","lowPrice":10}}', [("D", "0")]),
    ('{"name":"E","offers":{"price":12.345}}', [("E", "12.345")]),
    ('{"name":"F","offers":{"offers":[{"price":900}]}}', []),
    ('{"@type":"Product","name":"G"}', []),
    ("{bad", []),
    ("", []),
]


def test_jsonld_walker_fixtures():
    for body, want in JSONLD_CASES:
        got = [(p["name"], p["price_text"]) for p in block_products(body) if p["usable"]]
        assert got == want, body


def test_jsonld_graph_order_and_numbering():
    body = json.dumps({"@graph": [{"name": "A", "offers": {"price": 1}}], "x": {"name": "B", "offers": [{"price": 2}]}})
    rows = page_products([body, "{}"])
    assert [(r["block_pos"], r["prod_pos"], r["name"]) for r in rows] == [
        (1, 1, "A"),
        (1, 2, "A"),
        (1, 3, "B"),
    ]
    assert rows[2]["offers"] == '[{"price": 2}]'


HTML = (
    "<!DOCTYPE html><html><head><title>Vinos &amp; m&aacute;s</title>"
    "<style>.a{content:'Vino ₡ 1.000'}</style>"
    "<script>var x = '<b>Vino ₡ 2.000</b>';</script>"
    '<script type="application/ld+json">{"name":"A","offers":{"price":"5.200"}}</script>'
    "<!-- <script type=\"application/ld+json\">{\"name\":\"Z\",\"offers\":{\"price\":1}}</script> -->"
    "</head><body><div title=\"a > b\">Vino&nbsp;Uno &#8353; 5.200</div>"
    "<p>Cena  para\tdos</p><span>Vi</span>no <template><p>oculto</p></template>"
    "<p>   </p><p>&copy; Tienda &middot; 2025</p></body></html>"
)


def test_visible_text(spark):
    df = spark.createDataFrame([(HTML,)], "h string")
    text = df.select(visible_text(F.col("h"))).first()[0]
    assert text == (
        "Vinos & más Vino\xa0Uno ₡ 5.200 Cena  para\tdos Vi no © Tienda · 2025"
    )


def test_jsonld_blocks_skip_comments_and_plain_scripts(spark):
    df = spark.createDataFrame([(HTML,)], "h string")
    bodies = (
        df.select(without_comments(F.col("h")).alias("b"))
        .select(jsonld_bodies(F.col("b")))
        .first()[0]
    )
    assert bodies == ['{"name":"A","offers":{"price":"5.200"}}']


def _pages(spark, rows):
    return spark.createDataFrame(
        rows,
        "page_id long, url string, fetched_at timestamp, status int, html string, rendered_text string",
    )


def test_page_candidates_dedup_and_order(spark):
    import datetime as dt

    when = dt.datetime(2025, 1, 6, 12, 0)
    html = (
        '<script type="application/ld+json">{"name":"Vino Alto","offers":{"price":5200}}</script>'
        "<p>Vino Alto ₡ 5.200</p><p>vino alto ₡ 5.200</p><p>Vino B ₡ agotado</p>"
    )
    pages = _pages(
        spark,
        [
            (1, "https://shop.example/vinos", when, 200, html, None),
            (1, "https://shop.example/vinos", when, 200, html, None),
            (2, "https://shop.example/rotos", when, 404, "<p>error</p>", None),
            (3, "https://www.PreciosClub.example/x", when, 500, "<html/>", "Vino R\n₡1.000"),
        ],
    )
    cands = X.page_candidates(pages).orderBy("page_id").collect()
    assert [r["page_id"] for r in cands] == [1, 2, 3]
    first = cands[0]["cands"]
    assert [(c["method"], c["producto"], c["price"], c["keep"]) for c in first] == [
        ("jsonld", "Vino Alto", 5200.0, True),
        ("text_pair", "Vino Alto", 5200.0, False),
        ("text_pair", "vino alto", 5200.0, False),
    ]
    assert cands[1]["reason"] == "status 404" and cands[1]["cands"] is None
    assert [(c["method"], c["keep"]) for c in cands[2]["cands"]] == [("rendered", True)]


def test_script_tags_with_quoted_brackets_and_case(spark):
    page = (
        '<SCRIPT TYPE="application/ld+json" data-x="a>b">{"name":"Vino A","offers":{"price":1}}</SCRIPT>'
        '<script type="Application/LD+JSON">{"name":"Vino B","offers":{"price":2}}</script>'
        "<style-x>Vino visible ₡ 1.000</style-x><p>fin</p>"
    )
    df = spark.createDataFrame([(page,)], "h string")
    bodies = (
        df.select(without_comments(F.col("h")).alias("b")).select(jsonld_bodies(F.col("b"))).first()[0]
    )
    assert bodies == ['{"name":"Vino A","offers":{"price":1}}']
    assert df.select(visible_text(F.col("h"))).first()[0] == "Vino visible ₡ 1.000 fin"
