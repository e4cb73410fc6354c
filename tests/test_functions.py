"""Column functions on small hand-built inputs, including odd rows."""

import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.functions.batches import convert_rows
from pricelens.functions.numbers import coerce_number, parse_price, round_cents
from pricelens.functions.text import normalize_key, tidy_product_name


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    out = df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in out]


PRICE_CASES = [
    # Thousands separators and decimal cents.
    ("2.330", 2330.0),
    ("2,330", 2330.0),
    ("12.280", 12280.0),
    ("₡ 2.330", 2330.0),
    ("₡ 12.280", 12280.0),
    ("2330.50", 2330.5),
    ("2.330,50", 2330.5),
    ("2,330.50", 2330.5),
    # Derived from the separator rules.
    ("1.234.567", 1234567.0),
    ("1,234,567", 1234567.0),
    ("12,5", 12.5),
    ("1.234,567", 1234.567),
    ("0.750", 750.0),
    ("1.2.3", 123.0),
    ("-500", 500.0),
    ("2 330", 2330.0),
    ("2.330,", 2330.0),
    ("2330,50.", 233050.0),
    ("₡5.795 x 2", 5.7952),
    ("1,23,45", None),
    ("2,330,", None),
    ("agotado", None),
    (".", None),
    ("", None),
    (None, None),
    ("CRC 3,880.00", 3880.0),
    ("₡ 5.200,00", 5200.0),
]


def test_parse_price(spark):
    got = _apply(spark, parse_price, [c for c, _ in PRICE_CASES])
    for (text, want), value in zip(PRICE_CASES, got):
        assert value == want, text


VOLUME_CASES = [
    ("Vino Ejemplo 6 Unidades / 750 mL", 4500.0),
    ("Vino 2 unidades/1,5 L", 3000.0),
    ("Vino 6 Unidades / 1 litro", 1000.0),
    ("Vino 6 x 187 ml", 187.0),
    ("Vino 375ml", 375.0),
    ("Vino 1,5 L", 1500.0),
    ("Vino 3 litros", 3000.0),
    ("Vino 3 Litros", 750.0),
    ("Vino 375 Ml", 750.0),
    ("Vino 37,5 cl", 750.0),
    ("Vino Tinto", 750.0),
    ("Vino 1.500 ml", 1.5),
    ("Vino 0 ml", 0.0),
    ("Vino 5 L bag in box", 5000.0),
    ("Vino 750 mlx", 750.0),
    (None, None),
]


NUMBER_CASES = [
    ("2.330", 2.33),
    ("1,000", None),
    ("5.200e+03", 5200.0),
    (" 5200.0 ", 5200.0),
    ("5200", 5200.0),
    ("-3.5", -3.5),
    (".5", 0.5),
    ("5.", 5.0),
    ("n/d", None),
    ("NaN", None),
    ("inf", None),
    ("1d", None),
    ("0x1p3", None),
    ("", None),
    (None, None),
]


def test_coerce_number_text(spark):
    got = _apply(spark, coerce_number, [c for c, _ in NUMBER_CASES])
    for (text, want), value in zip(NUMBER_CASES, got):
        assert value == want, text


def test_coerce_number_numeric_nan_is_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(coerce_number(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [1.0, None, None]


@pytest.mark.parametrize(
    "value, want", [(1.015, 1.01), (1024.215, 1024.21), (0.125, 0.12), (2.675, 2.68)]
)
def test_round_cents_binary_ties_to_even(spark, value, want):
    assert _apply(spark, round_cents, [value], "double") == [want]


def test_tidy_product_name(spark):
    values = [
        "  Vino  Tinto  Uno -|",
        "... Vino, Blanco;:",
        "Vino -- Dos (Reserva).",
        "-|,.;:",
        None,
        "VINO Ñandú",
    ]
    assert _apply(spark, tidy_product_name, values) == [
        "Vino Tinto Uno",
        "Vino, Blanco",
        "Vino -- Dos (Reserva)",
        "",
        None,
        "VINO Ñandú",
    ]


def test_tidy_twice_equals_once(spark):
    values = ["  a  b .", "x y", "- Vino -"]
    once = _apply(spark, tidy_product_name, values)
    assert _apply(spark, tidy_product_name, once) == once


def test_normalize_key(spark):
    values = ["  Vino  TINTO  Uno ", "Maxi - Nuevo", "", None, "\tÁmbar\n"]
    assert _apply(spark, normalize_key, values) == [
        "vino tinto uno",
        "maxi - nuevo",
        "",
        None,
        "ámbar",
    ]


def test_rows_are_converted_a_few_at_a_time():
    alive, most = weakref.WeakSet(), 0

    class Text(str):
        pass

    def convert(words):
        nonlocal most
        if words is None:
            return None
        out = [Text(w.upper()) for w in words]
        alive.update(out)
        most = max(most, len(alive))
        return out

    rows = [None if k % 7 == 0 else ["a", str(k)] for k in range(1000)]
    kind = pa.list_(pa.string())
    got = convert_rows(pa.array(rows, kind), convert, kind).to_pylist()
    assert got == [None if r is None else [w.upper() for w in r] for r in rows]
    assert most <= 2 * 64
    assert convert_rows(pa.array([], kind), convert, kind).to_pylist() == []
