"""Product objects inside structured-data (JSON-LD) script blocks.

JSON-LD is a schema-less tree of any depth, and both the walk order and the
truthiness rules follow document order, which Spark's JSON and VARIANT types
do not keep.  This is the one step that runs in Python: an Arrow
UDF over the array of block bodies of each page, using only the
standard ``json`` module.  Everything around it stays in the JVM.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.batches import convert_rows

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT_TYPE = T.StructType(
    [
        T.StructField("block_pos", T.IntegerType()),
        T.StructField("prod_pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("offers", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("usable", T.BooleanType()),
    ]
)

_PRODUCTS = pa.list_(
    pa.struct(
        {
            "block_pos": pa.int32(),
            "prod_pos": pa.int32(),
            "name": pa.string(),
            "offers": pa.string(),
            "price_text": pa.string(),
            "usable": pa.bool_(),
        }
    )
)

_HALF_PAIR = re.compile("[\ud800-\udfff]")

# Keys of an offer object holding a price, in order of preference.
PRICE_KEYS = ("price", "lowPrice", "highPrice")


def _qualifies(node: dict) -> bool:
    """A product object: typed Product (alone or in a type list), or carrying a name and offers."""
    kind = node.get("@type")
    typed = kind == "Product" or (isinstance(kind, list) and "Product" in kind)
    return typed or {"name", "offers"} <= node.keys()


def walk_products(payload: object) -> list[dict]:
    """Product objects of a parsed block, depth first.

    At an object: its ``@graph`` value first (when truthy), then the object
    itself if it qualifies, then every value in document order.  At a list:
    each element.  Products under ``@graph`` are therefore found twice.
    """
    found: list[dict] = []
    stack: list[tuple[bool, object]] = [(False, payload)]
    while stack:
        emit, node = stack.pop()
        if emit:
            found.append(node)
            continue
        if isinstance(node, dict):
            todo: list[tuple[bool, object]] = []
            graph = node.get("@graph")
            if graph:
                todo.append((False, graph))
            if _qualifies(node):
                todo.append((True, node))
            todo.extend((False, v) for v in node.values())
            stack.extend(reversed(todo))
        elif isinstance(node, list):
            stack.extend((False, v) for v in reversed(node))
    return found


def offer_price(offers: object) -> object:
    """First truthy price of an offer object, or of the first offer in a list that has one.

    Lists are searched element by element (nested lists too); anything else,
    and offers nested under other keys, give None.
    """
    waiting = [offers]
    while waiting:
        offer = waiting.pop()
        if isinstance(offer, list):
            waiting.extend(reversed(offer))
        elif isinstance(offer, dict):
            price = next((offer[k] for k in PRICE_KEYS if offer.get(k)), None)
            if price:
                return price
    return None


def _as_text(value: object) -> str | None:
    """Text of a JSON value; half of a surrogate pair, which no text column can hold, is replaced."""
    if value is None:
        return None
    return _HALF_PAIR.sub("\ufffd", value if isinstance(value, str) else str(value))


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def block_products(body: str | None) -> list[dict]:
    """Products of one block body; empty or malformed JSON, or nesting too deep to read, gives none."""
    if not body:
        return []
    try:
        return [_product_row(product) for product in walk_products(json.loads(body, parse_constant=_no_json))]
    except (ValueError, RecursionError):
        return []


def _product_row(product: dict) -> dict:
    name = product.get("name")
    price = offer_price(product.get("offers"))
    return {
        "name": _as_text(name),
        "offers": json.dumps(product["offers"]) if "offers" in product else None,
        "price_text": _as_text(price) if price else None,
        "usable": bool(name) and bool(price),
    }


def page_products(bodies: list[str] | None) -> list[dict] | None:
    """Products of every block of a page, numbered by block and by position in the block."""
    if bodies is None:
        return None
    out = []
    for b, body in enumerate(bodies, start=1):
        for p, row in enumerate(block_products(body), start=1):
            out.append({"block_pos": b, "prod_pos": p, **row})
    return out


@F.arrow_udf(T.ArrayType(PRODUCT_TYPE))
def _products_udf(bodies: pa.Array) -> pa.Array:
    return convert_rows(bodies, page_products, _PRODUCTS)


def jsonld_products(bodies: Column) -> Column:
    """``array<struct<block_pos, prod_pos, name, offers, price_text, usable>>`` of a page.

    ``bodies`` is the page's array of block bodies; ``usable`` tells whether
    the product has a truthy name and price.
    """
    return _products_udf(bodies)
