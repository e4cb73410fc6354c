"""Page text without an HTML parser: regular expressions and array functions.

A page is tokenised with Java regular expressions inside Spark, and runs in parallel
over pages; only its short text nodes go through a decoder in Arrow batches:

* comments and ``script``/``style`` elements are cut out, whichever starts first,
  the way an HTML tokenizer meets them, then ``template`` elements;
* the rest is split on tags (a ``>`` inside a quoted attribute does not end
  a tag);
* every text node is entity-decoded, trimmed of Unicode white space, and the
  non-empty ones are joined with one space.
"""

from __future__ import annotations

from collections.abc import Callable
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.batches import convert_rows
from pricelens.functions.text import trim_ws

# The rest of a tag up to its '>'.  A quote opens a value only after '=', so an
# apostrophe inside an unquoted value or a stray one hides nothing.
_ATTRS = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""


# A comment, or a raw-text element with its content; an unclosed one runs to the end
# of the page.
_HIDDEN = rf"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]){_ATTRS}>.*?(?:</\1\s*>|\z)"

# The start or end of a template element.
_TEMPLATE = rf"(?i)</?template(?=[\s/>]){_ATTRS}>"

# A tag: '<' then a letter, '/', '!' or '?', up to the first '>' outside quotes.
_TAG = rf"<[A-Za-z/!?]{_ATTRS}>"

# Elements whose text is shown struck out.
_STRUCK = "s|del|strike"

# A script element: its attributes (quote-aware) and its raw content.
_SCRIPT = rf"(?is)<script(?=[\s/>])({_ATTRS})>(.*?)(?:</script\s*>|\z)"

# A whole script or style element, or a comment; whichever starts first wins.
_RAW_OR_COMMENT = (
    rf"(?is)(<(script|style)(?=[\s/>]){_ATTRS}>.*?(?:</\2\s*>|\z))|<!--.*?(?:-->|\z)"
)

# The attribute marking a structured-data script block: the name in any
# case, the value exactly.
_JSONLD_TYPE = r"""(?:^|\s)(?i:type)\s*=\s*(?:"application/ld\+json"|'application/ld\+json'|application/ld\+json(?=[\s/]|$))"""


@F.arrow_udf(T.ArrayType(T.StringType()))
def _decoded(pages: pa.Array) -> pa.Array:
    """Text nodes with their character references replaced, by the rules of HTML5.

    These cover over two thousand names, some without a closing semicolon, and
    numbers that stand for other characters than their own.
    """

    def decode(nodes: list[str] | None) -> list[str] | None:
        return nodes and [unescape(n) if "&" in n else n for n in nodes]

    return convert_rows(pages, decode, pa.list_(pa.string()))


def _without_templates(page: Column) -> Column:
    """The page without its template elements, however deeply they are nested.

    The text between template tags is kept where no template is open; one that is
    never closed hides the rest of the page.
    """
    parts = F.split(page, _TEMPLATE, -1).alias("part")
    tags = F.regexp_extract_all(page, F.lit(_TEMPLATE), F.lit(0)).alias("tag")

    def step(seen: Column, s: Column) -> Column:
        change = F.when(s["tag"].isNull(), 0).when(s["tag"].startswith("</"), -1).otherwise(1)
        return F.struct(
            F.greatest(seen["depth"] + change, F.lit(0)).alias("depth"),
            F.when(seen["depth"] == 0, F.concat(seen["text"], s["part"], F.lit("<x>"))).otherwise(seen["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    shown = F.aggregate(F.arrays_zip(parts, tags), start, step, lambda seen: seen["text"])
    return F.when(page.rlike("(?i)<template"), shown).otherwise(page)


def shown_markup(html: Column) -> Column:
    """A page without its comments, scripts, styles and templates."""
    # The array binds the stripped page to a name, so that it is computed once.
    stripped = F.array(F.regexp_replace(html, _HIDDEN, "<x>"))
    return F.get(F.transform(stripped, _without_templates), F.lit(0))


def text_nodes(html: Column) -> Column:
    """The pieces of a page between its tags, as written."""
    return F.split(shown_markup(html), _TAG, -1)


def joined_text(nodes: Column) -> Column:
    """Text nodes decoded, trimmed and, where not empty, joined by single spaces."""
    cleaned = F.transform(_decoded(nodes), trim_ws)
    return F.array_join(F.filter(cleaned, lambda n: n != ""), " ")


@F.pandas_udf(T.ArrayType(T.BooleanType()))
def _inside(pages: pd.Series) -> pd.Series:
    """Whether an element is open after each tag, given as ``s``, ``/s`` or, if of no interest, an empty text."""

    def flags(tags) -> list[bool]:
        opened, found = [], [False]
        for tag in tags:
            if not tag.startswith("/"):
                opened += [tag] if tag else []
            elif tag[1:] in opened:
                opened.remove(tag[1:])
            found.append(bool(opened))
        return found

    return pages.map(lambda tags: tags if tags is None else flags(tags))


def has_struck_text(html: Column) -> Column:
    """Whether a page may hold struck-out text at all."""
    return html.rlike(rf"(?i)<(?:{_STRUCK})[\s/>]")


def text_marking_struck(markup: Column, mark: Callable[[Column], Column]) -> Column:
    """Visible text as ``visible_text`` gives it, with ``mark`` applied to each struck-out text node.

    ``markup`` is a column that holds the page's ``shown_markup``; it is scanned twice.
    """
    tags = F.regexp_extract_all(markup, F.lit(_TAG), F.lit(0))
    names = F.transform(tags, lambda tag: F.lower(F.regexp_extract(tag, rf"(?i)^<(/?(?:{_STRUCK}))(?=[\s/>])", 1)))
    nodes = F.arrays_zip(_decoded(F.split(markup, _TAG, -1)).alias("text"), _inside(names).alias("struck"))
    cleaned = F.transform(
        nodes, lambda n: F.when(n["struck"], mark(trim_ws(n["text"]))).otherwise(trim_ws(n["text"]))
    )
    return F.array_join(F.filter(cleaned, lambda n: n != ""), " ")


def visible_text(html: Column) -> Column:
    """Trimmed text nodes of a page joined by single spaces; NULL for NULL html."""
    return joined_text(text_nodes(html))


def without_comments(html: Column) -> Column:
    """The page without its comments, so that commented-out scripts are no elements.

    What looks like a comment inside a script is part of the script and stays.
    """
    return F.regexp_replace(html, _RAW_OR_COMMENT, "$1")


def jsonld_bodies(body: Column) -> Column:
    """Raw bodies of the ``application/ld+json`` script elements, in page order.

    ``body`` is a column holding the page without comments (``without_comments``);
    it is scanned twice.
    """
    attrs = F.regexp_extract_all(body, F.lit(_SCRIPT), 1)
    contents = F.regexp_extract_all(body, F.lit(_SCRIPT), 2)
    scripts = F.arrays_zip(attrs.alias("attrs"), contents.alias("body"))
    return F.transform(
        F.filter(scripts, lambda s: s["attrs"].rlike(_JSONLD_TYPE)), lambda s: s["body"]
    )
