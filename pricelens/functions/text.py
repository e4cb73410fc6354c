"""Text standardisation of product and retailer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() counts it: the Unicode White_Space
# characters plus the information separators U+001C to U+001F.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression class (explicit ranges, so no
# Unicode-class flag is needed for it).
WS = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Characters stripped from both ends of a tidied product name.
_EDGE_PUNCTUATION = r"[ \-|,.;:]"


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(c, rf"{WS}+", " ")


def trim_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends (Spark's plain trim only removes spaces)."""
    return F.btrim(c, F.lit(WS_CHARS))


def tidy_product_name(c: Column) -> Column:
    """Collapse white space, then strip spaces and ``- | , . ; :`` from both ends.

    Case, accents and inner punctuation are kept; NULL stays NULL.
    """
    return F.regexp_replace(
        collapse_ws(c), rf"^{_EDGE_PUNCTUATION}+|{_EDGE_PUNCTUATION}+$", ""
    )


def normalize_key(c: Column) -> Column:
    """Matching key: trimmed, lower-cased, single-spaced text; NULL stays NULL."""
    return collapse_ws(F.lower(trim_ws(c)))
