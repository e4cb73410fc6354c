"""Name-and-price candidates found in page text and rendered lines.

An *amount* is a currency marker (by default ``₡``, ``CRC`` or the six characters of
the sign's escape ``\\u20a1``), optional white space, a digit, and two or more
further digits, dots, commas or white-space characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.defaults import CURRENCY_MARKERS, KEYWORD
from pricelens.functions.text import WS, trim_ws

# Unicode line breaks: CR LF, LF, CR, VT, FF, FS, GS, RS, NEL, LS, PS.
_LINE_BREAK = r"\r\n|[\n\r\x0B\x0C\x1C\x1D\x1E\x85\u2028\u2029]"

# Sentinel used to mark split points; it does not occur in page text.
_CUT = "\u0000"


def _quote(keyword: str) -> str:
    return r"\Q" + keyword + r"\E"


def _any_of(markers: Sequence[str]) -> str:
    return "(?:" + "|".join(map(_quote, markers)) + ")"


def _signs(currency: Sequence[str]) -> list[str]:
    return [marker for marker in currency if len(marker) == 1]


def marker_pattern(currency: Sequence[str] = CURRENCY_MARKERS) -> str:
    """A marker, or a sign's unprocessed JSON/Python escape."""
    return _any_of([*currency, *[f"\\u{ord(sign):04x}" for sign in _signs(currency)]])


def _amount_body(currency: Sequence[str]) -> str:
    """A marker and the digits after it."""
    return rf"{marker_pattern(currency)}{WS}*([0-9][0-9.,{WS[1:-1]}]{{2,}})"


def amount_pattern(currency: Sequence[str] = CURRENCY_MARKERS) -> str:
    """Case-insensitive amount; group 1 is the amount from its first digit on."""
    return rf"(?iU){_amount_body(currency)}"


def pair_pattern(keyword: str = KEYWORD, currency: Sequence[str] = CURRENCY_MARKERS) -> str:
    """Keyword, 3 to 140 characters other than the currency's sign, white space, then an amount."""
    signs = "".join(_signs(currency))
    other = f"[^{_quote(signs)}]" if signs else r"[\s\S]"
    return rf"(?iU)({_quote(keyword)}{other}{{3,140}}){WS}+{_amount_body(currency)}"


def text_pairs(text: Column, keyword: str = KEYWORD, currency: Sequence[str] = CURRENCY_MARKERS) -> Column:
    """Every keyword-then-amount pair, left to right without overlap.

    Returns ``array<struct<name, price_text>>``; empty when none match.
    ``text`` should be a column (not an expression), as it is scanned twice.
    """
    pat = F.lit(pair_pattern(keyword, currency))
    names = F.regexp_extract_all(text, pat, 1)
    prices = F.regexp_extract_all(text, pat, 2)
    return F.arrays_zip(names.alias("name"), prices.alias("price_text"))


def text_chunks(text: Column, keyword: str = KEYWORD, currency: Sequence[str] = CURRENCY_MARKERS) -> Column:
    """Chunk fallback: split at runs of 2+ white space and before a word-final keyword.

    Returns ``array<struct<chunk_pos, name, price_text>>`` for the chunks that
    hold the keyword as a whole word (any case) and an amount.  ``chunk_pos``
    counts every chunk, used or not, from 1.
    """
    split_at = rf"(?U){WS}{{2,}}|(?={_quote(keyword)}\b)"
    chunks = F.split(F.regexp_replace(text, split_at, _CUT), _CUT, -1)
    word = rf"(?iU)\b{_quote(keyword)}\b"
    amount = amount_pattern(currency)
    numbered = F.transform(
        chunks, lambda c, i: F.struct((i + 1).alias("chunk_pos"), c.alias("chunk"))
    )
    used = F.filter(
        numbered, lambda s: s["chunk"].rlike(word) & s["chunk"].rlike(amount)
    )
    return F.transform(
        used,
        lambda s: F.struct(
            s["chunk_pos"].alias("chunk_pos"),
            F.substring(F.regexp_replace(s["chunk"], amount, " "), 1, 140).alias("name"),
            F.regexp_extract(s["chunk"], amount, 1).alias("price_text"),
        ),
    )


# Noncharacters, which page text cannot hold: one before the marker of a struck-out
# amount, one before the keyword.
_STRUCK, _NAMED = "\ufdd0", "\ufdd1"


def mark_struck_amounts(text: Column, currency: Sequence[str] = CURRENCY_MARKERS) -> Column:
    """Struck-out text with a sign before each currency marker, for ``struck_price_pairs``."""
    return F.regexp_replace(text, f"(?iU)(?={marker_pattern(currency)})", _STRUCK)


def named_products(text: Column, keyword: str = KEYWORD) -> Column:
    """Text with a sign before each keyword that is a whole word, for ``struck_price_pairs``."""
    return F.regexp_replace(text, rf"(?iU)\b{_quote(keyword)}\b(?!{_STRUCK}\w)", f"{_NAMED}$0")


def struck_price_pairs(text: Column, keyword: str = KEYWORD, currency: Sequence[str] = CURRENCY_MARKERS) -> Column:
    """Products with a struck-out amount followed by one that is not struck out.

    The keyword, 3 to 140 characters, the old amount and the new one follow each
    other with no other keyword or amount in between.  ``text`` is a column with both
    kinds of signs.  Returns ``array<struct<name, old_text, new_text>>``.
    """
    amount = amount_pattern(currency)
    # Amounts alternate with the text before them.
    before, amounts = F.split(text, amount, -1), F.regexp_extract_all(text, F.lit(amount), 1)
    steps = F.arrays_zip(
        F.transform(before, lambda t: F.replace(F.substring_index(t, _NAMED, -1), F.lit(_STRUCK), F.lit(""))).alias("name"),
        F.transform(before, lambda t: t.contains(_NAMED)).alias("named"),
        F.transform(before, lambda t: t.endswith(_STRUCK)).alias("struck"),
        amounts.alias("amount"),
    )
    pairs = F.zip_with(steps, F.slice(steps, 2, F.size(steps)), lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    found = F.filter(
        pairs,
        lambda p: p["old"]["named"]
        & p["old"]["struck"]
        & F.length(p["old"]["name"]).between(len(keyword) + 3, len(keyword) + 140)
        & p["new"]["amount"].isNotNull()
        & ~p["new"]["struck"]
        & ~p["new"]["named"],
    )
    return F.transform(
        found,
        lambda p: F.struct(
            p["old"]["name"].alias("name"), p["old"]["amount"].alias("old_text"), p["new"]["amount"].alias("new_text")
        ),
    )


def split_lines(text: Column) -> Column:
    """Lines of a rendered text, split at every Unicode line break."""
    return F.split(text, _LINE_BREAK, -1)


def rendered_pairs(
    lines: Column, keyword: str = KEYWORD, look_ahead: int = 4, currency: Sequence[str] = CURRENCY_MARKERS
) -> Column:
    """Pair each line holding ``keyword`` with the first currency line among the next ones.

    ``lines`` is a column holding the page's lines (see ``split_lines``).  A
    currency line holds a currency marker (case-sensitive), optional white
    space and a digit.  Each line is zipped with the ``look_ahead`` lines
    after it, so the array is read a fixed number of times per page.
    Returns ``array<struct<line_no, name, price_text>>``.
    """
    price_line = rf"{_any_of(currency)}{WS}*[0-9]"
    size = F.size(lines)
    ahead = [F.slice(lines, k + 1, size).alias(f"next{k}") for k in range(1, look_ahead + 1)]
    zipped = F.arrays_zip(lines.alias("line"), *ahead)

    def first_price(s: Column) -> Column:
        options = [
            F.when(s[f"next{k}"].rlike(price_line), s[f"next{k}"]) for k in range(1, look_ahead + 1)
        ]
        return F.coalesce(*options)

    numbered = F.transform(
        zipped,
        lambda s, i: F.struct(
            (i + 1).alias("line_no"), s["line"].alias("line"), first_price(s).alias("price_line")
        ),
    )
    hits = F.filter(
        numbered, lambda s: (F.instr(s["line"], keyword) > 0) & s["price_line"].isNotNull()
    )
    return F.transform(
        hits,
        lambda s: F.struct(
            s["line_no"].alias("line_no"),
            trim_ws(s["line"]).alias("name"),
            s["price_line"].alias("price_text"),
        ),
    )
