"""Text rules shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, as Python's str.strip sees it for ASCII.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too).

    Spark's ``trim`` removes only blanks; form fields need the full strip.
    """
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """NULL when the text is NULL, empty or only white space; else unchanged."""
    return F.when(~col.rlike(r"^\s*$"), col)


def stripped_or_null(col: Column) -> Column:
    """White space stripped from both ends; NULL when nothing is left."""
    s = strip_ws(col)
    return F.when(s != "", s)


def category_key(category: Column) -> Column:
    """Reporting category: right-trimmed, with NULL, empty and blank folded into NULL."""
    return blank_to_null(F.rtrim(category))


def digits_only(col: Column) -> Column:
    """Keep ASCII 0-9 only; NULL input gives the empty string."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), r"[^0-9]", "")


def ean13_ok(code: Column) -> Column:
    """EAN-13 check digit test on a 13-digit string.

    The first twelve digits are weighted 1, 3, 1, 3, ... from the left; the
    check digit is (10 - weighted sum mod 10) mod 10 and must equal the last.
    """
    weighted = sum(
        F.substring(code, i, 1).cast("int") * F.lit(1 if i % 2 == 1 else 3) for i in range(1, 13)
    )
    check = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    return check == F.substring(code, 13, 1).cast("int")


def literal_contains(haystack: Column, needle: str) -> Column:
    """Case-insensitive literal substring test; NULL text never matches."""
    return F.coalesce(F.instr(F.lower(haystack), needle.lower()) > 0, F.lit(False))
