"""Text cleaning as regular expressions evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C to U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
# Finds all texts that cleaning may change and few others: a line break, or two characters that are neither ASCII signs nor Cyrillic.
_MAY_NEED_CLEANING = r"[\r\n]|[^!-~\x{400}-\x{4ff}]{2}"


def once(value: Column, convert) -> Column:
    """``convert(value)`` with the value worked out once, however often the conversion uses it.

    This also keeps the conversions of many columns out of one generated method: the JVM doesn't compile very long ones.
    """
    return F.get(F.transform(F.array(value), convert), F.lit(0))


def clean_text(value: Column) -> Column:
    """Line breaks (CRLF, LF, CR) become one space, then runs of 2+ white-space characters one space.

    Nothing is trimmed and a lone tab survives.  Null stays null.  Idempotent.
    """
    no_breaks = F.regexp_replace(value, r"\r\n|\n|\r", " ")
    cleaned = F.regexp_replace(no_breaks, r"(?U)" + _WS + "{2,}", " ")
    return F.when(value.rlike(_MAY_NEED_CLEANING), cleaned).otherwise(value)


def strip_unicode(value: Column) -> Column:
    """Remove Unicode white space (and U+001C-U+001F) at both ends."""
    return F.regexp_replace(value, r"(?U)^" + _WS + r"+|" + _WS + r"+\z", "")


def csv_quote_all(value: Column) -> Column:
    """A field quoted with '"', inner quotes doubled; null is written as ""."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(value, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def csv_quote_minimal(value: Column) -> Column:
    """A field quoted only when it holds a comma, a quote or a line break; null is empty."""
    v = F.coalesce(value, F.lit(""))
    return F.when(v.rlike(r'[",\r\n]'), csv_quote_all(v)).otherwise(v)
