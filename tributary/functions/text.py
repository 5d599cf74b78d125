"""Text helpers: case, flags, contact fields and character sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_case(c: Column | str) -> Column:
    """Upper case by full Unicode rules (ß becomes SS), independent of locale; null stays null."""
    return F.upper(_col(c))


def parse_bool(c: Column | str) -> Column:
    """True exactly when the text, lower-cased but not trimmed, is 'true'; anything else is false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def email_local_part(c: Column | str) -> Column:
    """The text before the first '@', or the whole text when it has none."""
    return F.substring_index(_col(c), "@", 1)


def joined_address(*parts: Column | str, sep: str = ", ") -> Column:
    """An address joined from its parts, skipping null parts."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def decode_text(value: Column | str, charset: str = "UTF-8") -> Column:
    """Bytes to text. UTF-8 input with invalid sequences gets U+FFFD in their place."""
    value = _col(value)
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return F.make_valid_utf8(value.cast("string"))
    return F.decode(value, charset)


def encode_text(text: Column | str, charset: str = "UTF-8") -> Column:
    """Text to bytes in the given character set."""
    return F.encode(_col(text), charset)


def regex_find(c: Column | str, pattern: str) -> Column:
    """True when the pattern occurs somewhere in the text."""
    return F.length(F.regexp_extract(_col(c), pattern, 0)) > 0


def strip_space(c: Column | str) -> Column:
    """The text without surrounding white space (tabs and line breaks included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
