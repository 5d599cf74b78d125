"""Money in exact decimals, and amount formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.text import strip_space


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str, precision: int = 12) -> Column:
    """A double amount rounded half-up to cents as decimal(precision, 2); null when it does not fit."""
    return _col(amount).try_cast(f"decimal({precision},2)")


def _exact(c: Column | str) -> Column:
    return _col(c).try_cast("decimal(20,6)")


def line_total(quantity: Column | str, price: Column | str, supplement_price: Column | str,
               member_discount: Column | str) -> Column:
    """quantity * (price + supplement_price) * (1 - member_discount), exact, half-up to cents.

    Null when any operand is null. Members get a 0.10 discount and a
    supplement costs 1.99 in the source data; both arrive as numbers here.
    """
    total = _col(quantity).cast("decimal(10,0)") * (_exact(price) + _exact(supplement_price)) * (
        F.lit(1).cast("decimal(1,0)") - _exact(member_discount))
    return F.round(total, 2).try_cast("decimal(12,2)")


def format_amount(amount: Column | str, digits: int = 2) -> Column:
    """Comma thousands separators and a fixed number of decimals: 1,234.50."""
    return F.format_number(_col(amount), digits)


def parse_amount(text: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Trimmed text read as a decimal number rounded to `scale` places; anything else is null."""
    return strip_space(text).try_cast(f"decimal(38,{max(scale, 10)})").try_cast(f"decimal({precision},{scale})")


def exact_sum(amount: Column | str) -> Column:
    """Sum of double amounts computed exactly in decimal, returned as a double.

    A plain double sum depends on the order rows meet in, hence on the
    partitioning; an exact sum gives the same answer on any cluster.
    """
    return F.sum(_col(amount).try_cast("decimal(38,10)")).cast("double")


def exact_avg(amount: Column | str) -> Column:
    """Mean of double amounts over an exact decimal sum, as a double; nulls ignored."""
    c = _col(amount).try_cast("decimal(38,10)")
    return (F.sum(c) / F.count(c)).cast("double")


def parse_formatted_amount(text: Column | str, scale: int = 2) -> Column:
    """The reverse of ``format_amount``: '1,234.50' back to a decimal; anything else is null."""
    return F.regexp_replace(_col(text), ",", "").try_cast(f"decimal(38,{scale})")
