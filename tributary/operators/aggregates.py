"""Grouped aggregates. All of them combine partially before the shuffle,
so a hot key costs one partial row per task, not one task for the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_share(condition: Column) -> Column:
    """Fraction (0 to 1) of rows meeting the condition; a null condition counts as no."""
    return F.avg(F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0)))


def latest_by_order(value: Column | str, order: Column) -> Column:
    """The non-null value of the row that is last by ``order``; null when all are null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.when(v.isNotNull(), order))


def collect_ordered(value: Column | str, order: Column) -> Column:
    """All values of the group in ``order``, repeats kept."""
    v = F.col(value) if isinstance(value, str) else value
    pairs = F.sort_array(F.collect_list(F.struct(order.alias("o"), v.alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def share_of_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Adds value * 100 divided by the sum of ``value`` over all rows of the frame."""
    return shares_of_total(df, {name: value})


def shares_of_total(df: DataFrame, shares: dict[str, str]) -> DataFrame:
    """Adds, for each {name: value}, value * 100 divided by the sum of ``value`` over all rows.

    All totals come from one scalar subquery (partial sums, then one row)
    returning a struct, so the frame is computed once more, not once per
    share, and never gathered into a window over all rows.
    """
    totals = df.agg(F.struct(*[F.sum(F.col(v)).alias(n) for n, v in shares.items()])).scalar()
    return df.withColumns({n: F.try_divide(F.col(v) * F.lit(100.0), totals.getField(n)) for n, v in shares.items()})


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each column, one row per column.

    One aggregation pass computes all statistics of all columns; an unpivot
    turns the single wide row into one row per column.
    """
    stats = []
    for c in cols:
        x = F.col(f"`{c}`").cast("double")
        stats += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                  F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*stats)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"`{c}__count`").alias("count"), F.col(f"`{c}__mean`").alias("mean"),
                              F.col(f"`{c}__stddev`").alias("stddev"), F.col(f"`{c}__min`").alias("min"),
                              F.col(f"`{c}__max`").alias("max")) for c in cols])
    return wide.select(F.inline(rows))
