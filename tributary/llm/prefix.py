"""Running totals within groups of any size.

A group holding a large share of the rows is never summed in one task: rows
are dealt out by ranges of (group, order), each range is summed by itself,
and a range starts from the totals of the ranges before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.store import stored


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null; the keys of ``left`` stay."""
    named = right.select(*[F.col(k).alias(f"__{k}") if k in keys else F.col(k) for k in right.columns])
    on = reduce(Column.__and__, [left[k].eqNullSafe(named[f"__{k}"]) for k in keys])
    return left.join(named, on, how).drop(*[f"__{k}" for k in keys])


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group, itself left out.

    ``value`` should be an integer or a decimal, so that sums do not depend on
    how rows are dealt out. Rows that tie in ``order`` follow each other in any
    sequence. ``df`` is written to the shared folder once; keep it narrow.
    """
    dealt = stored(df.repartitionByRange(*group, *order).withColumn("__part", F.spark_partition_id()), "running_total")
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("__part", *group).agg(F.sum(value).alias("__sum"))
               .select("__part", *group, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__earlier")))
    within = Window.partitionBy("__part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (null_safe_join(summed, offsets, ["__part", *group])
            .withColumn(out, F.col("__earlier") + F.col("__within")).drop("__part", "__earlier", "__within"))
