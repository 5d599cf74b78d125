"""As-of join: each left row takes the latest right row at or before its time.

Spark has no as-of join, so it is written as a tagged union and a running
"last non-null" scan, in two levels so that no key sends all its rows to
one task: time is cut into buckets; within a bucket the scan runs per
(key, bucket); the last right row of earlier buckets is carried in from a
small per-bucket table. No pairs of left and right rows are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def asof_join(left: DataFrame, right: DataFrame, on: str, by: Sequence[str] = (),
              right_cols: Sequence[str] | None = None, prefer: Sequence[Column] = (),
              bucket: str | None = None, right_on: str | None = None, materialize_steps: bool = False) -> DataFrame:
    """Left rows, each with the right row of the same ``by`` key whose time is the greatest at or before its own.

    Right rows sharing a time are ranked by ``prefer`` (greatest first); left
    rows without a match get nulls. ``bucket`` (a duration, when ``on`` is a
    timestamp) sets the granularity of the two-level scan. The right columns
    come back under their own names, plus ``right_on`` (default ``on``) as
    the matched right time when it differs from ``on``. With
    ``materialize_steps`` the tagged union, which feeds both the scan and the
    carry-in table, is written once to the checkpoint folder.
    """
    by = list(by)
    right_on = right_on or on
    right_cols = [c for c in (right_cols or right.columns) if c not in by]
    # One right row per (key, time): the preferred one.
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in right_cols]), F.struct(*prefer) if prefer else F.lit(0))
    r = right.where(F.col(right_on).isNotNull()).groupBy(*by, F.col(right_on).alias("_t")).agg(best.alias("_r"))
    left_row = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    l = left.select(*by, F.col(on).alias("_t"), F.lit(1).alias("_side"),
                    F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), left_row.alias("_lrow"))
    r = r.select(*by, "_t", F.lit(0).alias("_side"), "_r", F.lit(None).cast(l.schema["_lrow"].dataType).alias("_lrow"))
    tagged = r.unionByName(l)
    if bucket is not None:
        tagged = tagged.withColumn("_b", F.window("_t", bucket).start)
        if materialize_steps:
            from tributary.session import materialize

            tagged = materialize(tagged)
        part = [*by, "_b"]
    else:
        tagged = tagged.withColumn("_b", F.lit(0))
        part = by
    scan = Window.partitionBy(*part).orderBy("_t", "_side").rowsBetween(_UNBOUNDED, 0)
    within = tagged.withColumn("_m", F.last("_r", ignorenulls=True).over(scan))
    matched = within.where(F.col("_side") == 1).select(*by, "_b", "_lrow", "_m")
    if bucket is not None:
        # Carry-in: the last right row of all earlier buckets of the key (one row per key and bucket).
        per_bucket = tagged.groupBy(*by, "_b").agg(
            F.max_by("_r", F.when(F.col("_side") == 0, F.col("_t"))).alias("_last"))
        earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(_UNBOUNDED, -1)
        carry = per_bucket.select(*[F.col(k).alias(f"_c_{k}") for k in by], F.col("_b").alias("_c_b"),
                                  F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
        cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in by] + [F.col("_b") == F.col("_c_b")]
        matched = matched.join(carry, on=cond, how="left").withColumn("_m", F.coalesce("_m", "_carry"))
    extra = [F.col("_m").getField(c).alias(c if c != on else right_on) for c in right_cols]
    return matched.select(*[F.col("_lrow").getField(c).alias(c) for c in left.columns], *extra)
