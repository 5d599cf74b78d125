"""Time windows and window-function operators.

Time windows are [start, end) and aligned to the epoch in UTC. They work the
same in batch and in Structured Streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize


def tumbling(df: DataFrame, ts: str, size: str, keys: Sequence[str | Column], aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per fixed window of ``size`` and key; one ``window`` struct column."""
    return df.groupBy(F.window(F.col(ts), size).alias("window"), *keys).agg(*aggs)


def sliding(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str | Column],
            aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per overlapping window; each row counts in size/slide windows."""
    return df.groupBy(F.window(F.col(ts), size, slide).alias("window"), *keys).agg(*aggs)


def panes(df: DataFrame, ts: str, slide: str, keys: Sequence[str | Column], aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per ``pane``, the start of the slide that a row falls into, from which ``add_panes`` makes windows."""
    return df.groupBy(F.window(F.col(ts), slide).start.alias("pane"), *keys).agg(*aggs)


def add_panes(found: DataFrame, size: str, slide: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Sliding windows as sums over panes; every row was counted once, whatever the number of windows it is in.

    ``size`` has to be a multiple of ``slide``.
    """
    return sliding(found, "pane", size, slide, keys, [F.sum(c).alias(c) for c in sums])


def window_bounds(df: DataFrame, start: str = "start", end: str = "end", window: str = "window") -> DataFrame:
    """Replace the window struct by its start and end columns, placed first."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != window]
    return df.select(F.col(window).start.alias(start), F.col(window).end.alias(end), *rest)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order``.

    Written as an aggregate of a struct so it combines partially before the
    shuffle (a hot key does not land in one task), instead of numbering rows.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f"`{c}`") for c in others])
    picked = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return picked.select(*keys, *[F.col("_first").getField(c).alias(c) for c in others]).select(*df.columns)


def partition_totals(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Puts each group's aggregates on every row of the group.

    The totals are written first, so the planner knows their size when it joins
    them back: it broadcasts them where they are small, and the full table is not
    shuffled by a key that may be hot.
    """
    totals = materialize(df.groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()]))
    totals = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *aggs)
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return df.join(totals, on=cond, how="left").select(*[F.col(f"`{c}`") for c in df.columns], *aggs)


def demean(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Adds ``col`` minus its group mean (nulls ignored) as a double; the means are written first, as totals are."""
    means = materialize(df.groupBy(*keys).agg(F.avg(F.col(col).cast("double")).alias("_mean")))
    means = means.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_mean")
    joined = df.join(means, on=[F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], how="left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.col(col).cast("double") - F.col("_mean")).alias(name))


def latest_window(df: DataFrame, start: str = "start") -> DataFrame:
    """Rows whose window start is the greatest one present.

    The greatest start is a scalar subquery: a partial maximum per task and a
    single-row exchange, so no task ever sees the whole frame.
    """
    newest = df.agg(F.max(F.col(start)))
    return df.where(F.col(start) == newest.scalar())


def retain_windows(table: DataFrame, retention: str, end: str = "end", event_time_max: Column | None = None) -> DataFrame:
    """Keep windows whose end lies within ``retention`` of the newest event time in the table."""
    newest = event_time_max if event_time_max is not None else table.agg(F.max(F.col(end))).scalar()
    return table.where(F.col(end) > newest - F.expr(f"INTERVAL {retention}"))
