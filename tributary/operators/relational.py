"""Projections, filters, recoding, flattening and splitting of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace listed values exactly; every other value, null included, passes through."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


def flatten(df: DataFrame, struct_col: str | None = None, sep: str = "_") -> DataFrame:
    """Expand struct columns; nested leaves become parent_child, in one projection.

    With ``struct_col`` only that struct's members are expanded in place of it.
    """
    def leaves(prefix: list[str], dtype: StructType):
        for field in dtype.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, StructType):
                yield from leaves(path, field.dataType)
            else:
                yield path

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType) and (struct_col is None or field.name == struct_col):
            start = [] if struct_col is not None else [field.name]
            for path in leaves([], field.dataType):
                ref = F.col(f"`{field.name}`")
                for p in path:
                    ref = ref.getField(p)
                cols.append(ref.alias(sep.join(start + path)))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def split_valid(df: DataFrame, is_valid: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (good, rejected) rows by a validity test; a null test counts as rejected."""
    flag = F.coalesce(is_valid, F.lit(False))
    return df.where(flag), df.where(~flag)





def prefix_class(c: Column | str, prefixes: Iterable[str], inside: int = 1, outside: int = 2) -> Column:
    """``inside`` when the text starts with one of the prefixes (case-sensitive), else ``outside``."""
    col = F.col(c) if isinstance(c, str) else c
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | col.startswith(p)
    return F.when(hit, F.lit(inside)).otherwise(F.lit(outside))
