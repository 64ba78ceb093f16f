"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a small side for broadcast after checking its size.

    The check reads at most ``max_rows + 1`` rows.  A side that is larger is
    returned unmarked, and Spark joins it by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_first(left: DataFrame, catalog: DataFrame, left_key: str, catalog_key: str,
                 order: Sequence[Column], values: Sequence[str],
                 largest: bool = False) -> DataFrame:
    """For each left row, the catalog row first in ``order`` with a matching
    key, or NULLs when none matches.

    ``order`` lists sort expressions; the smallest combination comes first,
    or the largest with ``largest`` (for newest-first listings).  The catalog
    is reduced to one row per key with a single aggregate, combined map-side,
    before the join.
    """
    keyed = catalog.select(F.col(catalog_key).alias("_key"),
                           F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                    *[F.col(v) for v in values]).alias("_row"))
    first = keyed.filter(F.col("_key").isNotNull()).groupBy("_key").agg(
        (F.max("_row") if largest else F.min("_row")).alias("_row"))
    joined = left.join(first, left[left_key] == first["_key"], "left")
    return joined.select(*[left[c] for c in left.columns],
                         *[F.col("_row")[v].alias(v) for v in values])
