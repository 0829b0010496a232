"""As-of join: for every row the newest row of the same key at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, since: str,
                       ties: Sequence[str] = (), width: int | None = None) -> DataFrame:
    """``left`` with a column ``match``: the row of ``right`` with equal ``keys`` and the greatest ``since`` <= ``at``.

    ``at`` and ``since`` are longs; among rows of equal ``since`` the greatest ``ties`` win.  ``match`` holds
    ``since``, the ties and the other columns of ``right``, and is NULL where there is no such row, the key is NULL or
    ``at`` is NULL.

    Both sides are sorted together, and each row takes the last row of ``right`` seen before it, so no pairs are built.
    A ``width`` splits every key into stretches of time that are sorted in tasks of their own, which spreads a key that
    holds a large share of the rows; what is newest at the end of a stretch is then carried on to later ones.
    """
    keys = list(keys)
    found = F.struct(since, *ties, *(c for c in right.columns if c not in {*keys, since, *ties}))
    known = right.where(F.col(since).isNotNull()).dropna(subset=keys).select(*keys, F.col(since).alias("_at"), found.alias("match"))
    asked = left.select(*keys, F.col(at).alias("_at"), F.struct(*left.columns).alias("_row"))
    rows = known.unionByName(asked, allowMissingColumns=True)
    part = keys
    if width:
        rows, part = rows.withColumn("_stretch", F.floor(F.col("_at") / F.lit(width))), [*keys, "_stretch"]
    # At equal times rows of ``right`` come first, ordered by their ties.
    order = Window.partitionBy(*part).orderBy("_at", F.col("_row").isNotNull(), "match")
    last = F.last("match", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    joined = rows.withColumn("match", last).where("_row IS NOT NULL")
    if width:
        earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
        carried = (rows.groupBy(*part).agg(F.max("match").alias("_newest"))
                       .select(*part, F.max("_newest").over(earlier).alias("_carried")).where("_carried IS NOT NULL"))
        joined = joined.join(carried, part, "left").withColumn("match", F.coalesce("match", "_carried"))
    return joined.select("_row.*", "match")
