"""Top-k selections.

``rank`` semantics throughout: a row's rank is 1 + the number of rows with a
strictly larger measure, so ties share a rank and ``k`` can return more rows
than ``k`` (7, 7, 5, 5, 2 with k = 3 keeps four rows).  NULL measures never
rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending, ties by ``tie_break`` ascending.

    Planned as a distributed take-ordered: each partition keeps its own top
    ``k`` and only those rows meet in the final task.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def top_k_with_ties(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose rank by ``measure`` (descending) is at most ``k``.

    The k-th largest value is the threshold: every row at or above it has rank
    <= k, every row below it has rank > k.  The threshold is a scalar subquery
    over a distributed take-ordered of ``k`` rows, so no step gathers the data
    in one partition.  With fewer than ``k`` rows the threshold is the
    smallest value and every row is kept.
    """
    ranked = df.filter(F.col(measure).isNotNull())
    threshold = ranked.select(measure).orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure))
    return ranked.filter(F.col(measure) >= threshold.scalar())


def argmax_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum (no row if all are NULL)."""
    return df.filter(F.col(measure) == df.agg(F.max(measure)).scalar())


def top_k_with_ties_per_group(df: DataFrame, group: str | Sequence[str], measure: str, k: int) -> DataFrame:
    """Per group, rows whose rank by ``measure`` (descending) is at most ``k``.

    A ``rank() <= k`` filter lets Spark insert a group limit before the
    shuffle, so each input partition sends at most its own top rows of each
    group (plus ties) rather than whole groups.
    """
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(F.col(measure).desc())
    return (df.filter(F.col(measure).isNotNull())
              .withColumn("_rank", F.rank().over(window))
              .filter(F.col("_rank") <= k)
              .drop("_rank"))
