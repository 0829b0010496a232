"""Collapse change extracts and repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` value.

    Every other column is taken with ``max_by(column, version)``.  For
    fixed-width columns this is a hash aggregate with a map-side partial step,
    so repeated versions of a key are merged before the shuffle and the
    shuffle carries at most one row per key and input partition.  Rows that
    share key and version must be copies of each other (the extract's
    promise); they collapse to one row.  Row order of the input is irrelevant.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys and c != version]
    merged = df.groupBy(*keys).agg(
        *[F.max_by(c, version).alias(c) for c in values],
        F.max(version).alias(version),
    )
    return merged.select(*df.columns)


def distinct_on(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of the listed columns (a projection, then ``distinct``)."""
    return df.select(*columns).distinct()
