"""Display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name, exactly as stored.

    ``concat`` is NULL when either part is NULL, which is the wanted result;
    ``concat_ws`` would silently drop the missing part.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)
