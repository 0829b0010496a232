"""Activity labels derived from the renter's raw ``active`` flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "active"
INACTIVE = "inactive"


def activity_label(flag: str | Column = "active", active: str = ACTIVE,
                   inactive: str = INACTIVE) -> Column:
    """'active' for flag 1, 'inactive' for any other value, NULL flag included.

    A NULL comparison falls through to ``otherwise``.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.when(flag == 1, F.lit(active)).otherwise(F.lit(inactive))


def activity_status(flag: str | Column = "active", active: str = ACTIVE,
                    inactive: str = INACTIVE) -> Column:
    """'active' for flag 1, 'inactive' for other non-NULL flags, NULL for NULL."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.when(flag == 1, F.lit(active)).when(flag.isNotNull(), F.lit(inactive))
