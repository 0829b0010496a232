"""Column expressions used by the reports."""

from rentwise.functions.names import full_name
from rentwise.functions.status import activity_label, activity_status
from rentwise.functions.time import (
    elapsed_seconds,
    epoch_seconds,
    fractional_hours,
    hour_delta,
    hour_of_day,
    whole_hours,
)

__all__ = [
    "activity_label",
    "activity_status",
    "elapsed_seconds",
    "epoch_seconds",
    "fractional_hours",
    "full_name",
    "hour_delta",
    "hour_of_day",
    "whole_hours",
]
