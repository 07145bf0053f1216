"""Column expressions shared by the operators (all built-in, codegen-friendly)."""

from playlake.functions.timeparts import (
    calendar_columns,
    epoch_ms_to_datetime,
    epoch_ms_to_timestamp,
    utc_date,
    utc_hour,
)

__all__ = [
    "calendar_columns",
    "epoch_ms_to_datetime",
    "epoch_ms_to_timestamp",
    "utc_date",
    "utc_hour",
]
