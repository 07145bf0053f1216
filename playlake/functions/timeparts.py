"""Epoch-millisecond time helpers that give UTC results in any session time zone.

The log stores event times as epoch milliseconds. The calendar text and parts
must be those of the UTC instant. Spark's `date_format` and `hour` follow the
session time zone, so instead the UTC date is derived arithmetically
(`date_from_unix_date` of the day number) and the time of day from the
remainder. Every expression here is a built-in Catalyst expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_SECOND = 1_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """The instant `ms` milliseconds after the epoch, milliseconds kept; null stays null."""
    return F.timestamp_millis(_col(ms))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def _second_of_day(ms: Column | str) -> Column:
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_SECOND))


def utc_hour(ms: Column | str) -> Column:
    """Hour of the UTC instant, 0 to 23."""
    return F.floor(_second_of_day(ms) / 3600).cast("int")


def epoch_ms_to_datetime(ms: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of the UTC instant; milliseconds are dropped, never rounded."""
    sod = _second_of_day(ms)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("int").cast("string"), 2, "0")

    return F.concat(
        utc_date(ms).cast("string"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def calendar_columns(ms: Column | str) -> dict[str, Column]:
    """Calendar parts of the UTC instant, as the time dimension stores them.

    week is the ISO-8601 week number (2024-12-30 is week 1), year the calendar
    year (not the ISO week year) and weekday runs from Sunday = 1 to Saturday = 7.
    """
    d = utc_date(ms)
    return {
        "hour": utc_hour(ms),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.dayofweek(d),
    }


def text_second_to_timestamp(text: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a UTC instant, whatever the session time zone.

    Text in another shape gives null rather than an error, also in ANSI mode.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
