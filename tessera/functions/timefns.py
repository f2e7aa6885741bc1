"""Calendar truncation that does not depend on the session time zone.

``date_trunc`` follows ``spark.sql.session.timeZone``; these work on epoch
numbers instead, so hours and months are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of ``ts``'s UTC clock hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_seconds(hours * 3600)


def utc_date(ts: Column) -> Column:
    """``ts``'s UTC calendar date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """Midnight UTC on the first day of ``ts``'s UTC calendar month."""
    first = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(first).cast("long") * _SECONDS_PER_DAY)
