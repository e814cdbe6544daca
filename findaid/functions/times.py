"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing `timestamp`, with windows aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, duration // MICROSECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def on_utc_date(timestamp: str, *days: date) -> Column:
    """Check whether a timestamp falls on one of `days` in UTC. Includes a range filter for predicate pushdown."""
    if not days:
        return F.lit(False)
    start, end = (
        f"TIMESTAMP_LTZ'{day} 00:00:00Z'"
        for day in (min(days), max(days) + timedelta(days=1))
    )
    in_range = F.expr(f"{timestamp} >= {start} AND {timestamp} < {end}")
    return in_range if len(days) == 1 else in_range & utc_date(timestamp).isin(*days)
