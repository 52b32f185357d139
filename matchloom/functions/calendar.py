"""Date and time bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr, lit, to_timestamp

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return expr(
        f"trunc(date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400))), 'month')"
    )


def month_label(month_col: str) -> Column:
    """Format a month as a string such as ``2025-03``."""
    return date_format(month_col, "yyyy-MM")


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = f"unix_micros({timestamp_col})"
    return expr(f"timestamp_micros({micros} - pmod({micros}, {HOUR_MICROS}))")


def is_before(timestamp_col: str, cutoff_date: str) -> Column:
    """Check whether a timestamp is before 00:00 UTC on ``cutoff_date``, e.g. ``2025-10-01``."""
    return col(timestamp_col) < to_timestamp(lit(f"{cutoff_date}T00:00:00Z"))
