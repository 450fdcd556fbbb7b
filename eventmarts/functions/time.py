"""Time expressions that do not depend on the session time zone.

Spark renders and truncates timestamps in the session zone. Event data is
stamped in UTC, so the helpers here work on epoch microseconds instead and
give the same answer on every machine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_SEC = 1_000_000
_US_PER_HOUR = 3_600 * _US_PER_SEC
_US_PER_DAY = 86_400 * _US_PER_SEC

# ISO-8601 date-time: date, 'T', time, optional fraction, optional zone.
ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
)
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text to a timestamp; anything else gives NULL.

    Text without a zone is read as UTC whatever the session zone is.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(zoned))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _US_PER_DAY).cast("int"))


def hour_start(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(d, 7), "Mon")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, the fraction dropped."""
    return F.unix_seconds(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with the fraction kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_US_PER_SEC))


def utc_text(ts: Column) -> Column:
    """UTC text 'yyyy-MM-dd HH:mm:ss' plus the fraction without trailing zeros."""
    us = F.unix_micros(ts)
    day_us = F.pmod(us, F.lit(_US_PER_DAY))
    secs = (day_us / _US_PER_SEC).cast("long")
    frac = F.pmod(us, F.lit(_US_PER_SEC))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(secs / 3600)), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        two(F.pmod(secs, F.lit(60))),
    )
    fraction = F.when(
        frac > 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), clock, fraction)
