"""Date and time helpers. Days and years are UTC calendar dates, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(s) -> Column:
    """A date if ``s`` is a valid calendar date written exactly 'yyyy-MM-dd', else null."""
    s = _col(s)
    return F.when(s.rlike(ISO_DATE_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds (double) to a timestamp, microseconds kept."""
    return F.timestamp_seconds(_col(seconds))


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp (computed from the instant, not the session zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts) -> Column:
    return F.year(utc_day(ts))


def utc_iso_timestamp(ts) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' in UTC, whatever the session time zone."""
    secs = F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))
    tod = F.pmod(secs, F.lit(86400))
    hms = F.format_string("%02d:%02d:%02d", (tod / 3600).cast("int"), ((tod % 3600) / 60).cast("int"),
                          (tod % 60).cast("int"))
    return F.concat(F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit("T"), hms, F.lit("Z"))


def day_of(s, fmt: str) -> Column:
    """The day of a timestamp string in format ``fmt`` (null when it does not parse)."""
    return F.to_date(F.try_to_timestamp(_col(s), F.lit(fmt)))


def year_range_filter(ts, years) -> Column:
    """True when ``ts`` falls in one of ``years``; written as ranges so the scan can skip data."""
    ts = _col(ts)
    cond = None
    import calendar
    for y in sorted(set(int(y) for y in years)):
        lo = calendar.timegm((y, 1, 1, 0, 0, 0))
        hi = calendar.timegm((y + 1, 1, 1, 0, 0, 0))
        c = (ts >= F.timestamp_seconds(F.lit(lo))) & (ts < F.timestamp_seconds(F.lit(hi)))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)
