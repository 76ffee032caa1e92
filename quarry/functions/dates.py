"""Period, epoch and ISO timestamp conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyyMM with a month from 01 to 12 and a year from 0001.
YEAR_MONTH_PATTERN = r"^(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z"

# yyyy-MM-ddTHH:mm:ss.SSSZ, the layout of the subscriber export's last event.
ISO_MILLIS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_year_month(c: Column, lenient: bool = False) -> Column:
    """``yyyyMM`` to the first day of the month; NULL unless exactly six digits.

    With ``lenient`` a month of 13 or more rolls into the following years, as a lenient
    calendar would (``201813`` gives 2019-01-01).
    """
    if lenient:
        ok = c.rlike(r"^[0-9]{6}\z")
        year = F.substring(c, 1, 4).cast("int")
        month = F.substring(c, 5, 2).cast("int")
        return F.when(ok, F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1))
    ok = c.rlike(YEAR_MONTH_PATTERN)
    return F.when(ok, F.make_date(F.substring(c, 1, 4).cast("int"),
                                  F.substring(c, 5, 2).cast("int"), F.lit(1)))


def parse_long(c: Column) -> Column:
    """An optional sign and ASCII digits that fit 64 bits, as a long; NULL otherwise."""
    return F.when(c.rlike(SIGNED_INTEGER_PATTERN), c.try_cast("long"))


def epoch_millis_in_range(ms: Column) -> Column:
    """True when epoch milliseconds fall within years 0001-9999."""
    return ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))


def epoch_millis_to_timestamp(c: Column, offset_ms: int = 0) -> Column:
    """Epoch milliseconds (text) plus ``offset_ms`` as a timestamp; NULL if unreadable."""
    shifted = shift_millis(parse_long(c), offset_ms)
    return F.when(epoch_millis_in_range(shifted), F.timestamp_millis(shifted))


def shift_millis(ms: Column, offset_ms: int) -> Column:
    """``ms + offset_ms``, NULL instead of a 64-bit overflow."""
    return F.try_add(ms, F.lit(offset_ms).cast("long")) if offset_ms else ms


def render_millis(ts: Column, fraction: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in the session zone (UTC for the jobs), or without the
    fraction, which is then cut off."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS" if fraction else "yyyy-MM-dd HH:mm:ss")


def render_period(c: Column, lenient: bool = False) -> Column:
    """``yyyyMM`` as the first day of the month in the form ``dd-MM-yyyy``; NULL if unreadable."""
    return F.date_format(parse_year_month(c, lenient), "dd-MM-yyyy")


def parse_iso_millis(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` read as a UTC instant; NULL if not a valid time."""
    return F.when(c.rlike(ISO_MILLIS_PATTERN), F.try_to_timestamp(c, F.lit(ISO_MILLIS_FORMAT)))


def relayout_iso_millis(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` re-laid as ``yyyy-MM-dd HH:mm:ss.SSS``, no zone shift."""
    return F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 12))
