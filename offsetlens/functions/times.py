"""Batch times: epoch milliseconds to wall-clock timestamps and report text.

Conversions are exact integer arithmetic on TIMESTAMP_NTZ, so the session or
host time zone never enters.  The text form is ``YYYY-MM-DD HH:MM:SS.ffffff``
with six fraction digits (milliseconds times 1000), and without the dot and
fraction on a whole second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offsetlens.functions.metadata import timestamp_in_range

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


DAY_MICROS = 86_400_000_000


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ ``ms`` milliseconds after 1970; null outside years 1-9999."""
    return F.when(
        timestamp_in_range(ms), F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))
    )


def in_time_zone(ntz_utc: Column, tz: str) -> Column:
    """Wall-clock time in region ``tz`` at the instant given as UTC wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz_utc)


def format_batch_time(ntz: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` of a TIMESTAMP_NTZ with millisecond precision."""
    seconds = F.substring(ntz.cast("string"), 1, 19)
    ms_of_second = F.pmod(F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), ntz), F.lit(1000))
    fraction = F.concat(F.lit("."), F.lpad(ms_of_second.cast("string"), 3, "0"), F.lit("000"))
    return F.when(ms_of_second == 0, seconds).otherwise(F.concat(seconds, fraction))


def format_epoch_ms(ms: Column, tz: str = "UTC") -> Column:
    """Report text of epoch milliseconds as wall-clock time in ``tz``."""
    ntz = epoch_ms_to_timestamp(ms)
    if tz != "UTC":
        ntz = in_time_zone(ntz, tz)
    return format_batch_time(ntz)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(time)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))
