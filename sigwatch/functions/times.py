"""Exact, zone-independent time conversions.

Payload times are epoch milliseconds; pipelines keep instants
(``timestamp``); SQL tables hold business wall-clock time
(``timestamp_ntz`` in Europe/Moscow with its historical offsets).
None of these expressions depends on the session or host time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigwatch.schemas import BUSINESS_ZONE

# Epoch milliseconds of 0001-01-01 00:00:00.000 UTC and of
# 9999-12-31 23:59:59.999 UTC: the instants a timestamp column can hold.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(_EPOCH_NTZ)


def integer_millis(text: Column) -> Column:
    """Optionally signed integer text within years 1..9999 as a long, else null.

    Text that is not a plain integer (decimals, ISO dates, words, spaces)
    gives null rather than an error, and no floating-point step is involved.
    """
    as_long = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))
    return F.when((as_long >= MIN_MILLIS) & (as_long <= MAX_MILLIS), as_long)


def millis_to_instant(millis: Column) -> Column:
    """Epoch milliseconds (long, already range-checked) to an instant."""
    return F.timestamp_millis(millis)


def text_to_instant(text: Column) -> Column:
    """Payload time text to an instant, null unless it is integer milliseconds."""
    return millis_to_instant(integer_millis(text))


def instant_to_utc_wall(ts: Column) -> Column:
    """Instant to the UTC wall-clock ``timestamp_ntz``, without the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def instant_to_business(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Instant to wall-clock time in ``zone`` as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant_to_utc_wall(ts))


def business_to_utc_wall(ntz: Column, zone: str = BUSINESS_ZONE) -> Column:
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)


def ntz_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, read as UTC.

    Built from the value's date and time fields, which do not depend on the
    session zone (``timestampdiff`` on such values does, around that zone's
    daylight-saving changes).
    """
    seconds = F.date_part(F.lit("SECOND"), ntz)
    return (F.unix_date(F.to_date(ntz)).cast("bigint") * 86_400_000_000
            + F.hour(ntz).cast("bigint") * 3_600_000_000
            + F.minute(ntz).cast("bigint") * 60_000_000
            + (seconds * 1_000_000).cast("bigint"))


def business_to_millis(ntz: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock time in ``zone`` to epoch milliseconds."""
    return F.floor(ntz_micros(business_to_utc_wall(ntz, zone)) / 1000).cast("bigint")


def instant_to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def business_date(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date of an instant in the business zone."""
    return F.to_date(instant_to_business(ts, zone))


def business_month(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """First day of the business-zone month of an instant."""
    return F.trunc(business_date(ts, zone), "month")


def ntz_diff_micros(later: Column, earlier: Column) -> Column:
    return ntz_micros(later) - ntz_micros(earlier)


def ntz_diff_seconds(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with the fraction kept (microsecond exact)."""
    return ntz_diff_micros(later, earlier) / F.lit(1_000_000.0)


def ntz_diff_millis(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, truncated toward zero."""
    micros = ntz_diff_micros(later, earlier)
    return (F.signum(micros) * F.floor(F.abs(micros) / 1000)).cast("bigint")


def instant_diff_millis(later: Column, earlier: Column) -> Column:
    return F.unix_millis(later) - F.unix_millis(earlier)


def instant_diff_seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


# ISO-8601 date or date-time as the strict decoders accept it:
# yyyy-MM-dd, or yyyy-MM-ddTHH:mm[:ss][.fraction][Z|+hh|+hhmm|+hh:mm].
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:T(\d{2}:\d{2})(?::(\d{2}))?(?:\.(\d+))?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def iso_to_instant(text: Column) -> Column:
    """ISO-8601 text to an instant; a time without offset is read as UTC.

    Fractions beyond milliseconds are cut, as a millisecond clock keeps them.
    Invalid calendar values give null.
    """
    date = F.regexp_extract(text, ISO_PATTERN, 1)
    hm = F.regexp_extract(text, ISO_PATTERN, 2)
    sec = F.regexp_extract(text, ISO_PATTERN, 3)
    frac = F.regexp_extract(text, ISO_PATTERN, 4)
    zone = F.regexp_extract(text, ISO_PATTERN, 5)
    hm = F.when(hm == "", F.lit("00:00")).otherwise(hm)
    sec = F.when(sec == "", F.lit("00")).otherwise(sec)
    frac = F.rpad(F.substring(frac, 1, 3), 3, "0")
    zone = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    norm = F.concat(date, F.lit("T"), hm, F.lit(":"), sec, F.lit("."), frac, zone)
    parsed = F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    return F.when(text.rlike(ISO_PATTERN), parsed)
