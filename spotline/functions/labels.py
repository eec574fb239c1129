"""Calendar labels, hour parsing and name folding as Spark column expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


def utc_date(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def in_zone(ts: Column, zone: str) -> Column:
    """Wall-clock time (without a zone) of a timestamp instant in a named zone, whatever the session's zone.

    ``EST`` is five hours behind UTC all year; ``America/New_York`` has summer time.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def week_year(date: Column) -> Column:
    """Calendar year of the date (paired with the ISO week number on purpose)."""
    return F.year(date).cast("bigint")


def week_no(date: Column) -> Column:
    """ISO 8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(date).cast("bigint")


def iso_year(date: Column) -> Column:
    """ISO week-numbering year: the calendar year of the week's Thursday."""
    thursday = F.date_add(date, 3 - F.weekday(date))
    return F.year(thursday).cast("bigint")


def hour_of_day(hour: Column) -> Column:
    """Read an hour text as 0-23, or NULL.

    Accepted after trimming: ``H``, ``HH``, ``H:00``, ``HH:00``, ``HH:00:00``
    (0-23), and ``H:00 AM`` / ``H:00 PM`` in any case with H 1-12.
    """
    h = F.trim(hour)
    plain = F.regexp_extract(h, r"^(\d{1,2})(?::00)?$", 1)
    seconds = F.regexp_extract(h, r"^(\d{2}):00:00$", 1)
    clock = F.regexp_extract(h, r"^(\d{1,2}):00 ([AaPp][Mm])$", 1)
    meridiem = F.upper(F.regexp_extract(h, r"^(\d{1,2}):00 ([AaPp][Mm])$", 2))
    h24 = F.coalesce(F.nullif(plain, F.lit("")), F.nullif(seconds, F.lit(""))).cast("int")
    h12 = F.nullif(clock, F.lit("")).cast("int")
    from_clock = (F.when((h12 >= 1) & (h12 <= 12),
                         F.when(meridiem == "AM", h12 % 12).otherwise(h12 % 12 + 12)))
    return F.when(h.isNull(), F.lit(None).cast("int")) \
        .when((h24 >= 0) & (h24 <= 23), h24) \
        .otherwise(from_clock).cast("int")


_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def weekday_agrees(label: Column, date: Column) -> Column:
    """True when the trimmed, case-folded label is the date's English weekday or its first three letters."""
    full = F.lower(F.date_format(date, "EEEE"))
    lab = F.lower(F.trim(label))
    return (lab == full) | (lab == F.substring(full, 1, 3))


def _folder(form: str, collapse_inner: bool):
    """A pandas batch function that Unicode-normalises, trims and lower-cases names.

    Built inside a factory so the executors receive the function itself and
    need not import this package.
    """
    import unicodedata as _ud

    def fold(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            t = _ud.normalize(form, v)
            t = " ".join(t.split()) if collapse_inner else t.strip()
            return t.lower()
        return s.map(one)
    return fold


# Unicode normalisation has no JVM built-in, so these two run as Arrow-batched
# pandas UDFs; callers apply them to distinct names after pre-aggregation.
advertiser_key = F.pandas_udf(_folder("NFC", True), T.StringType())
advertiser_key.__doc__ = "NFC-normalise, trim, collapse inner white space to one space, lower-case."
nfkc_fold = F.pandas_udf(_folder("NFKC", False), T.StringType())
nfkc_fold.__doc__ = "NFKC-normalise, strip surrounding white space, lower-case."
