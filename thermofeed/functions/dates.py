"""Parsing reading times and resolving load cutoffs.

Reading times are day first, ``dd-MM-yyyy HH:mm`` with zero padding optional
(``3-2-2018 9:05`` is 3 February). They carry no time zone, so they become
``timestamp_ntz`` values and never pass through the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first reading time: day, month, four-digit year, hour, minute; one
# pattern letter per field accepts both padded and unpadded numbers.
DAY_FIRST_FORMAT = "d-M-yyyy H:m"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_day_first(c) -> Column:
    """Day-first text to ``timestamp_ntz``; null when the text is not a valid time.

    Spark's parser with the one-letter pattern accepts padded and unpadded
    fields, rejects impossible dates such as 31 February, other orders and
    stray spaces. Validity is checked with the non-raising parser first, so
    the zone-less parse only ever sees valid text.
    """
    text = _col(c)
    return F.when(F.try_to_timestamp(text, F.lit(DAY_FIRST_FORMAT)).isNotNull(),
                  F.to_timestamp_ntz(text, F.lit(DAY_FIRST_FORMAT)))


def parse_day_first(c, what: str = "noted_date") -> Column:
    """Day-first text to ``timestamp_ntz``; null stays null, bad text fails the job."""
    text = _col(c)
    parsed = F.to_timestamp_ntz(text, F.lit(DAY_FIRST_FORMAT))
    return (F.when(text.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)).cast("timestamp_ntz"))
            .otherwise(parsed))


def to_day(c) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def normalize_noted_date(df, column: str = "noted_date"):
    """Replace the day-first text column with its date, in place."""
    return df.withColumn(column, to_day(parse_day_first(column, column)))


def parse_iso_date(c) -> Column:
    """Exactly ``yyyy-MM-dd`` text that names a real calendar day, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def resolve_cutoff(load_date, requested_at) -> Column:
    """Cutoff of a load request.

    An ISO date is taken as given; a missing one means the day before the
    request; any other text (other orders, words, blanks) gives null, which
    rejects the request. The wall clock is never read.
    """
    load_date = _col(load_date)
    return (F.when(load_date.isNull(), F.date_sub(_col(requested_at).cast("date"), 1))
            .otherwise(parse_iso_date(load_date)))


def default_load_date(today: dt.date | None = None) -> dt.date:
    """The cutoff used when a run names none: the day before ``today``."""
    today = today or dt.date.today()
    return today - dt.timedelta(days=1)


def as_date(value) -> dt.date:
    """Accept a ``date`` or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_iso_date_strict(c, what: str = "noted_date") -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; null stays null, other text fails the job."""
    text = _col(c)
    parsed = parse_iso_date(text)
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)).cast("date"))
            .otherwise(parsed))
