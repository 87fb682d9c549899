"""Format rules for stored values that are kept as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_calendar_date(text: Column) -> Column:
    """True when text is exactly ``yyyy-MM-dd`` naming a real day in years 0001 to 9999.

    Null text gives false.  The pattern check comes first because the date parser accepts
    a few looser forms.
    """
    return F.coalesce(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & (F.substring(text, 1, 4) != "0000")
        & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def calendar_date(text: Column) -> Column:
    """The date named by text when it is a valid ``yyyy-MM-dd`` day, else null."""
    return F.when(is_calendar_date(text), F.try_to_date(text, "yyyy-MM-dd"))


def is_account_number(text: Column) -> Column:
    """True when text is exactly ten ASCII digits; null gives false."""
    return F.coalesce(text.rlike(r"^[0-9]{10}\z"), F.lit(False))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
