"""Fixed-width text report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_WIDTH = 30


def fixed_width(value: Column, width: int = REPORT_WIDTH) -> Column:
    """Value as text, left-aligned, padded with spaces or cut to ``width`` code points.

    A null prints as the text ``null``; decimals print in plain notation.
    """
    return F.rpad(F.coalesce(value.cast("string"), F.lit("null")), width, " ")


def report_line(type_col: Column, amount_col: Column, width: int = REPORT_WIDTH) -> Column:
    """``type`` and ``amount`` in two fixed-width columns separated by two spaces."""
    return F.concat(fixed_width(type_col, width), F.lit("  "), fixed_width(amount_col, width))
