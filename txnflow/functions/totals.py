"""Exact sums of whole amounts, however long they get."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Amounts are added in two groups of digits, since a sum may need more than the 38 a decimal holds.
_DIGITS = 20
_BASE = Decimal(10**_DIGITS)


def exact_total(amount: Column) -> Column:
    """Aggregate: the sum of non-null ``decimal(38,0)`` amounts as plain decimal text; null if all are null.

    Sums stay exact for up to 10^18 rows.
    """
    wide = lambda x: x.cast("decimal(38,0)")
    low = amount % F.lit(_BASE)
    low_sum, high_sum = F.sum(wide(low)), F.sum(wide((amount - low) / F.lit(_BASE)))
    # bring the low group between 0 and the base, then take a negative total from the other side
    low_part = F.pmod(low_sum, F.lit(_BASE))
    high_part = wide(high_sum + wide((low_sum - low_part) / F.lit(_BASE)))
    negative, borrows = high_part < 0, low_part > 0
    high_size = F.when(negative, -high_part - borrows.cast("int")).otherwise(high_part)
    low_size = F.when(negative & borrows, F.lit(_BASE) - low_part).otherwise(low_part)
    digits = F.concat(wide(high_size).cast("string"), F.lpad(wide(low_size).cast("string"), _DIGITS, "0"))
    digits = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    return F.concat(F.when(negative, "-").otherwise(""), digits)
