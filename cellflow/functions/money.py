"""Exact money arithmetic in integer cents.

Amounts arrive as doubles in currency units. They are converted once to whole cents (rounded
half away from zero) so that sums are exact 64-bit integer sums, independent of the order in
which partitions are combined. Results are converted back to doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of minor units in one currency unit.
CENTS_PER_UNIT = 100


def cents(amount: Column, scale: int = CENTS_PER_UNIT) -> Column:
    """Amount in whole minor units as a bigint, rounded half away from zero; NULL stays NULL."""
    return F.round(amount.cast("double") * F.lit(scale), 0).cast("long")


def cents_to_amount(c: Column, scale: int = CENTS_PER_UNIT) -> Column:
    """Whole minor units back to a double amount."""
    return (c.cast("double") / F.lit(float(scale))).cast("double")


def rounded_mean_cents(sum_cents: Column, n: Column) -> Column:
    """Mean in whole cents, ``sum / n`` rounded half away from zero with integer arithmetic.

    NULL when ``n`` is 0 or NULL. Uses integer division so the result is exact for any
    sum that fits in a bigint.
    """
    s = sum_cents.cast("long")
    cnt = n.cast("long")
    two_n = cnt * F.lit(2)
    num = F.abs(s) * F.lit(2) + cnt
    q = (num - F.pmod(num, two_n)) / two_n
    return F.when(cnt > 0, (F.signum(s) * q).cast("long"))
