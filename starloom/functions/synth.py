"""Deterministic draws and renderers of messy delivered text.

A draw is a hash of (seed, field, id), so generated values never depend on
how rows are partitioned or ordered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def draw(seed: int, field: str, key, modulus: int) -> Column:
    """A uniform integer in [0, modulus) from the hash of (seed, field, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), _c(key)), F.lit(modulus))


# Modulus of the low-discrepancy draws: the Mersenne prime 2^31 - 1.
SPREAD_MODULUS = 2147483647
# Primes whose square roots give each field of a generator its own irrational step.
SPREAD_PRIMES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53)


def spread(seed: int, field: str, index, modulus: int, slot: int) -> Column:
    """A balanced draw in [0, modulus) for row number ``index``.

    A Weyl sequence ``frac(index * sqrt(p) + offset)``, in exact integer
    arithmetic: every value occurs in nearly the same share of rows (off by
    O(log n / n)), which plain hash draws only reach on average.  Each field
    uses its own prime (``slot``), so different fields are jointly
    equidistributed rather than correlated.  The offset comes from the seed and
    the field name; the result depends on nothing but (seed, field, index).
    """
    m = SPREAD_MODULUS
    step = int((math.sqrt(SPREAD_PRIMES[slot]) % 1.0) * m)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit(field)), F.lit(m))
    pos = F.pmod(F.pmod(_c(index), F.lit(m)) * F.lit(step) + offset, F.lit(m))
    return (pos * F.lit(modulus) / F.lit(m)).cast("long")


def line_total(qty, price) -> Column:
    """Quantity times unit price, rounded half up to two decimals.

    The price is taken as the exact decimal of its shortest text, so a price
    delivered as 10.005 is 10.005, not the nearest binary double below it.
    """
    exact = _c(price).cast("string").try_cast("decimal(28,10)")
    return F.round(_c(qty).cast("decimal(10,0)") * exact, 2).cast("double")


def messy_date(col, pick: Column) -> Column:
    """Writes a date as yyyy-MM-dd when pick is 0, else as month-first M/d/yyyy; NULL stays NULL."""
    d = _c(col)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(pick == 0, F.date_format(d, "yyyy-MM-dd"))
            .otherwise(F.format_string("%d/%d/%d", F.month(d), F.dayofmonth(d), F.year(d))))


def price_text(col) -> Column:
    """A price with at most two decimals, as text that reads back to the same double."""
    p = _c(col)
    return F.when(F.round(p, 2) == p, F.format_string("%.2f", p)).otherwise(p.cast("string"))


def messy_price(col, pick: Column) -> Column:
    """Prefixes the price text with a rupee sign when pick is 0; NULL stays NULL."""
    t = price_text(col)
    return F.when(pick == 0, F.concat(F.lit("₹"), t)).otherwise(t)


def sometimes_null(col, pick: Column) -> Column:
    """NULL when pick is 0, else the value."""
    return F.when(pick != 0, _c(col))
