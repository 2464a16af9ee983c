"""Text parsing rules for delivered fields.

Spark's casts are more forgiving than the delivery rules (a cast to int trims
spaces, a cast to double accepts ``12d`` or ``NaN``), so each parse first
checks the exact accepted shape with a regular expression and only then
converts with a ``try_`` function.  All of them are JVM expressions and stay
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes are anchored with \z (end of input), not $, which would also accept a
# trailing line break.
# Accepted date shapes: ISO with two-digit month and day, or month-first US with
# one or two digit month and day and a four-digit year.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An optional minus sign and digits.
INT_SHAPE = r"^-?[0-9]+\z"
# Decimal text with optional sign, fraction and exponent; spaces allowed at the edges.
NUMBER_SHAPE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Characters removed from a price before it is read: the rupee sign and the comma.
MONEY_STRIP = "₹,"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col) -> Column:
    """First accepted format that names a real calendar date, else NULL."""
    c = _c(col)
    return (
        F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(US_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))
    )


def is_real_date_text(col) -> Column:
    """True when the text is NULL or parses as a date; False when it is unreadable."""
    c = _c(col)
    return c.isNull() | parse_date(c).isNotNull()


def parse_int(col) -> Column:
    """Optional minus sign and digits as a 32-bit integer; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(INT_SHAPE), c.try_cast("int"))


def parse_number(col) -> Column:
    """Decimal text (12, 12.5, -3.25, 1e3) as a double; edge spaces are ignored."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_SHAPE), F.trim(c).try_cast("double"))


def parse_money(col, strip: str = MONEY_STRIP) -> Column:
    """Removes every rupee sign and comma, then reads the rest as a number."""
    return parse_number(F.translate(_c(col), strip, ""))


def trim_text(col) -> Column:
    """Removes leading and trailing space characters only; tabs and NBSP stay."""
    return F.trim(_c(col))


def normalize_text(col) -> Column:
    """Trims spaces at both ends, then lower-cases."""
    return F.lower(F.trim(_c(col)))
