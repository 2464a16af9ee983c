"""Column -> Column functions: parsing, normalising, keys, batch ids and draws."""

from starloom.functions.parsing import (
    is_real_date_text,
    normalize_text,
    parse_date,
    parse_int,
    parse_money,
    parse_number,
    trim_text,
)
from starloom.functions.synth import draw, line_total, messy_date, messy_price, sometimes_null

__all__ = [
    "is_real_date_text", "normalize_text", "parse_date", "parse_int", "parse_money",
    "parse_number", "trim_text",
    "draw", "line_total", "messy_date", "messy_price", "sometimes_null",
]
