"""Column expressions: each takes and returns a Column and uses only built-in functions."""

from quarry.functions.dates import parse_long, parse_year_month
from quarry.functions.numbers import format_brl, format_grouped, parse_decimal_comma
from quarry.functions.text import (
    MISSING, blank_to_null, fill_blank, fold_accents, java_trim, keep_digits,
    normalize_email, normalize_text,
)

__all__ = [
    "MISSING", "blank_to_null", "fill_blank", "fold_accents", "format_brl", "format_grouped",
    "java_trim", "keep_digits", "normalize_email", "normalize_text", "parse_decimal_comma",
    "parse_long", "parse_year_month",
]
