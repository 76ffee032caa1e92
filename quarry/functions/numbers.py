"""Amount parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# An amount after the decimal comma became a point: optional minus, digits, optionally a
# point with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def parse_decimal_comma(c: Column, thousands: str | None = None) -> Column:
    """Read an amount written with a decimal comma as ``decimal(18,2)``; NULL if unreadable.

    Without ``thousands`` every ``,`` becomes ``.``, so ``1.234,56`` turns into
    ``1.234.56`` and is unreadable. With ``thousands="."`` a value that holds a comma first
    loses every ``.``, so ``1.234,56`` reads as 1234.56; values without a comma are left as
    they are.
    """
    text = c
    if thousands:
        text = F.when(F.instr(c, ",") > 0, F.replace(c, F.lit(thousands), F.lit(""))).otherwise(c)
    pointed = F.replace(text, F.lit(","), F.lit("."))
    return F.when(pointed.rlike(AMOUNT_PATTERN), pointed.try_cast(MONEY))


def format_grouped(c: Column) -> Column:
    """Render with the pattern ``#,##0.###``: comma groups, up to three decimals.

    Rounding is half-even; trailing zeros and a bare point are dropped; NULL stays NULL.
    A decimal input is rendered from its exact value.
    """
    return F.call_function("format_number", c, F.lit("#,##0.###"))


def format_brl(c: Column) -> Column:
    """Render as Brazilian currency: ``R$ 1.234,50``; negatives as ``-R$ 12,00``.

    The value is rounded half-even to two decimals; NULL stays NULL.
    """
    rounded = F.bround(c.cast("decimal(38,4)"), 2)
    body = F.translate(F.call_function("format_number", F.abs(rounded), F.lit("#,##0.00")), ",.", ".,")
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, F.lit("R$ "), body))
