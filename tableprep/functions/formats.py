"""Display formats of the reports, in en-US style.

Rounding is half away from zero (``round``) before ``format_number`` inserts the commas, so
0.78125 is shown as 0.7813. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    return F.round(_col(c), digits)


def format_count(c: Column | str) -> Column:
    """A whole number with thousands commas: 1234567 -> '1,234,567', 2.5 -> '3'."""
    return F.format_number(round_half_away(c, 0), 0)


def format_currency(c: Column | str) -> Column:
    """Whole dollars: 1200 -> '$1,200', 0 -> '$0', -1234 -> '($1,234)'."""
    rounded = round_half_away(c, 0)
    body = F.concat(F.lit("$"), F.format_number(F.abs(rounded), 0))
    return F.when(rounded < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)


def format_percent(c: Column | str, digits: int = 4) -> Column:
    """A percentage with fixed decimals: 66.666666 -> '66.6667%'."""
    return F.concat(F.format_number(round_half_away(c, digits), digits), F.lit("%"))


def month_name(c: Column | str) -> Column:
    """Full English month name of a date: 'January'."""
    return F.date_format(_col(c), "MMMM")
