"""Times of day held as 'HH:mm:ss' text, as the member export writes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day: hour 00-23, minute and second 00-59, nothing else around it
# (\z is the very end of the text; $ would also accept a trailing newline).
TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_of_day(c: Column | str) -> tuple[Column, Column]:
    """(hour, minute) as ints; both NULL for NULL, blank or malformed text."""
    text = _col(c)
    valid = text.rlike(TIME_PATTERN)
    hour = F.when(valid, F.substring(text, 1, 2).cast("int"))
    minute = F.when(valid, F.substring(text, 4, 2).cast("int"))
    return hour, minute


def format_hhmm(c: Column | str) -> Column:
    """'HH:mm' with the seconds dropped; NULL for NULL, blank or malformed text."""
    text = _col(c)
    return F.when(text.rlike(TIME_PATTERN), F.substring(text, 1, 5))


def hour_bin(c: Column | str) -> Column:
    """Hour bin 1..24: the nearest hour plus one, wrapped, so 08:05 is 9, 22:30 is 24, 23:30 is 1."""
    hour, minute = parse_time_of_day(c)
    return (hour + F.when(minute >= 30, 1).otherwise(0)) % 24 + 1
