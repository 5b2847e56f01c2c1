"""Column expressions that turn exported text into typed values; a bad value becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
# Thousands commas, percent signs, parentheses and words such as NA do not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Month/day/year with one- or two-digit month and day, or ISO year-month-day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# White space removed around numbers: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def parse_number(col: Column) -> Column:
    """Text to double; anything that is not a plain number is null."""
    text = strip_whitespace(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


# Digits in groups of three, as in 1,204.50.
GROUPED_NUMBER_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"


def recover_number(col: Column, percent: bool = False) -> Column:
    """The number behind text that parse_number can't read: one with thousands commas or, with
    percent, one directly followed by a percent sign. Null where the meaning isn't clear."""
    text = strip_whitespace(col)
    found = F.when(text.rlike(GROUPED_NUMBER_PATTERN), F.regexp_replace(text, ",", "").try_cast("double"))
    if percent:
        number = F.regexp_replace(text, "%$", "")
        plain = text.endswith("%") & number.rlike(NUMBER_PATTERN)
        found = F.coalesce(found, F.when(plain, number.try_cast("double") / 100))
    return found


def parse_date(col: Column) -> Column:
    """Text in M/D/YYYY or YYYY-MM-DD naming a real calendar date, else null."""
    return (
        F.when(col.rlike(US_DATE_PATTERN), F.try_to_date(col, "M/d/yyyy"))
        .when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))
    )


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from earlier to later (negative when later comes first), null if either is."""
    return F.datediff(later, earlier)
