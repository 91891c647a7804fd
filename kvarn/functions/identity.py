"""Swedish personal-number rules: gender class, birth year and the number as digits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rtrim_spaces(col: Column) -> Column:
    return F.regexp_replace(col, " +$", "")


def gender_class(personal_no: Column, even: str = "Female", odd: str = "Male") -> Column:
    """Class from the second-last character: even digit -> ``even``, odd digit -> ``odd``.

    Trailing spaces are ignored.  A non-digit, a text shorter than two characters
    or a null gives null.
    """
    text = _rtrim_spaces(personal_no)
    ch = F.when(F.length(text) >= 2, F.substring(text, -2, 1))
    digit = F.when(ch.rlike("^[0-9]$"), ch.cast("int"))
    return F.when(digit % 2 == 0, F.lit(even)).when(digit % 2 == 1, F.lit(odd))


def birth_year(personal_no: Column, as_of: dt.date) -> Column:
    """Birth year from a personal number with four or two year digits.

    Twelve or more characters (trailing spaces removed): the first four.  Fewer:
    the first two ``yy`` give ``19yy`` when ``yy`` exceeds the two-digit year of
    ``as_of``, else ``20yy``.  A part that is not all digits gives null.
    """
    text = _rtrim_spaces(personal_no)
    four = F.substring(text, 1, 4)
    two = F.substring(text, 1, 2)
    yy_now = as_of.year % 100
    long_form = F.when(four.rlike("^[0-9]{4}$"), four.cast("int"))
    two_int = F.when(two.rlike("^[0-9]{2}$"), two.cast("int"))
    short_form = F.when(two_int > yy_now, two_int + 1900).otherwise(two_int + 2000)
    return F.when(F.length(text) >= 12, long_form).otherwise(short_form)


def number_digits(personal_no: Column) -> Column:
    """Personal number as an integer after trimming spaces and deleting '-' and '+'.

    Only 1 to 18 ASCII digits convert; anything else (junk, empty, null) is null.
    """
    cleaned = F.regexp_replace(F.trim(personal_no), "[-+]", "")
    return F.when(cleaned.rlike("^[0-9]{1,18}$"), cleaned.cast("bigint"))


def years_between(date_col: Column, as_of: dt.date) -> Column:
    """Calendar-year boundaries crossed between a date and ``as_of`` (2020-12-31 to 2021-01-01 is 1)."""
    return (F.lit(as_of.year) - F.year(date_col)).cast("int")
