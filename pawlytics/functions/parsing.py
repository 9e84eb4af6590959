"""Tolerant parsers for the loosely typed text columns of a sale record.

Every parser is a built-in column expression (it runs inside whole-stage
codegen) and turns text that does not follow its rule into NULL instead of
failing the job. The rules are deliberately stricter than Spark's own casts:
``'1.5'`` is not an integer, ``'1.5d'`` is not a double and ``' 1/2/2021'``
is not a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and ASCII digits, surrounded by optional spaces.
INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Double text: decimal or exponent notation, or NaN / Infinity, with optional spaces.
DOUBLE_PATTERN = (
    r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:nan)|[+-]?(?i:inf|infinity)) *\z"
)
# Date text: month/day/four-digit year, month and day of one or two digits.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Integer value of the text, or NULL when it is not a whole number in int range."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Double value of decimal or exponent text (NaN and Infinity accepted), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), F.trim(c).try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """Date of ``month/day/yyyy`` text that names a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty (no trimming)."""
    c = _col(c)
    return c.isNull() | (c == "")


def non_blank(c: Column | str) -> Column:
    """True when the text is neither NULL nor empty (no trimming)."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, each NULL taken as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def unknown_if_null(c: Column | str, label: str = "Unknown") -> Column:
    """Shows NULL as a label after grouping; empty text stays empty."""
    return F.coalesce(_col(c), F.lit(label))
