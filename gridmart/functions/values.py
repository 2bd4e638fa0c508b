"""Column expressions for cleaning text-typed values.

Everything here builds a ``Column`` from built-in Spark functions, so the
work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" in delivered files: empty, NA, NaN and nan (exact, case-sensitive).
NULL_TOKENS = ("", "NA", "NaN", "nan")

# A decimal number: optional sign, digits with an optional decimal point, optional exponent.
_NUMBER_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# The same number, optionally surrounded by white space (accepted when staging values).
NUMBER_PATTERN = r"^\s*" + _NUMBER_BODY + r"\s*$"
# Strict forms used when inferring a column type: no white space allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = "^" + _NUMBER_BODY + r"\z"


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens``; the value otherwise."""
    return F.when(~c.isin(*tokens), c)


# White space a delivered number may be padded with.
_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.trim(c, F.lit(_SPACE))


def parse_number(c: Column, tokens=NULL_TOKENS) -> Column:
    """Parse delivered text as a double; anything that is not a plain number is NULL.

    Thousands separators, words and stray characters give NULL instead of an error.
    Equivalent to matching ``NUMBER_PATTERN`` and casting, but cheaper: after the
    padding is stripped, the text may hold only digits, signs, a point and an
    exponent letter, and the cast (whose grammar over those characters is exactly
    the pattern's) must succeed. Missing-value texts that could look like numbers
    are removed first; the usual ones (``NA``, ``NaN``, ``nan``, empty) never pass.
    """
    if any(t.strip(" \t\n\r\f\v+-.eE0123456789") == "" and t.strip() != "" for t in tokens):
        c = null_if_token(c, tokens)
    v = strip_space(c)
    plain = F.translate(v, "0123456789+-.eE", "") == F.lit("")
    return F.when(plain, v.try_cast("double"))


def parse_whole_number(c: Column, tokens=NULL_TOKENS) -> Column:
    """Parse text as a number and round it to an int, halves away from zero.

    ``'2019.0'`` gives 2019; values outside the int range give NULL.
    """
    return F.round(parse_number(c, tokens), 0).try_cast("int")


def round_half_away(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Scales, rounds to a whole number and scales back, so a value such as 1.005,
    stored as slightly less than 1.005, rounds to 1.0 as plain float arithmetic does.
    """
    scale = float(10**digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` when both are positive, else NULL (never zero, negative or infinite)."""
    return F.when((num > 0) & (den > 0), num / den)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is zero or NULL."""
    return F.try_divide(F.lit(100.0) * part, whole)
