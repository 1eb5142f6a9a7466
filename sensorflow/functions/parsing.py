"""Strict text-to-number conversion for untyped landed rows.

``try_cast`` alone is too lenient for declared types (it accepts, e.g.,
'1.5' for an integer in some modes, or locale-specific forms), so the text
is first matched against the accepted notation and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Plain or exponent decimal notation with '.' as separator and an optional sign.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Special values a double may be written as.
SPECIAL_DOUBLES = ("NaN", "Infinity", "+Infinity", "-Infinity")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text) -> Column:
    """Integer text (spaces trimmed) within the 64-bit range, else null."""
    t = F.trim(_col(text))
    return F.when(F.regexp_like(t, F.lit(INTEGER_TEXT)), t.try_cast("bigint"))


def strict_double(text) -> Column:
    """Decimal or exponent text (spaces trimmed), or NaN / +-Infinity, else null."""
    t = F.trim(_col(text))
    ok = F.regexp_like(t, F.lit(DECIMAL_TEXT)) | t.isin(*SPECIAL_DOUBLES)
    return F.when(ok, t.try_cast("double"))
