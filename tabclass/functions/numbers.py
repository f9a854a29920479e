"""Column expressions for reading numbers out of text and testing finiteness.

Everything here is a plain Spark SQL expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Spelled-out special values a delivery may carry, compared ignoring case.
NAN_TOKENS = ["nan"]
POS_INF_TOKENS = ["inf", "infinity"]
NEG_INF_TOKENS = ["-inf", "-infinity"]


def parse_number(text: Column, allow_special: bool = True) -> Column:
    """``text`` (already trimmed) as a double; null when it is null, empty or
    not a number. With ``allow_special`` the tokens NaN, Inf, Infinity, -Inf and
    -Infinity (any case) give NaN and the infinities: Spark's cast reads those
    spellings itself, so the pattern test only guards which texts are cast."""
    valid = is_number_token(text) if allow_special else text.rlike(NUMBER_PATTERN)
    return F.when(valid, text.try_cast("double"))


def is_number_token(text: Column) -> Column:
    """True when a non-empty trimmed field is a number or a special token."""
    low = F.lower(text)
    return text.rlike(NUMBER_PATTERN) | low.isin(*NAN_TOKENS, *POS_INF_TOKENS, *NEG_INF_TOKENS)


def is_present(c: Column) -> Column:
    """Not null and not NaN; infinities count as present."""
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: Column) -> Column:
    """Not null, not NaN and not infinite.

    Spark orders NaN above +Infinity, so the two range tests also reject NaN.
    """
    return (c > F.lit(float("-inf"))) & (c < F.lit(float("inf")))


def all_of(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
