"""Number parsing, rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,4)"
PRICE = "decimal(18,6)"
SUM_MONEY = "decimal(28,2)"
SUM_QUANTITY = "decimal(28,4)"
WIDE_MONEY = "decimal(38,2)"
# Quantities are widened to this before multiplying by a price, so the product keeps
# every digit (19 + 18 + 1 = 38) and rounding to cents happens exactly once.
EXACT_QUANTITY = "decimal(19,4)"
_PROBE = "decimal(38,12)"


def without_commas(c: Column) -> Column:
    return F.regexp_replace(c, ",", "")


def is_number(c: Column) -> Column:
    """True if ``c`` reads as a finite decimal number (NaN, infinity and '1d' do not)."""
    return c.try_cast(_PROBE).isNotNull()


def to_number(c: Column, spark_type: str) -> Column:
    """Read ``c`` as ``spark_type``; null when unreadable, non-finite or out of range."""
    if spark_type == "double":
        return F.when(is_number(c), c.try_cast("double"))
    if spark_type in ("bigint", "int", "long"):
        return c.try_cast(_PROBE).try_cast(spark_type)
    return c.try_cast(spark_type)


def is_positive_number(c: Column) -> Column:
    """A finite number above 0, written without thousands commas."""
    return is_number(c) & (c.try_cast("double") > 0)



def divided(num: Column, den: Column) -> Column:
    """num / den with 16 decimal places; null when den is 0 or null.

    Spark keeps only 6 places when it divides wide decimals, and a later half-up
    rounding could then round twice. Sides of 18 or fewer integer digits are narrowed
    first, which leaves room for the places; larger ones keep Spark's own result.
    """
    narrow = F.try_divide(num.try_cast("decimal(22,4)"), den.try_cast("decimal(22,4)"))
    return F.coalesce(narrow, F.try_divide(num, den).try_cast("decimal(38,16)"))


def ratio(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """num / den; ``default`` (null when None) when den is 0 or null."""
    q = divided(num, den)
    if default is None:
        return F.when(den != 0, q)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.when(den != 0, q), dflt)


def pct_of_abs(num: Column, den: Column, dp: int | None = 4, default: float | None = None) -> Column:
    """num / abs(den) × 100 as a double, half-up to ``dp`` places when given.

    The division runs in decimal arithmetic, so the half-up rounding sees exact digits.
    """
    q = divided(num * F.lit(100), F.abs(den))
    if dp is not None:
        q = F.round(q, dp)
    q = F.when(den != 0, q.cast("double"))
    if default is not None:
        q = F.coalesce(q, F.lit(float(default)))
    return q


def money(c: Column, spark_type: str = SUM_MONEY) -> Column:
    """Round to cents half-up and fix the money type."""
    return F.round(c, 2).cast(spark_type)


def mean(c: Column | str) -> Column:
    """Mean of the non-null values as exact decimal division (12 places) before any rounding.

    Spark's ``avg`` on decimals rounds at 4 extra places, which a later half-up
    rounding can turn into a double rounding.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)"))


def sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; null when no row qualifies."""
    return F.sum(F.when(cond, value))
