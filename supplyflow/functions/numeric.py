"""Numeric column expressions shared by the marts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sums are exact for values of up to 10 decimals; what the raw tables hold has at most 2.
EXACT_TYPE = DecimalType(38, 10)
# The product of two of these is a decimal(37, 14), so it loses no digit.
FACTOR_TYPE = DecimalType(18, 7)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double half away from zero at ``places`` decimals.

    The value is scaled first and rounded to an integer, so the result is the
    same as scaling, rounding and unscaling in plain double arithmetic. Spark's
    two-argument ``round`` rounds the shortest decimal text of the double
    instead, which disagrees on products such as distance x cost.
    """
    factor = float(10**places)
    return F.round(col_(c) * F.lit(factor), 0) / F.lit(factor)


def is_finite(c: Column | str) -> Column:
    c = col_(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column that does not depend on partitioning or order.

    Values are summed as decimals and cast back to double once, so the result
    is the double nearest to the exact sum. If any value is NaN or infinite the
    IEEE double sum is returned, so NaN still propagates. Nulls are skipped and
    an all-null group gives null, like ``sum``.
    """
    c = col_(c)
    nonfinite = F.max(F.when(c.isNotNull(), ~is_finite(c)))
    return F.when(nonfinite, F.sum(c)).otherwise(
        F.sum(F.when(is_finite(c), c).cast(EXACT_TYPE)).cast("double")
    )


def rounded_sum_of_products(a: Column | str, b: Column | str, places: int) -> Column:
    """Exact sum of ``a * b`` for two decimal-valued double columns, rounded half
    away from zero before it becomes a double."""
    a, b = col_(a), col_(b)
    finite = is_finite(a) & is_finite(b)
    nonfinite = F.max(F.when(a.isNotNull() & b.isNotNull(), ~finite))
    product = F.when(finite, a).cast(FACTOR_TYPE) * F.when(finite, b).cast(FACTOR_TYPE)
    return F.when(nonfinite, F.sum(a * b)).otherwise(F.round(F.sum(product), places).cast("double"))


def rounded_product(a: Column | str, b: Column | str, places: int) -> Column:
    """``a * b`` of two decimal-valued doubles, rounded half away from zero.

    The product is formed and rounded as a decimal, so a tie such as
    1.1 x 2.05 = 2.255 is seen as one. Factors that do not fit (NaN, infinite,
    or 10^11 and more) are multiplied as doubles.
    """
    a, b = col_(a), col_(b)
    exact = F.round(a.try_cast(FACTOR_TYPE) * b.try_cast(FACTOR_TYPE), places).cast("double")
    return F.coalesce(exact, round_half_away(a * b, places))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` that is null when the divisor is zero or null.

    ``try_divide`` keeps ANSI mode from raising on a zero divisor.
    """
    num, den = col_(num), col_(den)
    return F.when(den != F.lit(0), F.try_divide(num, den))


def percent(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero; null on a zero divisor."""
    return round_half_away(safe_ratio(num, den) * F.lit(100.0), places)
