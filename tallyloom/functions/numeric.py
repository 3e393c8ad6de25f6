"""Column expressions for missing values, numeric parsing and simple derived metrics."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    nanvl,
    replace,
    rint,
    try_divide,
    when,
)

from tallyloom.frames import ColumnLike, column, quoted
from tallyloom.functions.text import strip

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Computed values that agree to this many decimal places rank as ties, and smaller magnitudes are
# reported as 0, so results do not depend on floating-point summation order.
TIE_DECIMALS = 9
EPSILON = 1e-9


def finite_or_null(col: ColumnLike) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = column(col).cast("double")
    return when(F.abs(value) < math.inf, value)


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true if every named column is finite, otherwise false."""
    abs_exprs = ", ".join(
        f"coalesce(abs(double({quoted(name)})), double('nan'))" for name in col_names
    )
    return expr(f"array_max(array({abs_exprs})) < double('inf')")


def nan_to_null(col: ColumnLike) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return nanvl(column(col), lit(None).cast("double"))


def snap_to_zero(col: ColumnLike, tolerance: float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress rounding error."""
    value = column(col)
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_for_ranking(col: ColumnLike) -> Column:
    """Round to ``TIE_DECIMALS`` places, the precision at which computed values are ranked."""
    return F.round(column(col), TIE_DECIMALS)


def round_half_even(col: ColumnLike, places: int) -> Column:
    """Round half to even, treating values within floating-point error of the midpoint as ties."""
    scaled = column(col) * 10.0**places
    midpoint = floor(scaled) + 0.5
    return (
        rint(
            when(
                F.abs(scaled - midpoint) <= EPSILON * 10**places, midpoint
            ).otherwise(scaled)
        )
        / 10.0**places
        + 0.0
    )


def share(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return ``part / whole``, or 0 if ``whole`` is zero or either input is null."""
    return coalesce(try_divide(column(part), column(whole)), lit(0.0))


def parse_integer(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse an integer from an optional sign and digits; return null on invalid input or overflow."""
    stripped = strip(text)
    return when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast(data_type))


def parse_decimal(text: ColumnLike, marks: str = ".") -> Column:
    """Parse an optionally signed number with any of ``marks`` as the decimal separator; return null if invalid.

    Unlike a cast, this rejects ``nan``, ``1d`` and ``1e3``.
    """
    pattern = rf"\A[+-]?[0-9]+(?:[{re.escape(marks)}][0-9]+)?\z"
    stripped = strip(text)
    normalized = replace(stripped, lit(","), lit(".")) if "," in marks else stripped
    return when(stripped.rlike(pattern), normalized.try_cast("double"))


def indicator(col: ColumnLike, positive_value: object) -> Column:
    """Return 1 if the value equals ``positive_value`` and 0 for anything else, including null."""
    return column(col).eqNullSafe(positive_value).cast("int")


def linear_combination(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return the weighted sum of the named columns plus an intercept."""
    terms = (column(name) * float(weight) for name, weight in weights.items())
    return sum(terms, lit(float(intercept)))


def celsius_to_fahrenheit(celsius: ColumnLike) -> Column:
    """Convert Celsius to Fahrenheit, returning null for non-finite values."""
    return finite_or_null(celsius) * 9 / 5 + 32
