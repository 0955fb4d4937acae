"""Exact summation and rounding of decimal amounts, independent of row order.

Amounts are stored as doubles, so a plain sum varies with row order and a mean of exactly 1.005 may
round to 1.00 or 1.01. This module treats each amount as the decimal given by its string
representation, and rounds half away from zero.

Nearly all amounts are an integer number of millionths, which can be safely added and divided as
doubles. The others take a slow path through Spark decimals with a scale of 23, which preserves
every digit of a double from 1e-6 upwards. Values that a decimal cannot represent, such as NaN, fall
back to floating point.

A *tally* is an accumulator holding the exact sum and the count of a column's non-null values.
Accumulators can be persisted and merged, so a mart can be built from monthly partial aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# `rest` is the residual beyond the sixth decimal place, in units of 1e-18.
SUM_ACCUMULATOR_TYPE = (
    "struct<whole: double, millionths: double, rest: double, n: bigint>"
)


def millionths(amount: str) -> str:
    """Return SQL that scales an amount to integer millionths; exact unless it `needs_decimals`."""
    return f"rint(({amount}) * 1e6)"


def needs_decimals(*amounts: str) -> str:
    """Return SQL testing if any amount has over six decimal places or is too large for doubles."""
    conditions = (
        f"{millionths(amount)} / 1e6 != {amount} OR abs({amount}) > 1e4"
        for amount in amounts
    )
    return f"({' OR '.join(conditions)})"


def as_decimal(amount: str) -> str:
    """Return SQL that casts an amount to its printed decimal value; null from 1e10 upwards."""
    return f"try_cast({amount} AS DECIMAL(33, 23))"


def exact_sum(terms: Sequence[str]) -> Column:
    """Return the double nearest to the decimal sum of up to six amounts, so 0.1 + 0.2 is 0.3."""
    float_sum = " + ".join(terms)
    decimal_sum = f"coalesce(double({' + '.join(map(as_decimal, terms))}), {float_sum})"
    return expr(
        f"if({needs_decimals(*terms)}, {decimal_sum}, {millionths(float_sum)} / 1e6)"
    )


def _integer_quotient(numerator: str, denominator: str, places: int, times: int) -> str:
    """Return SQL for a rounded quotient of integers. Dividing once keeps tie detection exact."""
    scaled = f"try_divide(({numerator}) * {times * 10**places}D, {denominator})"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return f"if({is_tie}, {scaled} + signum({scaled}) * 0.5D, rint({scaled})) / 1e{places} + 0D"


def _decimal_quotient(
    numerator: str, denominator: str, estimate: str, places: int, times: int
) -> str:
    """Return SQL for a rounded quotient of decimals, falling back to `estimate`.

    Truncating the quotient after one extra digit is exact, and that digit determines the rounding.
    """
    truncated = (
        f"({numerator} * {times}BD) div nullif({denominator} * 1e-{places + 1}BD, 0)"
    )
    exact = (
        f"if(abs({estimate}) * {times} < 1e{17 - places}, round({truncated}, -1), NULL)"
    )
    return f"coalesce({exact} div 10 / 1e{places}, round({estimate} * {times}, {places})) + 0D"


def rounded_quotient(
    numerator: str, denominator: str, places: int, times: int = 1
) -> Column:
    """Round `times * numerator / denominator` for integer inputs; null on division by zero."""
    return expr(_integer_quotient(numerator, denominator, places, times))


def rounded_ratio(
    numerator: str, denominator: str, places: int, times: int = 1
) -> Column:
    """Compute the equivalent of `rounded_quotient` for two decimal amounts."""
    estimate = f"try_divide({numerator}, {denominator})"
    slow_path = _decimal_quotient(
        *map(as_decimal, (numerator, denominator)), estimate, places, times
    )
    fast_path = _integer_quotient(
        millionths(numerator), millionths(denominator), places, times
    )
    return expr(
        f"if({needs_decimals(numerator, denominator)}, {slow_path}, {fast_path})"
    )


def tally(column: str) -> Column:
    """Aggregate an amount column into a sum accumulator of the same name."""
    whole = f"rint({column})"
    fraction = millionths(f"nanvl({column} - rint({column}), 0D)")
    exact_fraction = (
        f"try_cast({column} AS DECIMAL(37, 23)) - try_cast({whole} AS DECIMAL(14))"
    )
    residual = f"CAST({exact_fraction} AS DECIMAL(24, 23)) * 1000000BD - CAST({fraction} AS DECIMAL(7))"
    scaled_residual = f"double(CAST({residual} AS DECIMAL(23, 17)) * 1000000000000BD)"
    return expr(
        f"struct(sum({whole}) AS whole, sum({fraction}) AS millionths,"
        f" sum(if({needs_decimals(column)}, {scaled_residual}, NULL)) AS rest,"
        f" count({column}) AS n) AS {column}"
    )


def merge_tallies(column: str) -> Column:
    """Merge a column of sum accumulators into one accumulator of the same name."""
    sums = (
        f"sum({column}.{field}) AS {field}"
        for field in ("whole", "millionths", "rest", "n")
    )
    return expr(f"struct({', '.join(sums)}) AS {column}")


def _decimal_sum_sql(accumulator_col: str) -> str:
    # Multiplying decimals this wide would lose precision, so rescale the residual as a string.
    residual = (
        f"string(CAST(coalesce({accumulator_col}.rest, 0) AS DECIMAL(33))) || 'e-18'"
    )
    return f"""try_cast(
        try_cast({accumulator_col}.whole AS DECIMAL(15))
        + CAST({accumulator_col}.millionths AS DECIMAL(17)) * 1e-6BD
        + CAST({residual} AS DECIMAL(33, 18))
        AS DECIMAL(33, 18))"""


def _approx_sum_sql(accumulator_col: str) -> str:
    residual = f"coalesce({accumulator_col}.rest, 0) / 1e18"
    return (
        f"({accumulator_col}.whole + {accumulator_col}.millionths / 1e6 + {residual})"
    )


def rounded_sum(accumulator_col: str, places: int) -> Column:
    """Return the rounded sum of an accumulator, or null if it is empty."""
    exact = _decimal_sum_sql(accumulator_col)
    estimate = _approx_sum_sql(accumulator_col)
    return expr(f"coalesce(double(round({exact}, {places})), {estimate})")


def rounded_mean(accumulator_col: str, places: int) -> Column:
    """Return the rounded mean of an accumulator, or null if it is empty."""
    count = f"{accumulator_col}.n"
    estimate = f"try_divide({_approx_sum_sql(accumulator_col)}, {count})"
    return expr(
        _decimal_quotient(_decimal_sum_sql(accumulator_col), count, estimate, places, 1)
    )


def rounded_ratio_of_sums(
    numerator: str, denominator: str, places: int, times: int = 1
) -> Column:
    """Compute the equivalent of `rounded_quotient` for the sums in two accumulators."""
    estimate = (
        f"try_divide({_approx_sum_sql(numerator)}, {_approx_sum_sql(denominator)})"
    )
    totals = _decimal_sum_sql(numerator), _decimal_sum_sql(denominator)
    return expr(_decimal_quotient(*totals, estimate, places, times))
