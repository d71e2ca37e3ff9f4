"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns that identify a product everywhere in the warehouse.
PRODUCT_KEY = ["brand", "description", "size"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove ASCII spaces (U+0020) at both ends; tabs and no-break spaces stay."""
    return F.btrim(col(c), F.lit(" "))


def valid_sale() -> Column:
    """A till line counts when it has an amount and a positive quantity.

    Returns, voids (quantity <= 0) and lines without quantity drop out; zero or
    negative amounts stay.
    """
    return F.col("sales_dollars").isNotNull() & (F.col("sales_quantity") > 0)


def valid_purchase() -> Column:
    """A purchase line counts when it has a cost and a positive quantity."""
    return F.col("dollars").isNotNull() & (F.col("quantity") > 0)


def product_columns() -> list[Column]:
    """(brand, description without outer spaces, size) as selected columns."""
    return [F.col("brand"), strip_spaces("description").alias("description"), F.col("size")]


def round_half_away(c: str | Column, places: int) -> Column:
    """Round a decimal to `places`, halves away from zero (ROUND_HALF_UP)."""
    return F.round(col(c), places)


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """Mean as an exact decimal quotient, NULL when there is nothing to average.

    Spark's decimal ``avg`` keeps only four extra digits before rounding, which
    can flip a rounded cent; dividing the exact sum by the count keeps 18.
    """
    return F.try_divide(col(total), col(count).cast("decimal(20,0)"))


def day_of_week_sunday0(d: str | Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(col(d)) - 1


def week_start_monday(d: str | Column) -> Column:
    """The Monday on or before the date."""
    d = col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_week_year(d: str | Column) -> Column:
    """ISO-8601 week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start_monday(d), 3))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def _unscaled(c: Column, scale: int) -> Column:
    """A decimal with at most `scale` fraction digits as an exact integer count of 10**-scale."""
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def exact_percent(
    numerator: str | Column, num_scale: int, denominator: str | Column, den_scale: int, places: int = 2
) -> Column:
    """numerator / denominator * 100 to `places` places, halves away from zero, exactly.

    Spark's decimal division keeps a bounded number of fraction digits (as few
    as 6 for wide sums), and rounding that quotient again can move a half-cent.
    Here the quotient is computed in whole units of the last place by integer division,
    so the result is exact for any magnitude.  `num_scale` and `den_scale` are
    the decimal scales of the inputs.  NULL when either input is NULL; the
    caller guards a non-positive denominator.
    """
    n = _unscaled(col(numerator), num_scale) * F.lit(10 ** (2 + places + den_scale - num_scale))
    d = _unscaled(col(denominator), den_scale)
    magnitude = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    units = F.when(n < 0, -magnitude).otherwise(magnitude)
    return units.cast("decimal(38,0)") / F.lit(10**places)
