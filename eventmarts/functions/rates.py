"""Percentages as the marts and reports define them.

Spark's ``round`` rounds halves away from zero. The order of operations is
part of the definition: the funnel divides first, the coverage and share
reports multiply first, and the two can differ in the last digit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    return F.round(x, 2)


def pct_divide_first(num: Column, den: Column) -> Column:
    """round((num / den) * 100, 2); NULL when den is NULL or 0."""
    return F.round(F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0), 2)


def pct_multiply_first(num: Column, den: Column) -> Column:
    """round(num * 100 / den, 2); NULL when den is NULL or 0."""
    return F.round(F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")), 2)
