"""Order-independent sums of monetary amounts.

Floating-point sums depend on the order of addition, and retracting an amount leaves a rounding error,
so amounts are summed as decimals. To keep decimal overflow from failing a job, a total has two parts:
``exact`` (a decimal) and ``vast`` (a double for oversized amounts). They are combined only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

DECIMAL_TYPE = "decimal(38,10)"

# The sum of ten billion amounts below this limit still fits in the 28 integer digits of DECIMAL_TYPE.
_DECIMAL_LIMIT = 1e18


def exceeds_decimal_limit(amount: Column) -> Column:
    """Return whether an amount is too large to be summed as a decimal."""
    return F.abs(amount) >= _DECIMAL_LIMIT


def exact_part(amount: Column) -> Column:
    """Return the amount as a decimal, or 0 if it is null or too large to be summed as one."""
    return (
        when(~exceeds_decimal_limit(amount), amount).otherwise(0.0).cast(DECIMAL_TYPE)
    )


def vast_part(amount: Column) -> Column:
    """Return the amount if it is too large to be summed as a decimal, otherwise 0."""
    return when(exceeds_decimal_limit(amount), amount).otherwise(0.0)


def rounded_total(decimal_sum: Column, overflow_sum: Column) -> Column:
    """Combine the two partial sums into a double rounded to two decimal places."""
    return F.round(decimal_sum, 2).cast("double") + overflow_sum


def sum_amounts(amount: Column) -> Column:
    """Aggregate amounts into a total rounded to two decimal places, treating nulls as 0."""
    return rounded_total(F.sum(exact_part(amount)), F.sum(vast_part(amount)))
