"""Solve for the interest rate at which equal monthly instalments repay a principal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    expm1,
    greatest,
    lit,
    log,
    when,
)

from loanlens.functions.numbers import ColumnOrName, as_column

# Enough for twelve correct digits with up to 600 instalments of any size.
_NEWTON_STEPS = 8


def monthly_factor(
    principal: ColumnOrName, payment: ColumnOrName, months: ColumnOrName
) -> Column:
    """Return g such that ``payment / g ** k``, for k from 1 to ``months``, sums to the principal.

    With x = ln g, the log of the sum of ``exp(-k x)`` is decreasing and convex, so Newton's method
    converges to the root from any lower bound without overshooting.
    """
    target = log(as_column(principal) / as_column(payment))
    n = as_column(months).cast("double")

    def newton_step(x: Column, _: Column) -> Column:
        log_sum = log(-expm1(-n * x) / expm1(x))
        neg_derivative = -1 / expm1(-x) - n / expm1(n * x)
        # The closed forms are 0 / 0 at x = 0 and lose precision nearby, so use a Taylor series.
        series = log(n) - x * (n + 1) / 2 + x * x * (n * n - 1) / 24
        near_zero = F.abs(n * x) < 1e-5
        return x + when(near_zero, 2 * (series - target) / (n + 1)).otherwise(
            (log_sum - target) / neg_derivative
        )

    # The sum is at least its first term, its last term, and n times its terms' geometric mean.
    lower_bound = greatest(-target, -target / n, 2 * (log(n) - target) / (n + 1))
    return exp(aggregate(array_repeat(lit(0), _NEWTON_STEPS), lower_bound, newton_step))
