"""Column expressions for output relative to nominal power."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

# Thresholds as fractions of nominal power: near-full output and maximum plausible output.
FULL_POWER_RATIO = 0.8
OVER_CAPACITY_RATIO = 1.2


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null, and normalize negative zero to zero."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value + 0.0)


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def is_low(value: ColumnOrName, nominal: ColumnOrName, ratio: float) -> Column:
    """Check whether output is strictly below ``ratio`` times nominal; null if either is null."""
    return as_column(value) < float(ratio) * as_column(nominal)


def is_running(value: ColumnOrName, nominal: ColumnOrName, ratio: float) -> Column:
    """Check whether output is neither low nor implausibly high; null if it or nominal is null."""
    nominal = as_column(nominal)
    return as_column(value).between(
        float(ratio) * nominal, OVER_CAPACITY_RATIO * nominal
    )


def pct_of_nominal(value: ColumnOrName, nominal: ColumnOrName) -> Column:
    """Return output as a percentage of nominal, unclamped; null if nominal is null or zero."""
    return F.try_divide(100.0 * as_column(value), nominal) + 0.0


def load_factor(output: ColumnOrName, nominal: ColumnOrName) -> Column:
    """Return total output as a percentage of total nominal; 0 if either is null or nominal <= 0."""
    percentage = F.when(as_column(nominal) > 0, pct_of_nominal(output, nominal))
    return F.coalesce(percentage, F.lit(0.0))
