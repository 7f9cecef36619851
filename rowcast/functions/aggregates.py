"""Aggregate expressions that return null instead of raising when a statistic is undefined.

Constant columns are detected by comparing min and max. Variance is unreliable for this because
floating-point error can leave a tiny positive value when partial aggregates are merged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rowcast.functions.values import quoted


def correlation_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two non-null inputs; null if either is constant."""
    raw_corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    corr = "1D" if x == y else clamp_correlation_sql(raw_corr)
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), {corr}, NULL)"


def clamp_correlation_sql(value: str) -> str:
    """Build SQL that clamps a correlation to [-1, 1] to correct rounding error, preserving null."""
    return f"({value}) / greatest(abs({value}), 1D)"


def rmse(label: str, prediction: str) -> Column:
    """Compute the root mean squared error."""
    return expr(f"sqrt({_mean_squared_error(label, prediction)})")


def r_squared(label: str, prediction: str) -> Column:
    """Compute the coefficient of determination (R-squared); null if the label is constant."""
    y = quoted(label)
    unexplained_ratio = (
        f"try_divide({_mean_squared_error(label, prediction)}, var_pop({y}))"
    )
    return expr(f"if(min({y}) < max({y}), 1 - {unexplained_ratio}, NULL)")


def bounded_mean_sql(value: str) -> str:
    """Build SQL for the mean, clamped to [min, max] so that it is exact for a constant column."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def exact_variance_sql(value: str, aggregate: str = "var_pop") -> str:
    """Build SQL for a variance or standard deviation that is exactly 0 for a constant column."""
    return f"{aggregate}({value}) * int(min({value}) < max({value}))"


def _mean_squared_error(label: str, prediction: str) -> str:
    return f"avg(pow(double({quoted(label)}) - {quoted(prediction)}, 2))"
