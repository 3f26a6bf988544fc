"""Column expressions for validating array vectors and computing grade statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def is_nonzero(vector: Column | str) -> Column:
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def is_valid_vector(vector: Column | str, size: int) -> Column:
    """Check whether the array has exactly `size` elements, none of them null, NaN or infinite."""
    # Searching for NaN also catches null elements, which make it return null. Unlike `forall`, this supports codegen.
    no_missing = ~array_contains(vector, lit(float("nan")).cast("float"))
    is_finite = (array_max(vector) < float("inf")) & (array_min(vector) > float("-inf"))
    return coalesce((array_size(vector) == size) & no_missing & is_finite, lit(False))


def sample_stddev(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation: null for one value, exactly 0 for several equal values."""
    stddev = stddev_samp(value)
    return when(stddev.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        stddev
    )


def weighted_kappa(col_a: str, col_b: str) -> Column:
    """Aggregate two non-null grade columns to their quadratic weighted kappa; null if all grades are equal."""
    a = col(col_a).cast("double")
    b = col(col_b).cast("double")
    # The mean squared difference over all (a, b) pairs can be derived from the columns' moments.
    expected_mse = var_pop(a) + var_pop(b) + avg(a - b) ** 2
    grades_vary = F.min(least(a, b)) < F.max(greatest(a, b))
    return when(grades_vary, 1 - try_divide(avg((a - b) ** 2), expected_mse))


def z_score(value_col: str, mean_col: str, stddev_col: str) -> Column:
    """Compute (value - mean) / stddev: null if the mean is null, and 0 if stddev is 0 or undefined."""
    scaled = try_divide(col(value_col) - col(mean_col), stddev_col)
    return when(col(mean_col).isNotNull(), coalesce(scaled, lit(0.0)))
