"""Error metrics as aggregate expressions, usable over a whole table or per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accuracy metric names and the number of decimal places each is published with.
METRIC_DECIMALS = {
    "mae_kits": 3,
    "rmse_kits": 3,
    "mape_positive_months_percent": 3,
    "r2_all_rows": 4,
}


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error (MAE)."""
    return F.avg(F.abs(predicted - actual))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error (MSE)."""
    error = (predicted - actual).cast("double")
    return F.avg(error * error)


def root_mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error (RMSE), in kits."""
    return F.sqrt(mean_squared_error(actual, predicted))


def positive_percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the MAPE, in percent, over rows with positive demand, or null if there are none."""
    return 100 * F.avg(F.when(actual > 0, F.abs(predicted - actual) / actual))


def r_squared(actual: Column, predicted: Column) -> Column:
    """The share of variance explained. A constant target scores 1 if met exactly, else 0."""
    mse = mean_squared_error(actual, predicted)
    has_variance = F.min(actual) < F.max(actual)
    return F.when(has_variance, 1 - F.try_divide(mse, F.var_pop(actual))).otherwise(
        (mse == 0).cast("double")
    )


def accuracy_metrics(
    actual: Column, predicted: Column, *, rounded: bool = False
) -> list[Column]:
    """Return all four metrics aliased to their published names, optionally rounded half to even."""
    metrics = {
        "mae_kits": mean_absolute_error(actual, predicted),
        "rmse_kits": root_mean_squared_error(actual, predicted),
        "mape_positive_months_percent": positive_percentage_error(actual, predicted),
        "r2_all_rows": r_squared(actual, predicted),
    }
    return [
        (F.bround(value, METRIC_DECIMALS[name]) if rounded else value).alias(name)
        for name, value in metrics.items()
    ]
