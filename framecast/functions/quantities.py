"""Convert predictions to order quantities and compute forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def order_quantity(prediction: Column) -> Column:
    """Convert a prediction to a non-negative integer order quantity, rounding half to even."""
    return F.bround(clip_at_zero(prediction)).cast("bigint")


def mae(error: Column) -> Column:
    """Return the mean absolute error as an aggregate expression."""
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the root mean squared error as an aggregate expression."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def error_metrics(prediction: Column, actual: Column) -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregate expressions for a prediction."""
    error = prediction - actual
    return [mae(error).alias("mae"), rmse(error).alias("rmse")]
