"""Rolling-origin backtest of the monthly layoffs forecast.

A forecast fits one least-squares model for each number of months ahead. Fitting them again at every
origin would repeat nearly the same sums, so the sums of the normal equations run along the series once,
and each origin solves its own small system from the sums as they stood then. All tables here have one
row for each month and step ahead, which the calendar bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tableprep.functions.shipping import ship_with_tasks
from tableprep.plans.layoffs import cleaned_unfilled
from tableprep.plans.layoffs_models import HORIZON, LAGS, lagged, month_series
from tableprep.session import work_root

ship_with_tasks(__name__)


@F.pandas_udf(DoubleType())
def predicted(sums: pd.Series, features: pd.Series) -> pd.Series:
    """The least-squares prediction at ``features``, from the sums of products of features and target."""
    out = []
    for s, x in zip(sums, features):
        if s is None or x is None:
            out.append(None)
            continue
        products = np.zeros((len(x) + 1, len(x) + 1))
        products[np.triu_indices(len(products))] = s
        a = products[:-1, :-1] + np.triu(products[:-1, :-1], 1).T
        scale = np.sqrt(np.maximum(np.diag(a), 1e-300))  # totals are far larger than month numbers
        weights = np.linalg.lstsq(a / scale / scale[:, None], products[:-1, -1] / scale, rcond=1e-13)[0] / scale
        out.append(float(weights @ np.asarray(x)))
    return pd.Series(out, dtype="float64")


def rolling_forecasts(series: DataFrame, horizon: int = HORIZON, lags: int = LAGS) -> DataFrame:
    """(origin, horizon, last_value, forecast, actual) for every month but the last and each step that the series reaches.

    Each forecast is the one that ``forecast_months`` makes when the series ends at the origin: later
    months have no part in it. ``series`` is read several times and should be a stored table.
    """
    names = ["t", *[f"y{k}" for k in range(lags)]]
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    values = series.select("t", "laid_off", steps)
    actual = series.select(F.col("t").alias("target_t"), F.col("laid_off").alias("actual"))
    features = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in names])
    rows = lagged(series, lags).select("t", features.alias("x"))
    pairs = rows.select("*", steps).join(actual, F.col("t") + F.col("horizon") == F.col("target_t"))
    row = F.concat("x", F.array("actual"))
    so_far = Window.partitionBy("horizon").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = len(names) + 2
    sums = pairs.select("horizon", "target_t", F.array(*[F.sum(row[i] * row[j]).over(so_far) for i in range(size) for j in range(i, size)]).alias("sums"))
    at = values.join(sums.withColumnRenamed("target_t", "t"), ["t", "horizon"], "left").join(rows, "t", "left")
    # A step is fitted once there is a month more than its parameters and the reach of its features ask for.
    fitted = F.col("horizon") <= F.col("t") + 1 - lags - len(names) - 1
    forecast = F.greatest(F.when(fitted, predicted("sums", "x")).otherwise(F.col("laid_off")), F.lit(0.0))
    return (at.select(F.col("t").alias("origin"), "horizon", F.col("laid_off").alias("last_value"), forecast.alias("forecast"))
            .join(actual, F.col("origin") + F.col("horizon") == F.col("target_t")).drop("target_t"))


def forecast_errors(forecasts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row for each step ahead: its forecasts and their mean absolute error, beside that of repeating the last value."""
    errors = forecasts.groupBy("horizon").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("mae_last_value"))
    steps = forecasts.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    return steps.join(errors, "horizon", "left").select("horizon", F.coalesce("n", F.lit(0)).alias("n_forecasts"), "mae_forecast", "mae_last_value")


def layoffs_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the monthly forecast is off one to six months ahead, from every month of the series."""
    work_root(spark)
    return forecast_errors(rolling_forecasts(month_series(cleaned_unfilled(spark, source_dir)).checkpoint()))
