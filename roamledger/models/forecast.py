"""Volume forecasts per network pair and service.

Roaming traffic is seasonal, and stored volumes contain spikes from files that report the same traffic twice.
Each series is therefore fitted with its own robust regression of log volume on trend and annual seasonality.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    map_from_entries,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from roamledger.domain import PAIR_COLUMNS
from roamledger.functions.months import month_index
from roamledger.functions.units import is_finite_positive
from roamledger.operators.volumes import build_monthly_series

SERIES_KEY = (*PAIR_COLUMNS, "service_type")
MIN_HISTORY_MONTHS = 12

# Ridge penalties on the intercept, trend, sine and cosine terms. They stabilize the fit for short or sparse series.
_PENALTIES = (1e-9, 0.3, 0.1, 0.1)
_REWEIGHTING_ITERATIONS = 6
# Log-volume residual at which a month's initial weight is halved; roughly a factor of two in volume.
_INITIAL_TOLERANCE = 0.7
_MIN_TOLERANCE = 0.02
# Forecasts are clipped to the series' observed range, extended by this margin in log volume.
_MAX_EXCURSION = 1.0


def _predict_log_volumes(history: Column, horizon: int) -> Column:
    """Predict log volumes for months 0 to ``horizon - 1`` from (month, volume) pairs with negative month offsets."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    @pandas_udf("array<double>")
    def fit_predict(months: pd.Series, volumes: pd.Series) -> pd.Series:
        def build_design_matrix(month: np.ndarray) -> np.ndarray:
            angle = month * np.pi / 6
            return np.stack(
                [np.ones_like(angle), month / 12, np.sin(angle), np.cos(angle)], axis=-1
            )

        # Fit all series in the batch at once, padding with NaN to the length of the longest.
        lengths = months.map(len).to_numpy()
        is_observed = np.arange(lengths.max()) < lengths[:, None]
        month = np.zeros(is_observed.shape)
        observed = np.full(is_observed.shape, np.nan)
        month[is_observed] = np.concatenate(months.tolist())
        observed[is_observed] = np.log(np.concatenate(volumes.tolist()))

        design = build_design_matrix(month)
        residual = observed - np.nanmedian(observed, axis=1, keepdims=True)
        tolerance = _INITIAL_TOLERANCE
        for _ in range(_REWEIGHTING_ITERATIONS):
            weight = np.nan_to_num(1 / (1 + (residual / tolerance) ** 2))
            weighted_design = (design * weight[..., None]).transpose(0, 2, 1)
            moments = weighted_design @ np.nan_to_num(observed)[..., None]
            coefficients = np.linalg.solve(
                weighted_design @ design + np.diag(_PENALTIES), moments
            )
            residual = observed - (design @ coefficients)[..., 0]
            tolerance = np.maximum(
                2 * np.nanmedian(np.abs(residual), axis=1, keepdims=True),
                _MIN_TOLERANCE,
            )

        predictions = (build_design_matrix(np.arange(horizon)) @ coefficients)[..., 0]
        low = np.nanmin(observed, axis=1, keepdims=True)
        high = np.nanmax(observed, axis=1, keepdims=True)
        return pd.Series(
            list(np.clip(predictions, low - _MAX_EXCURSION, high + _MAX_EXCURSION))
        )

    return fit_predict(history["month"], history["volume"])


def forecast_volumes(monthly: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months starting with the month of ``cutoff``, training only on earlier months.

    Each row also includes the ``actual_volume``, if available, and a naive ``baseline_volume``: the last positive
    monthly volume before the cutoff, which is what a planner would assume without a model.
    """
    month, volume = col("month"), col("volume")
    observation = struct(month, volume)
    # Both collected lists are bounded, with at most one item per calendar month.
    series = (
        build_monthly_series(monthly)
        .withColumn("month", month_index(col("usage_month")) - month_index(lit(cutoff)))
        .where(month < horizon)
        .groupBy(*SERIES_KEY)
        .agg(
            count_if((month < 0) & (volume > 0)).alias("active_months"),
            sort_array(
                collect_list(
                    when((month < 0) & is_finite_positive(volume), observation)
                )
            ).alias("history"),
            map_from_entries(collect_list(when(month >= 0, observation))).alias(
                "actuals"
            ),
        )
        .where(col("active_months") >= MIN_HISTORY_MONTHS)
    )
    # An all-NaN series has no history to fit, so it gets a placeholder observation and a forecast of zero.
    non_empty_history = expr(
        "IF(size(history) > 0, history, array(named_struct('month', -1, 'volume', 1D)))"
    )
    return (
        series.withColumn("fitted", _predict_log_volumes(non_empty_history, horizon))
        .selectExpr("*", "posexplode_outer(fitted) AS (month, log_volume)")
        .selectExpr(
            *SERIES_KEY,
            f"add_months(trunc(DATE '{cutoff}', 'month'), month) AS usage_month",
            "try_element_at(actuals, month) AS actual_volume",
            "IF(size(history) > 0, round(exp(least(log_volume, 700)), 4), 0) AS forecast_volume",
            "try_element_at(history, -1).volume AS baseline_volume",
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean of |predicted - actual| / (predicted + actual) for the model and the baseline."""

    def compute_smape(prediction_col: str) -> Column:
        return expr(
            f"avg(abs({prediction_col} - actual_volume) / ({prediction_col} + actual_volume))"
        )

    return forecasts.where(is_finite_positive(col("actual_volume"))).agg(
        count("*").alias("checked_rows"),
        compute_smape("forecast_volume").alias("model_error"),
        compute_smape("baseline_volume").alias("baseline_error"),
    )
