"""Imputation of missing hourly feels-like temperatures by linear regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.folders import Folder

FEATURES = ("temperature_c", "wind_speed_kmh", "humidity_pct")
TARGET = "feels_like_c"

# Standard deviations and correlation-matrix eigenvalues below this tolerance are treated as zero.
_EPSILON = 1e-10


def fit_weights(hourly_df: DataFrame) -> dict[str, float] | None:
    """Return the least-squares ``intercept`` and feature weights, or None if there is no unique solution.

    A single aggregation computes the means and covariances, leaving three normal equations to solve on the driver.
    """
    columns = (*FEATURES, TARGET)
    covariance_exprs = [
        F.array(*(F.covar_pop(feature, other) for other in columns))
        for feature in FEATURES
    ]
    row_count, means, covariance = (
        hourly_df.dropna(subset=list(columns))
        .agg(F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariance_exprs))
        .first()
    )
    if row_count <= len(FEATURES):
        return None
    feature_cov = np.array(covariance)[:, :-1]
    target_cov = np.array(covariance)[:, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if (
        stddevs.min() < _EPSILON
        or np.linalg.eigvalsh(feature_cov / np.outer(stddevs, stddevs))[0] < _EPSILON
    ):
        return None
    weights = np.linalg.solve(feature_cov, target_cov)
    return {
        "intercept": float(means[-1] - weights @ means[:-1]),
        **dict(zip(FEATURES, weights.tolist())),
    }


def impute_feels_like(hourly_df: DataFrame, model_folder: Folder) -> DataFrame:
    """Fit and save the weights, then return an estimate for each row with all three features and a null target."""
    fitted_weights = fit_weights(hourly_df) or {}
    weights = {
        name: F.lit(fitted_weights.get(name)).cast("double")
        for name in ("intercept", *FEATURES)
    }
    model_folder.save(
        hourly_df.sparkSession.range(0, 1, 1, 1).withColumns(weights).drop("id")
    )
    estimate = sum(
        (weights[name] * F.col(name) for name in FEATURES), weights["intercept"]
    )
    missing_target_df = hourly_df.dropna(subset=list(FEATURES)).filter(
        F.col(TARGET).isNull()
    )
    return missing_target_df.select("city", "ts", estimate.alias("feels_like_estimate"))
