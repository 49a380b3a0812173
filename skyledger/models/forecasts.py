"""Next-day forecasts of mean temperature and rain probability.

End-of-day conditions predict the next day better than daily means do, so the features describe the previous
evening. All of them are lagged by one day in a single place, :func:`build_training_examples`.
"""

import datetime as dt

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.calendar import on_or_before
from skyledger.models.evaluation import EvaluationResult, evaluate
from skyledger.operators.days import DAY_KEY
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize

TEMPERATURE_FEATURES = ["evening_lead", "night_lead", "week_lead", "outlier_lead"]
RAIN_FEATURES = [
    "late_pressure",
    "pressure_change",
    "late_cloud",
    "late_humidity",
    "late_wet_share",
]

_FEATURES = (*TEMPERATURE_FEATURES, *RAIN_FEATURES)
_NIGHT = (0, 5)
_EVENING = (18, 23)
_LATE = (21, 23)
_TYPICAL_TEMP_RANGE_C = 6.0
_STANDARD_PRESSURE_HPA = 1013.25
_TYPICAL_CLOUD_PCT = 50.0
_TYPICAL_HUMIDITY_PCT = 70.0


def build_daily_features(hours: DataFrame) -> DataFrame:
    """Return each city-day's mean temperature, rain flag, and the features available at the end of that day.

    Every feature is a deviation from a baseline, so 0 is a neutral fill value for nulls.
    """
    city_window = Window.partitionBy("city").orderBy(F.unix_date("date"))
    temp = F.col("avg_temp")
    week_delta = F.avg(temp).over(city_window.rangeBetween(-7, -1)) - temp
    features = {
        "evening_lead": F.col("evening_temp") - temp,
        "night_lead": F.col("night_temp") - temp,
        "week_lead": week_delta,
        # A large deviation from the trailing weekly mean is more often sensor drift than a change in the weather.
        "outlier_lead": F.signum(week_delta)
        * F.greatest(F.abs(week_delta) - _TYPICAL_TEMP_RANGE_C, F.lit(0.0)),
        "late_pressure": F.col("late_pressure") - _STANDARD_PRESSURE_HPA,
        "pressure_change": F.col("late_pressure") - F.col("pressure"),
        "late_cloud": F.col("late_cloud") - _TYPICAL_CLOUD_PCT,
        "late_humidity": F.col("late_humidity") - _TYPICAL_HUMIDITY_PCT,
        "late_wet_share": F.col("late_wet_share"),
    }
    features_df = (
        _build_daily_profiles(hours).withColumns(features).fillna(0.0, list(features))
    )
    return features_df.select(*DAY_KEY, "avg_temp", "rained", *features)


def build_training_examples(features_df: DataFrame) -> DataFrame:
    """Pair each day's labels with the previous day's features.

    Takes the output of :func:`build_daily_features`. Days with no row for the previous date are dropped.
    """
    lag_struct = F.struct(
        F.col("date").alias("eve"), F.col("avg_temp").alias("previous_temp"), *_FEATURES
    )
    return (
        features_df.withColumn(
            "before",
            F.lag(lag_struct).over(
                Window.partitionBy("city").orderBy(F.unix_date("date"))
            ),
        )
        .select(*DAY_KEY, F.col("avg_temp").alias("actual_temp"), "rained", "before.*")
        .filter(F.datediff("date", "eve") == 1)
    )


def forecast_temperature(
    hours: DataFrame, cutoff: dt.date, folder: Folder
) -> EvaluationResult:
    """Train on the days before ``cutoff`` and evaluate on the rest against a persistence (previous-day) baseline."""
    examples = materialize(
        build_training_examples(build_daily_features(hours)).dropna(
            subset=["actual_temp", "previous_temp"]
        )
    )
    forecast = _with_temperature_forecast(
        examples.filter(F.col("date") < cutoff),
        examples.filter(F.col("date") >= cutoff),
        folder,
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_temp")) ** 2))

    return evaluate(
        forecast.select(*DAY_KEY, "actual_temp", "previous_temp", "predicted_temp"),
        folder,
        days=F.count("*"),
        rmse=rmse("predicted_temp"),
        baseline_rmse=rmse("previous_temp"),
    )


def forecast_rain(
    hours: DataFrame, cutoff: dt.date, folder: Folder
) -> EvaluationResult:
    """Train on the days before ``cutoff`` and evaluate on the rest against the training set's base rate of rain."""
    examples = materialize(build_training_examples(build_daily_features(hours)))
    label = F.col("rained").cast("double")
    train_df = examples.filter(F.col("date") < cutoff)
    forecast = _with_rain_probability(
        train_df, examples.filter(F.col("date") >= cutoff), folder
    )
    base_rate = train_df.agg(F.avg(label)).first()[0]
    return evaluate(
        forecast.select(*DAY_KEY, "rained", "rain_probability"),
        folder,
        days=F.count("*"),
        brier_score=F.avg((F.col("rain_probability") - label) ** 2),
        baseline_brier_score=F.avg((F.lit(base_rate) - label) ** 2),
    )


def forecast_next_day(
    hours: DataFrame, stations: DataFrame, today: dt.date, folder: Folder
) -> DataFrame:
    """Train on all data through ``today`` and return each station's next-day forecast, or the reason it has none.

    ``status`` is ``forecast``; ``rain only`` if the station sent no usable temperature today; ``silent today``; or
    ``never reported``. Rows dated after ``today`` are ignored.
    """
    features_df = materialize(build_daily_features(hours.filter(on_or_before(today))))
    inference_df = features_df.filter(F.col("date") == today).select(
        "city",
        F.date_add("date", 1).alias("date"),
        F.col("avg_temp").alias("previous_temp"),
        *_FEATURES
    )
    train_df = materialize(build_training_examples(features_df))
    forecast = _with_rain_probability(
        train_df,
        _with_temperature_forecast(train_df, inference_df, folder / "temperature"),
        folder / "rain",
    )
    status = (
        F.when(F.col("predicted_temp").isNotNull(), "forecast")
        .when(F.col("rain_probability").isNotNull(), "rain only")
        .when(F.col("last_date").isNotNull(), "silent today")
        .otherwise("never reported")
    )
    return (
        stations.select("city")
        .join(forecast, "city", "left")
        .join(
            features_df.groupBy("city").agg(F.max("date").alias("last_date")),
            "city",
            "left",
        )
        .withColumns({"date": F.lit(today + dt.timedelta(1)), "status": status})
        .select(
            *DAY_KEY,
            "previous_temp",
            "predicted_temp",
            "rain_probability",
            "status",
            "last_date"
        )
    )


def _with_temperature_forecast(
    train_df: DataFrame, inference_df: DataFrame, folder: Folder
) -> DataFrame:
    """Add ``predicted_temp``: the previous day's temperature plus a predicted delta (0 without training data)."""
    labelled_df = train_df.withColumn(
        "label", F.col("actual_temp") - F.col("previous_temp")
    ).dropna(subset="label")
    model = _fit_and_save(
        LinearRegression(regParam=0.01, solver="normal"),
        TEMPERATURE_FEATURES,
        labelled_df,
        folder,
    )
    if not model:
        return inference_df.withColumn("predicted_temp", F.col("previous_temp"))
    predicted_temp = F.col("previous_temp") + F.col("prediction")
    return model.transform(inference_df).select(
        *inference_df.columns, predicted_temp.alias("predicted_temp")
    )


def _with_rain_probability(
    train_df: DataFrame, inference_df: DataFrame, folder: Folder
) -> DataFrame:
    """Add ``rain_probability``, which defaults to 0.5 without training data."""
    labelled_df = train_df.withColumn("label", F.col("rained").cast("double"))
    model = _fit_and_save(
        LogisticRegression(family="binomial", regParam=0.001, tol=1e-4),
        RAIN_FEATURES,
        labelled_df,
        folder,
    )
    if not model:
        return inference_df.withColumn("rain_probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(inference_df).select(
        *inference_df.columns, probability.alias("rain_probability")
    )


def _build_daily_profiles(hours: DataFrame) -> DataFrame:
    """Aggregate each day's mean temperature and rain flag, consistent with the daily table, plus time-of-day means."""

    def mean_during(hour_range: tuple[int, int], value: Column) -> Column:
        return F.avg(F.when(F.col("hour").between(*hour_range), value))

    temp = F.col("temperature_c")
    rain = F.col("precipitation_mm")
    return hours.groupBy(*DAY_KEY).agg(
        exact.divide_half_even(
            exact.fixed_point_sum(temp), F.count(temp), places=2
        ).alias("avg_temp"),
        F.coalesce(
            exact.divide_half_even(exact.fixed_point_sum(rain), places=2) > 0,
            F.lit(False),
        ).alias("rained"),
        mean_during(_EVENING, temp).alias("evening_temp"),
        mean_during(_NIGHT, temp).alias("night_temp"),
        F.avg("pressure_hpa").alias("pressure"),
        mean_during(_LATE, F.col("pressure_hpa")).alias("late_pressure"),
        mean_during(_LATE, F.col("cloud_cover_pct")).alias("late_cloud"),
        mean_during(_LATE, F.col("humidity_pct")).alias("late_humidity"),
        mean_during(_LATE, (rain > 0).cast("int")).alias("late_wet_share"),
    )


def _fit_and_save(
    estimator: Estimator, feature_cols: list[str], train_df: DataFrame, folder: Folder
) -> PipelineModel | None:
    """Fit and save a model, or return None if there are no training rows."""
    if train_df.isEmpty():
        return None
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    ).fit(train_df)
    model.save((folder / "model").path)
    return model
