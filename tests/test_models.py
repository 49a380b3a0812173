"""Tests that compare fitted models with NumPy references, or with their baselines on held-out data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from skyledger.functions.weather import MEASURES
from skyledger.models import day_types, feels_like, forecasts, weather_category
from skyledger.operators.hours import with_derived
from skyledger.queries import analyses
from skyledger.queries.parameters import MODEL_CUTOFF
from skyledger.queries.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_reading,
    readings,
    run_reference_sql,
)


def with_intercept(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns])


def held_out_pairs(data_dir):
    daily_pdf = run_reference_sql("daily_summary", data_dir).to_pandas()
    pairs_pdf = daily_pdf.merge(
        daily_pdf.assign(date=daily_pdf.date + dt.timedelta(1)),
        on=["city", "date"],
        suffixes=("", "_before"),
    )
    return pairs_pdf[pairs_pdf.date >= MODEL_CUTOFF]


def test_seasonal_curves_match_numpy_least_squares(spark, data_dir):
    expected = []
    for city, city_pdf in (
        run_reference_sql("daily_summary", data_dir)
        .to_pandas()
        .dropna(subset="avg_temp")
        .groupby("city")
    ):
        if city_pdf.month.nunique() >= 5:
            phase = pd.to_datetime(city_pdf.date).dt.dayofyear * 2 * np.pi / 365.25
            coefficients, [rss], *_ = np.linalg.lstsq(
                with_intercept(np.cos(phase), np.sin(phase)), city_pdf.avg_temp
            )
            expected.append(
                (city, len(city_pdf), *coefficients, np.sqrt(rss / len(city_pdf)))
            )
    assert expected
    assert_same_rows(analyses.fit_seasonal_curve(spark, data_dir), expected)


def test_feels_like_imputation_matches_numpy_least_squares(spark, data_dir, folder):
    features = list(feels_like.FEATURES)
    hourly_pdf = (
        run_reference_sql("clean_hours", data_dir).to_pandas().dropna(subset=features)
    )
    train_pdf = hourly_pdf[hourly_pdf.feels_like_c.notna()]
    missing_pdf = hourly_pdf[hourly_pdf.feels_like_c.isna()]
    coefficients = np.linalg.lstsq(
        with_intercept(train_pdf[features]), train_pdf.feels_like_c
    )[0]
    timestamps = [ts.to_pydatetime() for ts in missing_pdf.ts]

    imputed_df = feels_like.impute_feels_like(
        Snapshot(spark, data_dir).measured_hours, folder
    )
    assert_same_rows(
        imputed_df,
        zip(
            missing_pdf.city,
            timestamps,
            with_intercept(missing_pdf[features]) @ coefficients,
        ),
    )
    assert_same_rows(spark.read.parquet(folder.path), [coefficients])


@pytest.mark.parametrize(
    "humidity", [lambda n: 55.3, lambda n: 0.3 * n + 20], ids=["constant", "collinear"]
)
def test_rank_deficient_features_give_null_estimate(spark, folder, humidity):
    features = [
        dict(zip(feels_like.FEATURES, (0.1 * n, n % 7, humidity(n)))) for n in range(20)
    ]
    rows = [
        make_reading(n, timestamp_at(1, n), feels_like_c=n or None, **values)
        for n, values in enumerate(features)
    ]
    assert_same_rows(
        feels_like.impute_feels_like(readings(spark, rows), folder),
        [("cluj", timestamp_at(1, 0), None)],
    )


def test_day_type_clusters_are_compact_and_converged(spark, sample_dir, folder):
    clusters_pdf = (
        day_types.cluster_days(Snapshot(spark, sample_dir).measured_days, folder)
        .toArrow()
        .to_pandas()
    )
    complete_pdf = (
        run_reference_sql("daily_summary", sample_dir)
        .to_pandas()
        .dropna(subset=day_types.FEATURES)
    )
    daily_pdf = complete_pdf.merge(clusters_pdf, on=["city", "date"], validate="1:1")
    scaled_pdf = daily_pdf[day_types.FEATURES].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    centroids = scaled_pdf.groupby(daily_pdf.day_type).mean()
    squared_distances = (
        (scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert len(daily_pdf) == len(clusters_pdf) == len(complete_pdf) and list(
        centroids.index
    ) == list(range(6))
    assert (squared_distances.argmin(axis=1) == daily_pdf.day_type).mean() >= 0.95
    assert (
        squared_distances[daily_pdf.index, daily_pdf.day_type].sum()
        <= (scaled_pdf.to_numpy() ** 2).sum() / 2
    )
    assert np.allclose(
        PipelineModel.load(folder.path).stages[-1].clusterCenters(),
        centroids,
        atol=0.05,
    )


def test_category_classifier_halves_majority_class_baseline_error(
    spark, sample_dir, folder
):
    hourly_df = Snapshot(spark, sample_dir).hours
    result = weather_category.classify_hours(hourly_df, MODEL_CUTOFF, folder)
    reference_pdf = run_reference_sql("hourly_enriched", sample_dir).to_pandas()
    train_labels = reference_pdf[
        (reference_pdf.date < MODEL_CUTOFF)
        & (reference_pdf.weather_category != "Unknown")
    ].weather_category
    predictions_pdf = result.predictions.toArrow().to_pandas()
    labelled_pdf = predictions_pdf[predictions_pdf.weather_category != "Unknown"]
    error = (labelled_pdf.predicted_category != labelled_pdf.weather_category).mean()
    baseline_error = (labelled_pdf.weather_category != train_labels.mode()[0]).mean()

    assert len(predictions_pdf) == len(reference_pdf) - len(train_labels) and set(
        predictions_pdf.predicted_category
    ) <= set(train_labels)
    assert error <= baseline_error / 2
    assert result.metrics == pytest.approx(
        {
            "hours": len(labelled_pdf),
            "accuracy": 1 - error,
            "baseline_accuracy": 1 - baseline_error,
        }
    )
    assert (
        PipelineModel.load((folder / "model").path)
        .transform(hourly_df.select(*MEASURES))
        .first()
        .predicted_category
    )


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir, folder):
    result = forecasts.forecast_temperature(
        Snapshot(spark, sample_dir).measured_hours, MODEL_CUTOFF, folder
    )
    expected = held_out_pairs(sample_dir)[
        ["city", "date", "avg_temp", "avg_temp_before"]
    ].dropna()
    assert_same_rows(
        result.predictions.dropna().drop("predicted_temp"),
        expected.itertuples(index=False),
    )
    assert result.metrics["rmse"] < result.metrics["baseline_rmse"]
    assert folder.names() == ["metrics", "model", "predictions"]


def test_rain_forecast_beats_base_rate_baseline(spark, sample_dir, folder):
    result = forecasts.forecast_rain(
        Snapshot(spark, sample_dir).measured_hours, MODEL_CUTOFF, folder
    )
    pairs_pdf = held_out_pairs(sample_dir)
    rain_df = result.predictions.where(F.col("rain_probability").between(0, 1))
    assert_same_rows(
        rain_df.drop("rain_probability"),
        zip(pairs_pdf.city, pairs_pdf.date, pairs_pdf.total_precipitation > 0),
    )
    assert result.metrics["brier_score"] <= 0.9 * result.metrics["baseline_brier_score"]


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_temperature, forecasts.forecast_rain]
)
def test_forecast_has_no_data_leakage_from_target_day(
    spark, sample_dir, folder, forecast
):
    hourly_df = Snapshot(spark, sample_dir).measured_hours
    perturbed_df = hourly_df.withColumns(
        {
            name: F.when(F.col("date") < MODEL_CUTOFF, F.col(name)).otherwise(
                F.col(name) + 3
            )
            for name in MEASURES
        }
    )

    def predict_cutoff_day(run_name, df):
        predictions_df = forecast(df, MODEL_CUTOFF, folder / run_name).predictions
        return (
            predictions_df.where(F.col("date") == MODEL_CUTOFF)
            .select("city", predictions_df.columns[-1])
            .collect()
        )

    original = predict_cutoff_day("original", hourly_df)
    assert original
    assert_same_rows(predict_cutoff_day("changed", perturbed_df), original)


def test_next_day_forecast_matches_backtest(spark, data_dir, folder):
    snapshot = Snapshot(spark, data_dir)
    today = dt.date(2024, 10, 28)
    hourly_df = snapshot.measured_hours
    tomorrow = today + dt.timedelta(1)
    forecast_df = forecasts.forecast_next_day(
        hourly_df, snapshot.stations, today, folder / "outlook"
    ).drop("status", "last_date")
    temperature_df = forecasts.forecast_temperature(
        hourly_df, tomorrow, folder / "temperature"
    ).predictions
    rain_df = forecasts.forecast_rain(hourly_df, tomorrow, folder / "rain").predictions
    backtest_df = (
        temperature_df.join(rain_df, ["city", "date"])
        .where(F.col("date") == tomorrow)
        .select(*forecast_df.columns)
    )

    assert not backtest_df.isEmpty()
    assert_same_rows(
        forecast_df.join(backtest_df, "city", "left_semi"),
        backtest_df.join(snapshot.stations, "city", "left_semi"),
    )
    assert_same_rows(forecast_df.select("city"), snapshot.stations.select("city"))


def test_next_day_forecast_reports_status_for_every_station(spark, warehouse, folder):
    rows = [
        make_reading(0, timestamp_at(2, 12), "cluj", temperature_c=10.0),
        make_reading(1, timestamp_at(2, 12), "brasov", humidity_pct=50.0),
        make_reading(2, timestamp_at(1, 12), "bucharest", temperature_c=10.0),
        make_reading(3, timestamp_at(900, 0), "stray", temperature_c=10.0),
    ]
    stations_df = warehouse.cities(["cluj", "brasov", "bucharest", "stray"])
    forecast_df = forecasts.forecast_next_day(
        with_derived(readings(spark, rows)), stations_df, day(2), folder
    )
    assert_same_rows(
        forecast_df.select("city", "date", "predicted_temp", "status"),
        [
            ("cluj", day(3), 10.0, "forecast"),
            ("brasov", day(3), None, "rain only"),
            ("bucharest", day(3), None, "silent today"),
            ("stray", day(3), None, "never reported"),
        ],
    )


def test_models_handle_empty_training_set(spark, awkward_dir, folder):
    snapshot = Snapshot(spark, awkward_dir)
    early_cutoff = dt.date(2000, 1, 1)
    temperature_df = forecasts.forecast_temperature(
        snapshot.hours, early_cutoff, folder / "temperature"
    ).predictions
    assert {
        row.predicted_temp == row.previous_temp for row in temperature_df.collect()
    } == {True}
    rain_df = forecasts.forecast_rain(
        snapshot.hours, early_cutoff, folder / "rain"
    ).predictions
    assert {row.rain_probability for row in rain_df.collect()} == {0.5}
    category_df = weather_category.classify_hours(
        snapshot.hours, early_cutoff, folder / "category"
    ).predictions
    assert {row.predicted_category for row in category_df.collect()} == {None}
    assert day_types.cluster_days(
        snapshot.measured_days.limit(0), folder / "types"
    ).isEmpty()
