"""Weather category classification from hourly measurements, for rows whose code is missing or unrecognised."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import MEASURES, UNKNOWN_WEATHER
from skyledger.models.evaluation import EvaluationResult, evaluate
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize

# Below every valid range, so that the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1000.0


def classify_hours(
    hours: DataFrame, cutoff: dt.date, folder: Folder, max_depth: int = 8
) -> EvaluationResult:
    """Train on the rows with a known category before ``cutoff`` and predict the category of all other rows."""
    is_labelled = F.col("weather_category") != UNKNOWN_WEATHER
    is_training = is_labelled & (F.col("date") < cutoff)
    # Materialize separately so that held-out rows cannot affect the sample used to compute the tree's bins.
    train_df = materialize(
        hours.filter(is_training).select("weather_category", *MEASURES)
    )
    inference_df = hours.filter(~is_training)
    if train_df.isEmpty():
        predictions = inference_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
        majority_class = None
    else:
        model = _fit(train_df, max_depth)
        model.save((folder / "model").path)
        predictions = model.transform(inference_df)
        majority_class = model.stages[-1].getLabels()[0]

    def accuracy(prediction: Column) -> Column:
        return F.avg(
            F.when(is_labelled, F.col("weather_category") == prediction).cast("int")
        )

    return evaluate(
        predictions.select("city", "ts", "weather_category", "predicted_category"),
        folder,
        hours=F.count_if(is_labelled),
        accuracy=accuracy(F.col("predicted_category")),
        baseline_accuracy=accuracy(F.lit(majority_class)),
    )


def _fit(train_df: DataFrame, max_depth: int) -> PipelineModel:
    """Fit a decision tree pipeline that maps the seven nullable measures to ``predicted_category``."""
    fill_exprs = ", ".join(
        f"coalesce({name}, {_MISSING_SENTINEL}D) AS filled_{name}" for name in MEASURES
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {fill_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"filled_{name}" for name in MEASURES], outputCol="features"
        ),
    ]
    indexer = StringIndexer(inputCol="weather_category", outputCol="label").fit(
        train_df
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, minInstancesPerNode=5, seed=7
    )
    tree = classifier.fit(PipelineModel([*feature_stages, indexer]).transform(train_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return PipelineModel([*feature_stages, tree, label_converter])
