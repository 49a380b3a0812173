"""K-means clustering of days by temperature, humidity, wind speed and cloud cover."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize

FEATURES = ["avg_temp", "avg_humidity", "avg_wind_speed", "avg_cloud_cover"]


def cluster_days(
    daily_df: DataFrame, model_folder: Folder, n_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Assign a ``day_type`` cluster to each day with all four features, and save the fitted scaler and centroids."""
    complete_df = materialize(daily_df.select("city", "date", *FEATURES).dropna())
    if complete_df.isEmpty():
        return complete_df.select("city", "date", F.lit(0).alias("day_type"))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="features", withMean=True),
        KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="day_type"
        ),
    ]
    model = Pipeline(stages=stages).fit(complete_df)
    model.save(model_folder.path)
    return model.transform(complete_df).select("city", "date", "day_type")
