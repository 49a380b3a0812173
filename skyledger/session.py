"""Spark session configuration tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch generates more classes than the default codegen cache can retain for the next one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONFIG = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.driver.memory": "4g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Skip .crc checksum files, which would double the file count of a partitioned table.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

# A reading takes about 10 bytes on disk but well over 100 in a sort, so Spark's default partition sizes are too large.
_TASK_SIZE_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local threads, or on the ``spark-submit`` master if ``cores`` is unset."""
    builder = SparkSession.builder.appName("skyledger").config(map=SPARK_CONFIG)
    if cores:
        builder = builder.master(f"local[{cores}]").config(map=_LOCAL_CONFIG)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    limit_task_sizes(spark)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> None:
    """Apply the ``settings`` that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap the number of partition discovery tasks.

    By default Spark starts one task per directory, up to 10,000, which costs more than the listing itself.
    """
    max_tasks = max(16, 4 * spark.sparkContext.defaultParallelism)
    set_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": max_tasks}
    )


def limit_task_sizes(spark: SparkSession) -> None:
    """Cap partition sizes so that larger inputs produce more tasks rather than larger ones."""
    set_defaults(spark, _TASK_SIZE_CONFIG)
