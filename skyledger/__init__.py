"""Weather-station analytics on Apache Spark, from raw payloads to reports and forecasts."""

__version__ = "0.1.0"
