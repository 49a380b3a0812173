"""Model evaluation: predictions and their metrics on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from skyledger.sources.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and their held-out metrics, keyed by name."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def evaluate(
    predictions: DataFrame, folder: Folder, **metrics: Column
) -> EvaluationResult:
    """Compute the aggregate ``metrics`` over ``predictions``, save both to ``folder``, and log the metrics."""
    saved_predictions = (folder / "predictions").save(predictions)
    metrics_df = saved_predictions.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    metric_values = (folder / "metrics").save(metrics_df).first().asDict()
    log.info("held-out metrics in %s: %s", folder, metric_values)
    return EvaluationResult(saved_predictions, metric_values)
