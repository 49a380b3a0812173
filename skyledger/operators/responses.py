"""Deduplicate the responses to repeated requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.payloads import with_payload
from skyledger.operators.ranking import first_per_group

REQUEST_KEY = ["city", "target_date"]


def get_latest_valid_responses(responses: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest HTTP 200 response with a JSON object body, parsed, per city, date and ``extra_keys``."""
    valid_df = with_payload(responses.filter(F.col("http_status") == 200)).filter(
        F.col("payload").isNotNull()
    )
    return first_per_group(
        valid_df,
        [*REQUEST_KEY, *extra_keys],
        [F.desc("fetched_at"), F.desc("fetch_id")],
    )
