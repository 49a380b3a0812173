"""Skew-aware joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import get_shuffle_partitions

# A key with more rows than this is hot, and worth splitting across tasks.
HOT_GROUP_ROWS = 100_000

_KEY_SLOTS = 1 << 22


def with_salt(rows: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` column with as many values as shuffle partitions. It is deterministic across task retries."""
    return rows.withColumn(
        "salt",
        F.pmod(
            F.xxhash64(*columns), F.lit(get_shuffle_partitions(rows.sparkSession))
        ).cast("int"),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``. For stored data, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Count ``rows`` by ``keys`` and return a predicate matching the hot keys, or None if there are none.

    The number of hot keys is capped at the number of shuffle partitions, since any further group is smaller than
    the average partition.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    key_counts_df = (
        rows.groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") > HOT_GROUP_ROWS)
    )
    hot_keys = (
        key_counts_df.orderBy(F.desc("count"), "key")
        .limit(get_shuffle_partitions(rows.sparkSession))
        .collect()
    )
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def join_evenly(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df``, which has one row per key. ``how`` must be an inner or left join type.

    A dimension known to be small is broadcast. Otherwise the few hot keys use a broadcast join and only the
    remaining keys are shuffled, in which case ``fact_df`` is read up to three times.
    """
    join_keys = list(on)
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), join_keys, how)
    is_hot = build_hot_key_predicate(fact_df, join_keys)
    if is_hot is None:
        return fact_df.join(dim_df, join_keys, how)
    hot_joined_df = fact_df.filter(is_hot).join(
        F.broadcast(dim_df.filter(is_hot)), join_keys, how
    )
    return hot_joined_df.unionByName(
        fact_df.filter(~is_hot).join(dim_df, join_keys, how)
    )


def sparse_left_join(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join stored data with :func:`join_evenly`, optimised for when few ``fact_df`` rows match ``dim_df``.

    If the dimension is large, its keys are hashed into a bounded number of buckets and only the bucket IDs are
    broadcast, as a pre-filter. Fact rows in any other bucket cannot match, so they skip the shuffle.
    """
    if fits_broadcast(dim_df):
        return join_evenly(fact_df, dim_df, on, "left")
    bucket = F.pmod(
        F.xxhash64(*(F.col(key).cast(fact_df.schema[key].dataType) for key in on)),
        F.lit(_KEY_SLOTS),
    )
    dim_buckets_df = F.broadcast(dim_df.select(bucket.alias("key_slot")).distinct())
    candidate_df, unmatched_df = (
        fact_df.join(dim_buckets_df, bucket == F.col("key_slot"), how)
        for how in ("left_semi", "left_anti")
    )
    return join_evenly(candidate_df, dim_df, on, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
