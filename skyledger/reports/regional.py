"""Spatial reports over neighbouring stations: outlier detection, gap filling and weather systems."""

import datetime as dt
import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.operators.components import connected_components
from skyledger.operators.days import DAY_KEY
from skyledger.operators.neighbours import POSITION_COLUMNS, StationGridIndex
from skyledger.sources.scratch import materialize

# Stations within the region radius have similar weather; those within the vicinity radius are interchangeable.
REGION_RADIUS_KM = 50
VICINITY_RADIUS_KM = 25


def find_spatial_outliers(
    days: DataFrame,
    grid_index: StationGridIndex,
    tolerance: float = 8.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return the city-days whose mean temperature differs from the neighbour median by more than ``tolerance``."""
    observations = days.select(
        *DAY_KEY, "avg_temp", F.floor("avg_temp").alias("degree")
    ).dropna()
    observations = materialize(grid_index.place(observations))
    candidates = _find_outlier_candidates(
        observations, grid_index, tolerance, min_neighbours
    )
    return (
        _with_neighbour_median(candidates, observations, grid_index)
        .withColumn("deviation", exact.difference("avg_temp", "neighbour_median"))
        .filter(
            (F.col("neighbours") >= min_neighbours) & (F.abs("deviation") > tolerance)
        )
    )


def find_weather_systems(days: DataFrame, grid_index: StationGridIndex) -> DataFrame:
    """Group extreme city-days into connected components, linking neighbours on the same or consecutive dates.

    City-days with the same grid cell and date are always connected, so they share a single graph node.
    """
    extreme_days = days.filter(F.col("extreme_hours") > 0).select(
        *DAY_KEY, "extreme_hours"
    )
    extreme_days = materialize(
        grid_index.place(extreme_days).withColumn("node", F.struct("cell", "date"))
    )
    same_and_next_date = F.explode(F.array("date", F.date_add("date", 1))).alias("date")
    centres = extreme_days.select("node", *POSITION_COLUMNS, same_and_next_date)
    edges = grid_index.cover(centres, extreme_days, totals={}).select(
        F.col("node").alias("a"),
        F.struct(F.col("near_cell").alias("cell"), "date").alias("b"),
    )
    city_stats = (
        extreme_days.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("system"), "city")
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            F.count("*").alias("days"),
            F.sum("extreme_hours").alias("hours"),
        )
    )
    systems = city_stats.groupBy("system").agg(
        F.min("first").alias("start_date"),
        F.min_by("city", F.struct("first", "city")).alias("first_city"),
        F.max("last").alias("end_date"),
        F.count("*").alias("cities"),
        F.sum("days").alias("city_days"),
        F.sum("hours").alias("extreme_hours"),
    )
    return systems.drop("system")


def fill_gaps(
    days: DataFrame, grid_index: StationGridIndex, until: dt.date
) -> DataFrame:
    """Impute each station's missing mean temperatures between its first date and ``until``.

    Values propagate breadth-first: each round fills a gap with the mean of the neighbours that already have a
    value. Gaps within reach of older values are already filled, so each round searches only the previous
    round's values, and only on the dates that have any.
    """
    city_days = materialize(
        _build_date_spine(grid_index.place(days.select(*DAY_KEY, "avg_temp")), until)
    )
    aggregations = {"total": F.sum("filled_temp"), "sources": F.count("*")}
    all_gaps = city_days.filter(F.col("filled_temp").isNull()).select(*DAY_KEY)
    filled_by_round = []
    for fill_round in itertools.count(1):
        unfilled = city_days.filter(F.col("filled_temp").isNull()).select(
            *DAY_KEY, *POSITION_COLUMNS
        )
        # Safe to broadcast: at most one row per calendar date.
        gaps = unfilled.join(
            F.broadcast(_filter_filled(city_days).select("date").distinct()),
            "date",
            "left_semi",
        )
        estimates = (
            grid_index.cover(gaps, _filter_filled(city_days), aggregations)
            .groupBy(*DAY_KEY)
            .agg(
                (F.sum("total") / F.sum("sources")).alias("filled_temp"),
                F.sum("sources").alias("sources"),
            )
        )
        city_days = materialize(
            gaps.join(
                estimates.withColumn("fill_round", F.lit(fill_round)), DAY_KEY, "left"
            )
        )
        filled_by_round.append(_filter_filled(city_days))
        if filled_by_round[-1].isEmpty():
            break
    result = all_gaps.join(
        reduce(DataFrame.unionByName, filled_by_round), DAY_KEY, "left"
    ).fillna({"sources": 0})
    return result.select(*DAY_KEY, "filled_temp", "fill_round", "sources")


def _find_outlier_candidates(
    observations: DataFrame,
    grid_index: StationGridIndex,
    tolerance: float,
    min_neighbours: int,
) -> DataFrame:
    """Pre-filter possible outliers using one-degree histograms per grid cell, with no false negatives.

    A temperature is far from the neighbour median only if it is far from at least half of the neighbours'
    values. The histograms of nearby cells give an upper bound on the number of such values, and the station's
    own cell gives a lower bound on the number of neighbours.
    """
    bucket_key = ["cell", "date", "degree"]
    histogram = observations.groupBy(*bucket_key).count()
    nearby_histogram = histogram.withColumnsRenamed(
        {"cell": "near_cell", "degree": "near_degree"}
    )
    may_exceed_tolerance = F.abs(F.col("degree") - F.col("near_degree")) >= math.floor(
        tolerance
    )
    candidate_buckets = (
        histogram.drop("count")
        .join(grid_index.nearby_cells, "cell")
        .join(nearby_histogram, ["near_cell", "date"])
        .groupBy(*bucket_key)
        .agg(
            F.sum(F.when(may_exceed_tolerance, F.col("count"))).alias("far"),
            F.sum(F.when(F.col("cell") == F.col("near_cell"), F.col("count"))).alias(
                "in_cell"
            ),
        )
        .filter(
            F.col("far") * 2 >= F.greatest(F.col("in_cell") - 1, F.lit(min_neighbours))
        )
    )
    return observations.join(candidate_buckets, bucket_key, "left_semi")


def _with_neighbour_median(
    candidates: DataFrame, observations: DataFrame, grid_index: StationGridIndex
) -> DataFrame:
    """Add each candidate's neighbour count and the exact median of its neighbours' temperatures.

    The first pass counts neighbours per one-degree bucket to locate the median, and the second counts them per
    value within that bucket only. This avoids joining a candidate to all of its neighbours' values.
    """
    neighbours = observations.withColumnsRenamed(
        {"degree": "other_degree", "avg_temp": "other_avg_temp"}
    )
    bucket_size = F.col("size")
    cumulative_count = F.col("through")
    midpoint = F.col("neighbours") / 2
    contains_median = (
        (bucket_size > 0)
        & (cumulative_count >= midpoint)
        & (cumulative_count - bucket_size <= midpoint)
    )

    def count_neighbours_by(
        column: str, centres: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        other_col = f"other_{column}"
        partial_counts = grid_index.cover(
            centres,
            neighbours,
            {"stations": F.count("*")},
            join_keys,
            split_by=[other_col],
        )
        # The radius search includes the station itself, so subtract it from its own bucket.
        self_count = (F.col(other_col) == F.col(column)).cast("int")
        counts = partial_counts.groupBy(*centres.columns, other_col).agg(
            (F.sum("stations") - self_count).alias("size")
        )
        return counts.withColumn(
            "through",
            F.sum(bucket_size).over(Window.partitionBy(*DAY_KEY).orderBy(other_col)),
        )

    median_buckets = (
        count_neighbours_by("degree", materialize(candidates), join_keys=[])
        .withColumn("neighbours", F.sum(bucket_size).over(Window.partitionBy(*DAY_KEY)))
        .filter(contains_median)
        .withColumn(
            "below",
            F.min(cumulative_count - bucket_size).over(Window.partitionBy(*DAY_KEY)),
        )
        .drop("size", "through")
    )
    return (
        count_neighbours_by(
            "avg_temp", materialize(median_buckets), join_keys=["other_degree"]
        )
        .withColumn("through", cumulative_count + F.col("below"))
        .filter(contains_median)
        .groupBy(*DAY_KEY, "avg_temp", "neighbours")
        .agg(exact.mean("other_avg_temp").alias("neighbour_median"))
    )


def _build_date_spine(days: DataFrame, until: dt.date) -> DataFrame:
    """Return one row per station and date from its first date to ``until``; ``filled_temp`` is null for gaps."""
    next_date = F.lead("date").over(Window.partitionBy("city").orderBy("date"))
    return (
        days.filter(F.col("date") <= until)
        .withColumn("through", F.coalesce(F.date_sub(next_date, 1), F.lit(until)))
        .select(
            "city",
            *POSITION_COLUMNS,
            "avg_temp",
            F.posexplode(F.sequence("date", "through")).alias("offset", "date"),
        )
        .select(
            *DAY_KEY,
            *POSITION_COLUMNS,
            F.when(F.col("offset") == 0, F.col("avg_temp")).alias("filled_temp"),
        )
    )


def _filter_filled(city_days: DataFrame) -> DataFrame:
    return city_days.filter(F.col("filled_temp").isNotNull())
