"""Tests for neighbour search, connected components and gap filling against brute-force references."""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.operators import joins
from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import StationGridIndex
from skyledger.queries import analyses
from skyledger.queries.snapshot import Snapshot
from skyledger.reports import regional
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    run_duckdb_query,
    make_reading,
    run_reference_sql,
    to_sorted_tuples,
    write_snapshot,
)


def distance_km(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def neighbours_within(data_dir, radius_km):
    coords = {
        city: point
        for city, *point in to_sorted_tuples(
            run_duckdb_query("SELECT city, lat, lon FROM stations", data_dir)
        )
    }
    return {
        a: [b for b in coords if distance_km(coords[a], coords[b]) <= radius_km]
        for a in coords
    }


def reference_gap_fill(data_dir):
    neighbours = neighbours_within(data_dir, 25)
    daily_rows = to_sorted_tuples(
        run_reference_sql("daily_summary", data_dir).select(
            ["city", "date", "avg_temp"]
        )
    )
    last_date = max(date for _, date, _ in daily_rows)
    first_dates = {
        city: date
        for city, date, _ in sorted(daily_rows, key=lambda row: row[1], reverse=True)
        if city in neighbours
    }
    known_temps = {
        (city, date): value for city, date, value in daily_rows if value is not None
    }
    date_spine = {
        (city, last_date - dt.timedelta(offset))
        for city in first_dates
        for offset in range((last_date - first_dates[city]).days + 1)
    }
    filled_rows = []
    for iteration in itertools.count(1):
        gaps = date_spine - known_temps.keys()
        neighbour_temps = {
            (city, date): [
                known_temps[b, date]
                for b in neighbours[city]
                if (b, date) in known_temps
            ]
            for city, date in gaps
        }
        new_rows = [
            (*gap, statistics.fmean(values), iteration, len(values))
            for gap, values in neighbour_temps.items()
            if values
        ]
        if not new_rows:
            return filled_rows + [(*gap, None, None, 0) for gap in gaps]
        known_temps.update({row[:2]: row[2] for row in new_rows})
        filled_rows += new_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a snapshot with a dense antimeridian cluster, co-located stations, an outlying chain and a polar cluster."""
    rng = random.Random(5)
    coords = [
        (rng.gauss(10, 0.2), (rng.gauss(180, 0.2) + 180) % 360 - 180)
        for _ in range(250)
    ]
    coords += [(10.0, 179.9)] * 20 + [(10.4 + 0.2 * step, 179.9) for step in range(8)]
    coords += [(rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(25)]
    stations = [(f"s{i}", *point, "Land", "Name") for i, point in enumerate(coords)]
    city_days = [
        (city, day_number)
        for city, *_ in stations
        for day_number in range(6)
        if rng.random() < 0.5**day_number
    ]
    rows = [
        make_reading(
            reading_id,
            timestamp_at(day_number, 0),
            city,
            temperature_c=round(rng.gauss(29, 4 if reading_id % 9 else 12), 1),
        )
        for reading_id, (city, day_number) in enumerate(city_days)
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("crowded"), stations=stations, readings=rows
    )


def test_grid_index_counts_each_neighbour_once_with_fewer_rows_than_pairwise_join(
    spark, crowded_dir
):
    stations_df = Snapshot(spark, crowded_dir).stations
    grid_index = StationGridIndex(stations_df, 50, sites_per_box=4)
    indexed_df = grid_index.place(
        stations_df.select("city", F.lit(day(1)).alias("date"))
    )
    partial_counts_df = grid_index.cover(
        indexed_df, indexed_df, {"stations": F.count("*")}
    )
    expected = {
        city: len(neighbours)
        for city, neighbours in neighbours_within(crowded_dir, 50).items()
    }
    assert_same_rows(
        partial_counts_df.groupBy("city").sum("stations"), expected.items()
    )
    assert partial_counts_df.count() < sum(expected.values()) / 3


def test_dense_grid_cells_match_reference_sql(spark, crowded_dir):
    snapshot = Snapshot(spark, crowded_dir)
    daily_df = snapshot.measured_days
    grid_index = StationGridIndex(snapshot.stations, 50, sites_per_box=8)
    assert_same_rows(
        regional.find_spatial_outliers(daily_df, grid_index),
        run_reference_sql("neighbour_check", crowded_dir),
    )
    assert_same_rows(
        regional.find_weather_systems(daily_df, grid_index),
        run_reference_sql("extreme_weather_systems", crowded_dir),
    )


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_gap_fill_matches_reference(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    expected = reference_gap_fill(data_dir)
    assert {None, 1, 2} <= {row[3] for row in expected}
    assert_same_rows(analyses.neighbour_gap_fill(spark, data_dir), expected)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain_df = spark.range(500).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    star_df = spark.range(1000, 3000).select(
        F.col("id").alias("a"), F.lit(1000).alias("b")
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        chain_df.union(star_df).union(star_df)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(501)),
        list(range(1000, 3000)),
    ]


def test_hub_edges_are_spread_across_partitions(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 100)
    nodes_df = spark.range(3000)
    # Pick the node that all others merge into in the first iteration.
    hub = nodes_df.orderBy(F.xxhash64(F.lit(0), "id")).first().id
    components_df = connected_components(
        nodes_df.select(F.col("id").alias("a"), F.lit(hub).cast("long").alias("b"))
    )
    partition_counts = (
        components_df.groupBy("component", F.spark_partition_id()).count().collect()
    )
    assert {row.component for row in partition_counts} == {hub} and sum(
        row["count"] for row in partition_counts
    ) == 3000
    assert max(row["count"] for row in partition_counts) < 1500
