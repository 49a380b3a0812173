"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.operators import joins
from skyledger.operators.hours import HISTORY_ORDER, with_derived
from skyledger.operators.ranking import with_global_row_number
from skyledger.operators.resampling import resample_hourly
from skyledger.plans import rolling_repair
from skyledger.queries import analyses, dashboard, facts, monitoring, named_reports
from skyledger.queries.snapshot import Snapshot
from skyledger.reports import extremes, selections
from skyledger.schemas import HOURLY_FACT
from skyledger.sources.scratch import materialize
from skyledger.streaming import daily
from tests.support import assert_same_rows, timestamp_at, day, make_reading, readings

REPORTS = [
    facts.hourly_enriched,
    facts.temp_rolling_avg,
    facts.daily_summary,
    named_reports.extreme_events,
    dashboard.best_activity_cities,
    dashboard.calendar_grid,
    dashboard.period_presets,
    dashboard.selection_kpis,
    dashboard.selection_top_days,
    monitoring.coverage_gaps,
    monitoring.duplicate_conflicts,
    analyses.neighbour_check,
]


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def make_plan_recorder(plans):
    """Return a spy for ``materialize`` that appends each DataFrame's physical plan to ``plans``."""

    def record_and_materialize(rows):
        plans.append(plan(rows))
        return materialize(rows)

    return record_and_materialize


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "5000")


@pytest.mark.parametrize("query", REPORTS)
def test_plan_avoids_single_partition_broadcast_cartesian_and_python_udfs(
    spark, sample_dir, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python", plan(query(spark, sample_dir))
    )


def test_partial_deduplication_runs_before_single_shuffle(spark, sample_dir):
    _, before_shuffle = plan(facts.clean_hours(spark, sample_dir)).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir):
    trend_plan = plan(named_reports.temperature_trend(spark, sample_dir))
    assert (
        "struct<reading_id:bigint,city:string,ts:timestamp_ntz,temperature_c:double>"
        in trend_plan
    )
    assert "GreaterThanOrEqual(ts,2024-08-03" in trend_plan
    assert "EqualTo(city,velmora)" in plan(
        named_reports.hourly_detail(spark, sample_dir)
    )


def test_day_anomaly_does_not_compute_rolling_mean(spark, sample_dir):
    anomaly_plan = plan(facts.temp_day_anomaly(spark, sample_dir))
    assert (
        anomaly_plan.count("FileScan") == 1
        and anomaly_plan.count("Window") == 1
        and "Union" not in anomaly_plan
    )


@pytest.mark.parametrize(
    "query",
    [dashboard.overview_kpis, dashboard.selection_kpis, dashboard.calendar_month],
)
def test_kpi_queries_deduplicate_readings_once(spark, sample_dir, monkeypatch, query):
    plans = []
    monkeypatch.setattr(selections, "materialize", make_plan_recorder(plans))
    plans.append(plan(query(spark, sample_dir)))
    assert "".join(plans).count("readings.parquet") == 1


def test_city_comparison_pushes_city_filter_to_temperature_scan(spark, sample_dir):
    [scan] = re.findall(
        "FileScan.*temperature_c.*",
        plan(named_reports.city_comparison(spark, sample_dir)),
    )
    assert re.search(r"In\(city, \[calvessa,ostrevin,tirnovale,velmora\]", scan)


def test_large_top_n_applies_limit_before_shuffle(spark, sample_dir):
    unpivoted_df = extremes.unpivot_by_kind(Snapshot(spark, sample_dir).measured_days)
    top_df = extremes.top_days(unpivoted_df, 1001)
    assert plan(top_df).count("TakeOrderedAndProject") == 3
    assert_same_rows(
        top_df.filter("position <= 1000"), extremes.top_days(unpivoted_df, 1000)
    )


def test_salt_count_matches_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "100")
    assert {
        row.salt for row in joins.with_salt(spark.range(5000), "id").collect()
    } == set(range(100))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_bypass_shuffle(spark, configure, monkeypatch, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 100)
    skewed_df = spark.range(3000, numPartitions=10).selectExpr(
        "CASE WHEN id % 3 = 2 THEN id ELSE id % 3 END AS key", "id"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_evenly(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_global_row_number(spark.range(1000).repartition(5), [F.desc("id")])
    assert sorted(ranked_df.collect()) == [(i, 1000 - i) for i in range(1000)]


def test_stuck_sensors_sorts_before_unpivoting_measures(spark, sample_dir):
    after_unpivot, before_unpivot = plan(
        monitoring.stuck_sensors(spark, sample_dir)
    ).split("Generate")
    assert (
        before_unpivot.count("Sort ") == 1
        and "Sort " not in after_unpivot.split("Exchange")[-1]
    )


def test_sparse_left_join_does_not_shuffle_unmatched_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = spark.range(1000, numPartitions=1).selectExpr(
        "nullif(id % 500, 7) AS key", "id"
    )
    lookup_df = spark.range(0, 1000, 100).selectExpr("int(id) AS key", "-id AS value")
    joined_rows = (
        joins.sparse_left_join(facts_df, lookup_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        facts_df.join(lookup_df, "key", "left").collect(),
    )
    assert len({row.task for row in joined_rows if row.value is None}) == 1


def test_snapshot_uses_small_input_splits_unless_overridden(spark, sample_dir):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    tuned_session.conf.set(conf_key, "64m")
    assert [
        Snapshot(session, sample_dir).spark.conf.get(conf_key)
        for session in (default_session, tuned_session)
    ] == ["16m", "64m"]


def test_snapshot_sets_small_advisory_partition_size(spark, sample_dir):
    session = Snapshot(spark.newSession(), sample_dir).spark
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_resampling_interpolates_gaps_across_weeks_in_one_shuffle(spark):
    rows = [
        make_reading(hour, timestamp_at(1, hour - 0.5), temperature_c=hour - 0.5)
        for hour in range(0, 400, 6)
    ]
    resampled_df = resample_hourly(readings(spark, rows))
    assert plan(resampled_df).count("Exchange") == 1
    assert_same_rows(
        resampled_df.select("ts", "temperature_c").dropna(),
        [(timestamp_at(1, hour), float(hour)) for hour in range(396)],
    )


def test_duplicate_conflicts_uses_one_shuffle(spark, sample_dir):
    assert (
        plan(monitoring.duplicate_conflicts(spark, sample_dir)).count("Exchange") == 1
    )


def test_rolling_repair_reuses_exchange_for_first_and_last_duplicates(
    spark, sample_dir, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(rolling_repair, "materialize", plan)
    repair_plan = rolling_repair._select_window_inputs(
        Snapshot(spark, sample_dir).readings, HISTORY_ORDER
    )
    assert repair_plan.count("- Exchange") == 1 and "ReusedExchange" in repair_plan


def test_daily_stream_shuffles_only_by_city_and_date(spark, warehouse, monkeypatch):
    plans = []
    monkeypatch.setattr(
        daily,
        "with_derived",
        lambda hourly_df: with_derived(make_plan_recorder(plans)(hourly_df)),
    )
    job = daily.DailySummaryStream(warehouse.root, warehouse.weather_codes)
    rows = [
        make_reading(i, timestamp_at(1, i % 2), temperature_c=float(i))
        for i in range(4)
    ]
    job.apply(readings(spark, rows), 0)
    assert re.findall(
        r"Exchange hashpartitioning\(city#\d+, (\w+)#\d+, \d", plans[0]
    ) == ["date"]
    assert [row.avg_temp for row in job.result().collect()] == [0.5]
