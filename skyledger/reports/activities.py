"""Weather suitability scores for activities, with per-rule breakdowns and city rankings."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import bucketize
from skyledger.operators.ranking import top_n_per_group


class ScoringRule(NamedTuple):
    """A rule that awards ``points`` when the ``measure`` column satisfies ``test``. Null values score 0."""

    points: int
    measure: str
    test: Callable[[Column], Column]

    def holds(self) -> Column:
        """Return whether the rule is met, or null if the measure is null."""
        return self.test(F.col(self.measure))

    def earned(self) -> Column:
        """Return ``points`` if the rule is met, otherwise 0."""
        return F.when(self.holds(), self.points).otherwise(0)


# Scoring thresholds and weights per activity. The points for each activity sum to 100.
ACTIVITIES = {
    "running": (
        ScoringRule(40, "avg_temp", lambda temp: temp.between(5, 22)),
        ScoringRule(30, "total_precipitation", lambda rain: rain < 2),
        ScoringRule(20, "max_wind_speed", lambda wind: wind < 30),
        ScoringRule(10, "extreme_hours", lambda hours: hours == 0),
    ),
    "cycling": (
        ScoringRule(40, "avg_temp", lambda temp: temp.between(10, 25)),
        ScoringRule(30, "total_precipitation", lambda rain: rain < 1),
        ScoringRule(20, "max_wind_speed", lambda wind: wind < 25),
        ScoringRule(10, "avg_humidity", lambda humidity: humidity < 85),
    ),
    "hiking": (
        ScoringRule(40, "avg_temp", lambda temp: temp.between(5, 25)),
        ScoringRule(30, "total_precipitation", lambda rain: rain < 5),
        ScoringRule(20, "max_wind_speed", lambda wind: wind < 40),
        ScoringRule(10, "extreme_hours", lambda hours: hours == 0),
    ),
    "picnic": (
        ScoringRule(40, "avg_temp", lambda temp: temp.between(18, 28)),
        ScoringRule(30, "total_precipitation", lambda rain: rain == 0),
        ScoringRule(20, "max_wind_speed", lambda wind: wind < 20),
        ScoringRule(10, "avg_cloud_cover", lambda cloud: cloud < 70),
    ),
    "photography": (
        ScoringRule(20, "avg_temp", lambda temp: temp.between(-5, 30)),
        ScoringRule(30, "total_precipitation", lambda rain: rain < 3),
        ScoringRule(30, "avg_cloud_cover", lambda cloud: cloud.between(20, 80)),
        ScoringRule(20, "max_wind_speed", lambda wind: wind < 50),
    ),
    "stay_home": (
        ScoringRule(40, "extreme_hours", lambda hours: hours > 0),
        ScoringRule(30, "total_precipitation", lambda rain: rain > 10),
        ScoringRule(20, "max_wind_speed", lambda wind: wind > 50),
        ScoringRule(10, "avg_temp", lambda temp: ~temp.between(-5, 32)),
    ),
}
INDOORS = "stay_home"

# Dashboard verdict labels from worst to best, and the minimum score for each label after the first.
VERDICTS = ("Nu recomandam", "Acceptabil", "Bun", "Excelent")
VERDICT_LIMITS = (40, 60, 80)


def scores(days: DataFrame) -> DataFrame:
    """Compute a score from 0 to 100 and a verdict for each city, date and activity."""
    score_structs = [
        F.struct(
            F.lit(activity).alias("activity"),
            sum(rule.earned() for rule in rules).alias("score"),
        )
        for activity, rules in ACTIVITIES.items()
    ]
    scored_df = days.select("city", "date", F.inline(F.array(*score_structs)))
    return scored_df.withColumn(
        "verdict", bucketize(F.col("score"), VERDICT_LIMITS, VERDICTS)
    )


def explain_scores(days: DataFrame) -> DataFrame:
    """Break each score down into one row per rule, with the tested value, status and points awarded."""
    rule_structs = [
        F.struct(
            F.lit(activity).alias("activity"),
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule.measure).alias("measure"),
            F.col(rule.measure).cast("double").alias("value"),
            rule.holds().alias("status"),
            F.lit(rule.points).alias("points"),
        )
        for activity, rules in ACTIVITIES.items()
        for rule_no, rule in enumerate(rules, start=1)
    ]
    is_met = F.col("status")
    return days.select("city", "date", F.inline(F.array(*rule_structs))).withColumns(
        {
            "status": F.when(is_met, "met")
            .when(~is_met, "not_met")
            .otherwise("missing"),
            "points": F.when(is_met, F.col("points")).otherwise(0),
        }
    )


def best_cities(days: DataFrame, stations: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` stations with an acceptable score or better, per country, date and outdoor activity."""
    recommended_df = scores(days).filter(
        (F.col("activity") != INDOORS) & (F.col("score") >= VERDICT_LIMITS[0])
    )
    enriched_df = recommended_df.join(
        stations.select("city", "country", "display"), "city"
    )
    top_df = top_n_per_group(
        enriched_df, ["country", "date", "activity"], [F.desc("score"), "city"], limit
    )
    return top_df.select(
        "country", "date", "activity", "position", "city", "display", "score", "verdict"
    )
