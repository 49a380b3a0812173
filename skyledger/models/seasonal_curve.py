"""A smooth annual temperature curve per city, which is a more stable baseline than per-calendar-day means."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def fit_seasonal_curves(daily_df: DataFrame, min_months: int = 5) -> DataFrame:
    """Fit ``avg_temp = level + cos_coef cos(x) + sin_coef sin(x)`` by least squares, where x is the annual phase.

    A single aggregation computes each city's covariances, and the two normal equations are solved in closed form
    on that row. Cities with data in fewer than ``min_months`` distinct calendar months are excluded.
    """
    phase = F.dayofyear("date") * (2 * math.pi / DAYS_PER_YEAR)
    moments = (
        daily_df.filter(F.col("avg_temp").isNotNull())
        .withColumns({"c": F.cos(phase), "s": F.sin(phase), "t": F.col("avg_temp")})
        .groupBy("city")
        .agg(
            F.count("*").alias("days"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, month)"))).alias("months"),
            *(F.avg(name).alias(name) for name in "cst"),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("cc", "cs", "ss", "ct", "st", "tt")
            ),
        )
        .filter(F.col("months") >= min_months)
    )
    determinant = moments.cc * moments.ss - moments.cs * moments.cs
    cos_coef = F.try_divide(
        moments.ct * moments.ss - moments.st * moments.cs, determinant
    )
    sin_coef = F.try_divide(
        moments.st * moments.cc - moments.ct * moments.cs, determinant
    )
    residual_variance = moments.tt - cos_coef * moments.ct - sin_coef * moments.st
    return moments.select(
        "city",
        "days",
        (moments.t - cos_coef * moments.c - sin_coef * moments.s).alias("level"),
        cos_coef.alias("cos_coef"),
        sin_coef.alias("sin_coef"),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
    )
