"""Forecast daily new postings per role from a weekly trend and market-wide day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from jobloom.functions.dates import date_literal
from jobloom.functions.numbers import share
from jobloom.sources.workspace import checkpoint

_BASELINE_DAYS = 28


def hiring_forecast(
    postings: DataFrame, start_date: date, days: int = 14, decay: float = 0.9
) -> DataFrame:
    """Forecast from the postings before ``start_date``, alongside actual counts and a constant ``baseline_postings``.

    The trend is a weighted linear fit to weekly totals, where each week has ``decay`` times the weight of the next.
    """
    start = date_literal(start_date)
    daily = checkpoint(
        postings.groupBy(
            "role_category", datediff("date_posted", start).alias("offset")
        ).count()
    )
    history = daily.filter("offset < 0")
    week = floor(col("offset") / 7).cast("int")
    weekday = pmod("offset", lit(7))

    weighted_count = col("count") * F.pow(decay, -week)
    weekday_shares = history.select(
        array(
            [
                share(
                    F.sum(when(weekday == day, weighted_count)), F.sum(weighted_count)
                )
                for day in range(7)
            ]
        )
    )
    future = _fit_weekly_trends(history, week, decay).withColumn(
        "offset", explode(sequence(lit(0), lit(days - 1)))
    )
    weekly_total = greatest(col("level") + col("slope") * week, lit(0.0))
    return future.join(daily, ["role_category", "offset"], "left").select(
        "role_category",
        date_add(start, "offset").alias("day"),
        (weekly_total * get(weekday_shares.scalar(), weekday)).alias(
            "forecast_postings"
        ),
        zeroifnull("count").alias("actual_postings"),
        "baseline_postings",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of the baseline (each role's recent daily mean)."""
    return forecast.agg(
        F.sum(F.abs(col("forecast_postings") - col("actual_postings"))).alias(
            "model_error"
        ),
        F.sum(F.abs(col("baseline_postings") - col("actual_postings"))).alias(
            "baseline_error"
        ),
    )


def _fit_weekly_trends(history: DataFrame, week: Column, decay: float) -> DataFrame:
    """Fit each role's level at week 0 and slope per week. Weeks without postings are zero-filled."""
    week_spine = (
        history.groupBy("role_category")
        .agg(F.min(week).alias("first"))
        .select(
            "role_category",
            explode(sequence("first", lit(-1))).alias("week"),
            lit(0).alias("count"),
        )
    )
    weekly_totals = (
        week_spine.union(history.select("role_category", week, "count"))
        .groupBy("role_category", "week")
        .agg(F.sum("count").alias("total"))
    )
    x = col("week").cast("double")
    y = col("total")
    weight = F.pow(decay, -col("week"))

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    # Adding 1 to the variance of the weeks shrinks the slope towards zero for roles with little history.
    slope = (mean(x * y) - mean(x) * mean(y)) / (mean(x * x) - mean(x) ** 2 + 1)
    recent_total = F.sum(when(x >= -_BASELINE_DAYS / 7, y))
    return weekly_totals.groupBy("role_category").agg(
        (mean(y) - slope * mean(x)).alias("level"),
        slope.alias("slope"),
        (recent_total / _BASELINE_DAYS).alias("baseline_postings"),
    )
