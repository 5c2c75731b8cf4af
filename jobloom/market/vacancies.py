"""How long vacancies stay open and how often they are reposted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from jobloom.cleaning.standardize import normalize_strings

_VACANCY_KEYS = ("title", "company", "location")


def repost_chains(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find chains of two or more postings of a vacancy, each at most ``max_gap_days`` after the previous one.

    A chain can only break between dates, so postings are first aggregated to one row per vacancy and date. This
    bounds each window partition by the number of dates, however often the vacancy was posted.
    """
    vacancy = struct(*[lower(name).alias(name) for name in _VACANCY_KEYS]).alias(
        "vacancy"
    )
    dated_salary = when(
        isnotnull("salary_midpoint"), struct("date_posted", "job_id", "salary_midpoint")
    )
    daily_postings = postings.groupBy(vacancy, "date_posted").agg(
        count("*").alias("postings"),
        F.min(struct("date_posted", "job_id", *_VACANCY_KEYS)).alias("first"),
        count("salary_midpoint").alias("salaries"),
        F.min(dated_salary).alias("first_pay"),
        F.max(dated_salary).alias("last_pay"),
    )
    date_window = Window.partitionBy("vacancy").orderBy("date_posted")
    gap_days = datediff("date_posted", lag("date_posted").over(date_window))
    salary_change = (
        F.max("last_pay")["salary_midpoint"] - F.min("first_pay")["salary_midpoint"]
    )
    return (
        daily_postings.withColumn("gap", gap_days)
        .withColumn("chain", count_if(col("gap") > max_gap_days).over(date_window))
        .groupBy("vacancy", "chain")
        .agg(
            F.min("first")["job_id"].alias("first_job_id"),
            *[F.min("first")[name].alias(name) for name in _VACANCY_KEYS],
            F.sum("postings").alias("postings"),
            F.min("date_posted").alias("first_posted"),
            F.max("date_posted").alias("last_posted"),
            when(F.sum("salaries") >= 2, salary_change).alias("salary_change"),
        )
        .filter(col("postings") >= 2)
        .drop("vacancy", "chain")
    )


def open_postings_daily(raw: DataFrame) -> DataFrame:
    """Count open jobs per role and day. A job is open from its first to its last scrape date, inclusive.

    The count is a running sum of daily openings minus closings, which avoids exploding each job into one row per day.
    """
    sightings = normalize_strings(
        raw.select("seq", "job_id", "role_category", "scraped_at")
    ).dropna()
    scrape_date = col("scraped_at").cast("date")
    jobs = sightings.groupBy("job_id").agg(
        min_by("role_category", "seq").alias("role_category"),
        array(F.min(scrape_date), F.max(scrape_date)).alias("span"),
    )
    daily_changes = (
        jobs.select("role_category", posexplode("span").alias("end", "date"))
        .groupBy("role_category", "date")
        .agg(
            count_if(col("end") == 0).alias("opened"),
            count_if(col("end") == 1).alias("closed"),
        )
    )
    date_window = Window.partitionBy("role_category").orderBy("date")
    running_totals = daily_changes.withColumn(
        "staying", F.sum(col("opened") - col("closed")).over(date_window)
    )
    unchanged_until = when(
        col("staying") > 0, date_sub(lead("date").over(date_window), 1)
    )
    daily_totals = running_totals.withColumn(
        "until", coalesce(unchanged_until, "date")
    ).withColumn("offset", explode(sequence(lit(0), datediff("until", "date"))))
    opened, closed = (
        when(col("offset") == 0, col(name)).otherwise(0)
        for name in ("opened", "closed")
    )
    return daily_totals.select(
        "role_category",
        date_add("date", "offset").alias("day"),
        (col("staying") + closed).alias("open_jobs"),
        opened.alias("first_seen_jobs"),
        closed.alias("last_seen_jobs"),
    )
