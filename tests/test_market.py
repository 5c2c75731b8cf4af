import math
from datetime import timedelta

import numpy as np
from pyspark.sql.functions import col, expr, lit

from jobloom.market import queries, summaries
from jobloom.market.employers import return_to_office_shifts
from jobloom.schemas import ARCHIVE_POSTINGS
from tests.brute_force import group_by
from tests.odd_tables import read_rows
from tests.support import make_df, values


def assert_within_one_percent_of_rank(estimates, salaries):
    salaries, size = sorted(salaries), len(salaries)
    for estimate, fraction in zip(
        estimates, summaries.PERCENTILES.values(), strict=True
    ):
        ranks = (
            math.floor((fraction - 0.01) * size),
            math.ceil((fraction + 0.01) * size) + 1,
        )
        low, high = (salaries[min(max(rank, 1), size) - 1] for rank in ranks)
        assert low <= estimate <= high


def test_exactly_halved_remote_share_is_flagged_as_pulled_back(spark):
    def make_rows(company, age, remote_count, total):
        modes = ["Remote"] * remote_count + ["Hybrid"] * (total - remote_count)
        return [
            {"company": company, "days_since_posted": age, "remote_type": mode}
            for mode in modes
        ]

    rows = (
        make_rows("half", 90, 3, 30)
        + make_rows("half", 91, 2, 10)
        + make_rows("few", 5, 0, 9)
        + make_rows("few", None, 10, 10)
    )
    shifts = return_to_office_shifts(make_df(spark, ARCHIVE_POSTINGS, rows))
    assert values(shifts, "company", "pulled_back") == [("few", False), ("half", True)]


def test_approx_salary_quantiles_are_within_rank_tolerance(spark, data_dir):
    valid_rows = [
        row
        for row in read_rows(data_dir, "archive_postings")
        if row["salary_midpoint"] and row["location"] is not None
    ]
    groups = group_by(valid_rows, lambda row: (row["role_category"], row["location"]))
    groups |= group_by(valid_rows, lambda row: (row["role_category"], None))
    actual = values(queries.approx_salary_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for role, location, posting_count, *estimates in actual:
        assert posting_count == len(groups[role, location])
        assert_within_one_percent_of_rank(
            estimates, [row["salary_midpoint"] for row in groups[role, location]]
        )


def test_sketches_stay_small_and_accurate_for_large_group(spark):
    postings = spark.range(400_000).select(
        lit("Data").alias("role_category"),
        lit("Oakby").alias("location"),
        expr("date_add(date'2025-01-28', int(id % 6))").alias("date_posted"),
        (30_000.0 + col("id")).alias("salary_midpoint"),
        expr("string(id div 4)").alias("company"),
    )
    salaries = summaries.summarize_salaries(postings)
    employers = summaries.summarize_employers(postings)
    assert all(
        len(sketch) < 32_000
        for df in (salaries, employers)
        for sketch, in values(df, "sketch")
    )
    assert_within_one_percent_of_rank(
        values(summaries.estimate_salary_percentiles(salaries))[0][3:],
        30_000 + np.arange(400_000),
    )
    assert (
        abs(summaries.estimate_hiring_companies(employers).first().companies - 100_000)
        < 5_000
    )


def test_approx_hiring_companies_are_within_tolerance(spark, data_dir):
    def get_role_and_week(row):
        return row["role_category"], row["date_posted"] - timedelta(
            row["date_posted"].weekday()
        )

    groups = group_by(read_rows(data_dir, "archive_postings"), get_role_and_week)
    actual = values(queries.approx_hiring_companies(spark, data_dir))
    assert len(actual) == len(groups)
    for role, monday, posting_count, *estimates in actual:
        assert posting_count == len(groups[role, monday])
        for estimate, window in zip(estimates, (1, 4)):
            exact = len(
                {
                    row["company"]
                    for lag in range(window)
                    for row in groups[role, monday - timedelta(weeks=lag)]
                }
            )
            assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)
