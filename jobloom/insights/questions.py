"""Specs for the twelve job market insights: result tables, headline facts and report layout."""

import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame

from jobloom.insights import demand, headlines, pay
from jobloom.insights.answer_tables import (
    JsonLayout,
    pivoted_layout,
    grouped_rows_layout,
)
from jobloom.operators.counts import WEIGHT_COLUMN, to_weighted_rows
from jobloom.schemas import FACETS
from jobloom.session import get_shuffle_partitions
from jobloom.sources.workspace import checkpoint


@dataclass(frozen=True)
class TableSpec:
    """Spec for one result table: compute function, ``SharedAggregates`` inputs, sort order, name and JSON layout."""

    compute: Callable[..., DataFrame]
    inputs: Sequence[str]
    order: Sequence[str] = ("rank",)
    name: str = "data"
    nesting: JsonLayout | None = None
    also_listed_as: str | None = None


@dataclass(frozen=True)
class InsightSpec:
    """Spec for one insight. ``facts`` format ``sentence`` and ``figures`` format ``detail``; both read the last table."""

    key: str
    title: str
    tables: Sequence[TableSpec]
    facts: Callable[[], headlines.Facts]
    sentence: str
    figures: Callable[[], dict[str, Column]] = dict
    detail: str | None = None


class SharedAggregates:
    """Pre-aggregated counts that insights read instead of raw posting and skill rows. Each is computed once, lazily.

    ``extra_keys`` are added to the grouping keys, and ``regroup`` can map them to the groups to report on. Counts used
    only for the median salary per value of a single column are passed to ``regroup_medians`` instead, if provided.
    """

    # Aggregate name -> (source, grouping keys). Missing key columns are skipped, so only insights that need them fail.
    _DEFINITIONS = {
        "postings": (
            "postings",
            ("role_category", "remote_type", "date_posted", "days_since_posted"),
        ),
        "salaries": ("postings", (*FACETS, "salary_midpoint")),
        "places": ("postings", ("location", "salary_midpoint")),
        "skills": ("skills", ("role_category", "skill")),
        "skill_salaries": ("skills", ("skill", "salary_midpoint")),
        "cohort": ("cohort", ()),
        "cohort_skills": ("cohort_skills", ("skill",)),
    }
    _SHARED = ("postings", "salaries", "skills")
    _MEDIANS_PER = {"places": "location", "skill_salaries": "skill"}

    def __init__(
        self,
        postings: DataFrame,
        skills: DataFrame | None,
        extra_keys: Sequence[str] = (),
        regroup: Callable[[DataFrame], DataFrame] = lambda counts: counts,
        regroup_medians: Callable[[DataFrame, str], DataFrame] | None = None,
    ):
        self._postings, self._skills = postings, skills
        self._carried = extra_keys
        self._regroup = regroup
        self._regroup_medians = regroup_medians
        self._taken: dict[str, Any] = {}
        self._locks = defaultdict(threading.Lock)

    def __getitem__(self, name: str) -> DataFrame:
        source, keys = self._DEFINITIONS[name]
        source_df = self._rows(source)
        if name not in self._SHARED and not self._carried:
            return source_df
        group_keys = [
            key
            for key in dict.fromkeys((*self._carried, *keys))
            if key in source_df.columns
        ]
        counts = self._once(
            name, lambda: self._stored(to_weighted_rows(source_df, *group_keys))
        )
        if self._regroup_medians and name in self._MEDIANS_PER:
            return self._regroup_medians(counts, self._MEDIANS_PER[name])
        return self._regroup(counts)

    def _stored(self, counts: DataFrame) -> DataFrame:
        if not self._carried:
            return checkpoint(counts)
        # Repartition because Spark sizes tasks by their input, but regrouping can fan out each row many times.
        # Co-locate rows whose copies will be summed together, so partial aggregation merges them before any shuffle.
        partition_keys = [
            name
            for name in counts.columns
            if name not in (*self._carried, *FACETS, WEIGHT_COLUMN)
        ]
        partitioned_df = counts.repartition(
            get_shuffle_partitions(counts.sparkSession), *partition_keys
        )
        return checkpoint(
            partitioned_df.sortWithinPartitions(*partition_keys)
            if partition_keys
            else partitioned_df
        )

    def _rows(self, source: str) -> DataFrame:
        if source == "postings":
            return self._postings
        if self._skills is None:
            raise LookupError(
                "there is no skill table, and the postings have no skills_list"
            )
        if source == "skills":
            return self._skills
        cohort_jobs, cohort_skills = self._once(
            "seeds",
            lambda: demand.build_seed_skill_cohort(
                self._skills, job_columns=self._carried
            ),
        )
        return cohort_jobs if source == "cohort" else cohort_skills

    def _once(self, name: str, compute: Callable[[], Any]) -> Any:
        with self._locks[name]:
            if name not in self._taken:
                self._taken[name] = compute()
            return self._taken[name]


INSIGHT_SPECS = (
    InsightSpec(
        "role_growth",
        "Roles by growth in their share of postings",
        [TableSpec(demand.role_growth_ranking, ["postings"])],
        partial(headlines.leaders, "role_category", "growth_index"),
        "{names} is gaining share fastest ({0.value:+.0f}%).",
    ),
    InsightSpec(
        "skill_salary_premium",
        "Skills that pay above the market",
        [TableSpec(pay.skill_salary_premium, ["salaries", "skill_salaries"])],
        partial(headlines.leaders, "skill", "salary_premium_pct", 2),
        "The best-paid skills are {names}, at up to {0.value:+.1f}% against the market median.",
        headlines.market_median,
        "That median is ${market_median:,.0f}.",
    ),
    InsightSpec(
        "remote_trend",
        "Work modes month by month",
        [
            TableSpec(
                demand.remote_work_trend,
                ["postings"],
                ["month", "remote_type"],
                nesting=pivoted_layout("month", "remote_type", "share_pct"),
                also_listed_as="counts",
            )
        ],
        headlines.remote_share_change,
        "The remote share of postings {0.label} ({0.value:+.1f} points from the first month to the last).",
        headlines.remote_shares,
        "It went from {first_share_pct:.1f}% to {last_share_pct:.1f}%.",
    ),
    InsightSpec(
        "salary_by_tier",
        "Pay across company tiers",
        [
            TableSpec(
                pay.salary_by_company_tier,
                ["salaries"],
                ["company_tier", "role_category"],
            ),
            TableSpec(pay.salary_by_tier_overall, ["salaries"], name="overall_by_tier"),
        ],
        headlines.tier_extremes,
        "Median pay runs from ${1.value:,.0f} ({1.label}) to ${0.value:,.0f} ({0.label}).",
    ),
    InsightSpec(
        "top_skills",
        "Most demanded skills",
        [TableSpec(demand.top_skills_overall, ["postings", "skills"])],
        partial(headlines.leaders, "skill", "job_count", 3),
        "Employers ask most often for {names}.",
    ),
    InsightSpec(
        "skills_by_role",
        "What each role asks for",
        [
            TableSpec(
                demand.skills_by_role,
                ["skills"],
                ["role_category", "rank"],
                nesting=grouped_rows_layout("role_category"),
            )
        ],
        dict,
        "Each role has its own list of leading skills.",
    ),
    InsightSpec(
        "salary_seniority",
        "Pay along the career ladder",
        [TableSpec(pay.salary_by_seniority, ["salaries"], ["level_order"])],
        headlines.career_multiplier,
        "The highest level pays {0.value:.1f} times as much as the lowest.",
    ),
    InsightSpec(
        "remote_salary_gap",
        "Pay across work modes",
        [
            TableSpec(
                pay.remote_salary_gap, ["salaries"], ["remote_type", "role_category"]
            ),
            TableSpec(
                pay.remote_salary_overall, ["salaries"], ["remote_type"], name="overall"
            ),
        ],
        headlines.remote_pay_gap,
        "Working remotely comes with a pay {0.label} ({0.value:+.1f}%).",
        headlines.work_mode_medians,
        "The medians are ${remote_median:,.0f} remote and ${on_site_median:,.0f} on site.",
    ),
    InsightSpec(
        "salary_range_width",
        "How widely pay varies within each role",
        [TableSpec(pay.salary_range_width, ["salaries"])],
        partial(headlines.leaders, "role_category", "range_width"),
        "Pay varies most in {names}: ${0.value:,.0f} lie between the 10th and the 90th percentile.",
    ),
    InsightSpec(
        "llm_cooccurrence",
        "What else AI postings ask for",
        [TableSpec(demand.cohort_skills, ["cohort", "cohort_skills"])],
        partial(headlines.leaders, "skill", "pct_of_llm_jobs"),
        "{0.value:.0f}% of AI postings also ask for {names}.",
    ),
    InsightSpec(
        "hiring_velocity",
        "Postings week by week",
        [
            TableSpec(
                demand.hiring_velocity, ["postings"], ["week_start", "role_category"]
            ),
            TableSpec(
                demand.weekly_hiring_total,
                ["postings"],
                ["week_start"],
                name="weekly_total",
            ),
        ],
        headlines.hiring_trend,
        "Hiring is {0.label}: lately postings changed by {0.value:+.1f}% a week.",
    ),
    InsightSpec(
        "location_salary",
        "Pay across locations",
        [TableSpec(pay.location_salary_heat, ["places"])],
        headlines.best_paying_place,
        "{0.label} pays best, with a median of ${0.value:,.0f} over {1.value:,.0f} postings.",
    ),
)
