"""Headline facts and summary sentences for the insight queries.

Each fact is an aggregate over a query's result rows, so it costs the same for one market or for every saved filter,
regardless of result size. With too few rows, a fact has a null value instead of raising an error.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from jobloom.rules import ON_SITE, REMOTE, SENIORITY_LEVELS

# Metric name -> aggregate expression that returns a (label, value) struct.
Facts = dict[str, Column]

_TREND_WEEKS = 4


class Fact(NamedTuple):
    label: str | None = None
    value: float | None = None


def sentence(template: str, facts: Sequence[Fact]) -> str:
    """Format a template with the facts as positional arguments and their comma-separated labels as ``names``."""
    if facts and facts[0].value is None:
        return "There are too few postings to tell."
    return template.format(
        *facts, names=", ".join(fact.label for fact in facts if fact.label is not None)
    )


def leaders(label: str, value: str, count: int = 1) -> Facts:
    """Return a fact for each of the top ``count`` ranked rows, up to three."""
    metrics = ("top", "second", "third")[:count]
    return {
        metric: F.max(when(col("rank") == rank, _fact_struct(label, value)))
        for rank, metric in enumerate(metrics, 1)
    }


def market_median() -> dict[str, Column]:
    return {"market_median": F.max("market_median")}


def remote_shares() -> dict[str, Column]:
    remote_month = when(col("remote_type") == REMOTE, col("month"))
    return {
        "first_share_pct": min_by("share_pct", remote_month),
        "last_share_pct": max_by("share_pct", remote_month),
    }


def remote_share_change() -> Facts:
    first_share, last_share = remote_shares().values()
    return {
        "change": _fact_by_sign(
            zeroifnull(last_share - first_share), "increased", "decreased"
        )
    }


def tier_extremes() -> Facts:
    tier_fact = _fact_struct("company_tier", "median_salary")
    return {"top": min_by(tier_fact, "rank"), "bottom": max_by(tier_fact, "rank")}


def career_multiplier() -> Facts:
    entry_level_median, top_level_median = (
        _value_for_key("median", "seniority", SENIORITY_LEVELS[i]) for i in (0, -1)
    )
    return {
        "multiplier": _fact_struct(
            lit(None), try_divide(top_level_median, entry_level_median)
        )
    }


def work_mode_medians() -> dict[str, Column]:
    modes = {"remote_median": REMOTE, "on_site_median": ON_SITE}
    return {
        name: _value_for_key("salary_midpoint", "remote_type", mode)
        for name, mode in modes.items()
    }


def remote_pay_gap() -> Facts:
    remote_median, on_site_median = work_mode_medians().values()
    gap_pct = (
        try_divide(zeroifnull(remote_median) - on_site_median, on_site_median) * 100
    )
    return {"gap": _fact_by_sign(zeroifnull(gap_pct), "premium", "penalty")}


def hiring_trend() -> Facts:
    weeks_desc = sort_array(
        collect_list(struct("week_start", "wow_change_pct")), asc=False
    )
    recent_changes = array_compact(
        F.slice(weeks_desc["wow_change_pct"], 1, _TREND_WEEKS)
    )
    total = aggregate(recent_changes, lit(0.0), lambda acc, change: acc + change)
    return {
        "trend": _fact_by_sign(
            try_divide(total, size(recent_changes)), "accelerating", "decelerating"
        )
    }


def best_paying_place() -> Facts:
    return {
        **leaders("location", "median_salary"),
        "top_count": leaders("location", "count")["top"],
    }


def _fact_struct(label: Column | str, value: Column | str) -> Column:
    return struct(label, value).cast("struct<label: string, value: double>")


def _fact_by_sign(
    value: Column, positive_label: str, non_positive_label: str
) -> Column:
    return _fact_struct(
        when(value > 0, positive_label).when(value <= 0, non_positive_label), value
    )


def _value_for_key(value: str, key_col: str, key: str) -> Column:
    return F.max(when(col(key_col) == key, col(value)))
