"""Build the report covering all twelve job market insights.

Result tables, row counts, headline facts and JSON serialisation are all computed in Spark. The facts are collected to
the driver.
"""

import logging
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from jobloom.cleaning.skill_lists import explode_skills
from jobloom.concurrency import run_concurrently
from jobloom.insights.answer_tables import ResultTable
from jobloom.insights.headlines import Fact, sentence
from jobloom.insights.questions import INSIGHT_SPECS, InsightSpec, SharedAggregates
from jobloom.sources.tables import create_local_df

FACT_SCHEMA = "report_key string, metric string, label string, value double"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsightResult:
    """The result of one insight: headline facts, tables by name and supporting figures, or an error if it failed."""

    question: InsightSpec
    facts: dict[str, Fact]
    tables: dict[str, ResultTable] = field(default_factory=dict)
    figures: dict[str, float | None] = field(default_factory=dict)
    error: str | None = None

    @property
    def sentence(self) -> str | None:
        if self.error:
            return None
        summary = sentence(self.question.sentence, list(self.facts.values()))
        detail = self.question.detail
        return (
            f"{summary} {detail.format(**self.figures)}"
            if detail and None not in self.figures.values()
            else summary
        )

    def entry(self) -> dict[str, Any]:
        if self.error:
            return {"error": self.error}
        entry = {"title": self.question.title, "insight": self.sentence}
        for table_spec, table in zip(self.question.tables, self.tables.values()):
            entry[table_spec.name] = (
                table.nested() if table_spec.nesting else table.listed()
            )
            if table_spec.also_listed_as:
                entry[table_spec.also_listed_as] = table.listed()
        return entry | self.figures

    def as_json(self) -> Column:
        """Serialise the result tables as a single JSON object."""
        members = [
            concat(lit(f'"{name}":'), table.as_json())
            for name, table in self.tables.items()
        ]
        return (
            concat(lit("{"), concat_ws(",", *members), lit("}"))
            if members
            else lit(None).cast("string")
        )


@dataclass(frozen=True)
class InsightReport:
    total_jobs: int
    answers: list[InsightResult]

    @classmethod
    def of(
        cls, postings: DataFrame, skills: DataFrame | None = None
    ) -> "InsightReport":
        """Compute all insights concurrently. A failed insight records its error without stopping the others.

        If ``skills`` is omitted, it is derived from the postings' ``skills_list`` column when present.
        """
        if skills is None and "skills_list" in postings.columns:
            skills = explode_skills(postings)
        aggregates = SharedAggregates(postings, skills)
        tasks = [partial(_compute_insight, spec, aggregates) for spec in INSIGHT_SPECS]
        total_jobs, *results = run_concurrently(
            postings.sparkSession, postings.count, *tasks
        )
        return cls(total_jobs, results)

    @property
    def errors(self) -> dict[str, str]:
        return {
            result.question.key: result.error for result in self.answers if result.error
        }

    def document(self, generated_at: datetime) -> dict[str, Any]:
        """Return the report as a JSON document to pass to ``write_json``."""
        return {
            "generated_at": generated_at.isoformat(),
            "total_jobs_analyzed": self.total_jobs,
            "insights": {
                result.question.key: result.entry() for result in self.answers
            },
        }

    def facts(self) -> list[tuple[str, str, str | None, float | None]]:
        """Return the headline facts as ``FACT_SCHEMA`` rows. Unavailable facts have a null label and value."""
        return [
            (result.question.key, name, *fact)
            for result in self.answers
            for name, fact in result.facts.items()
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per insight."""
        schema = """
            report_key string, total_jobs_analyzed bigint, data_rows bigint, extra_rows bigint,
            title string, insight string, result_json string, error string
        """
        json_cases = [
            when(col("report_key") == result.question.key, result.as_json())
            for result in self.answers
        ]
        return create_local_df(spark, map(self._row, self.answers), schema).withColumn(
            "result_json", coalesce(*json_cases)
        )

    def _row(self, result: InsightResult) -> tuple:
        data_rows, extra_rows, *_ = (
            *(table.count for table in result.tables.values()),
            None,
            None,
        )
        spec = result.question
        return (
            spec.key,
            self.total_jobs,
            data_rows,
            extra_rows,
            spec.title,
            result.sentence,
            None,
            result.error,
        )


def _compute_insight(question: InsightSpec, tallies: SharedAggregates) -> InsightResult:
    fact_exprs = question.facts()
    figure_exprs = question.figures()
    last_spec = question.tables[-1]
    tables = {}
    try:
        for spec in question.tables:
            df = spec.compute(*[tallies[name] for name in spec.inputs])
            tables[spec.name] = ResultTable(
                df,
                spec.order,
                fact_exprs | figure_exprs if spec is last_spec else {},
                spec.nesting,
            )
    except Exception as exc:
        _log.exception("could not answer %s", question.key)
        return InsightResult(
            question,
            dict.fromkeys(fact_exprs, Fact()),
            error=f"{type(exc).__name__}: {exc}",
        )
    metric_values = tables[last_spec.name].figures
    facts = {metric: Fact(*metric_values[metric] or ()) for metric in fact_exprs}
    return InsightResult(
        question, facts, tables, {name: metric_values[name] for name in figure_exprs}
    )
