"""Upsert, retention and consistency checks for the two archive tables. No function modifies its inputs."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    row_number,
    struct,
    when,
    zeroifnull,
)

from jobloom.cleaning.duplicates import dedup_by_id
from jobloom.cleaning.skill_lists import SkillRules, explode_skills, build_rules_table
from jobloom.functions.dates import date_literal, is_older_than
from jobloom.operators.joins import join_lookup, unseen
from jobloom.operators.ranking import first_per_key
from jobloom.rules import MAX_AGE_DAYS, SKILL_RULES
from jobloom.schemas import DENORMALIZED_SKILL_COLUMNS
from jobloom.sources.tables import ArchiveTables
from jobloom.sources.workspace import measure


def with_skill_row_count(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Add ``skill_rows``: the number of skill rows with the posting's id."""
    counts = skills.groupBy("job_id").agg(count("*").alias("skill_rows"))
    return postings.join(counts, "job_id", "left").fillna(0, ["skill_rows"])


def get_archivable_postings(cleaned_df: DataFrame) -> DataFrame:
    """Drop postings with a null ``job_id`` and keep the first row per id, since trimming can create duplicate ids."""
    return dedup_by_id(cleaned_df.dropna(subset="job_id"))


def kept_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing rows whose ``job_id`` is not in ``incoming``, which a merge leaves unchanged."""
    return existing.join(incoming.select("job_id"), "job_id", "left_anti")


def merge(
    archive: ArchiveTables,
    incoming: DataFrame,
    unchanged_postings: DataFrame | None = None,
) -> ArchiveTables:
    """Upsert the output of ``get_archivable_postings`` into both tables, replacing all rows with a matching ``job_id``.

    If ``kept_rows`` is already computed for the postings, pass it as ``unchanged_postings`` to skip that anti join.
    """
    unchanged_postings = (
        kept_rows(archive.postings, incoming)
        if unchanged_postings is None
        else unchanged_postings
    )
    return ArchiveTables(
        unchanged_postings.unionByName(incoming.select(archive.postings.columns)),
        kept_rows(archive.skills, incoming).unionByName(
            explode_skills(incoming).select(archive.skills.columns)
        ),
    )


def get_merge_actions(
    existing_postings: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str] = ("job_id",),
) -> DataFrame:
    """Return the given ``columns`` of each incoming posting with its merge ``action``: ``updated`` or ``inserted``."""
    existing_ids = existing_postings.select("job_id", lit("updated").alias("action"))
    return (
        incoming.select(*columns)
        .join(existing_ids, "job_id", "left")
        .fillna("inserted", ["action"])
    )


def get_merge_results(existing_postings: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming postings with their merge ``action`` and post-merge ``skill_rows`` count.

    An id that is duplicated in the archive yields one row per match, numbered from 1 in ``match``.
    """
    skill_count = (
        array_size("skills_list") if "skills_list" in incoming.columns else lit(0)
    )
    match_number = row_number().over(Window.partitionBy("job_id").orderBy("job_id"))
    actions = get_merge_actions(existing_postings, incoming, incoming.columns)
    return actions.withColumns(
        {"skill_rows": zeroifnull(skill_count).cast("bigint"), "match": match_number}
    )


class RetentionPlan:
    """Identify archive rows older than the retention period. The expired ids are computed once and materialised.

    Skill rows expire with their posting; only orphaned skill rows expire based on their own date.
    """

    def __init__(
        self, archive: ArchiveTables, as_of: datetime, max_age_days: int = MAX_AGE_DAYS
    ):
        self._too_old = is_older_than(col("date_posted"), as_of, max_age_days)
        expired = archive.postings.filter(self._too_old).select("job_id")
        candidates = (
            archive.skills.filter(self._too_old)
            .select("job_id")
            .distinct()
            .join(expired, "job_id", "left_anti")
        )
        orphans = unseen(candidates, archive.postings, ["job_id"]).withColumn(
            "had_posting", lit(False)
        )
        self._ids = measure(orphans.union(expired.withColumn("had_posting", lit(True))))

    def removed(self, tables: ArchiveTables) -> ArchiveTables:
        """Return the expired rows of ``tables``, which may be the full archive or any subset of it."""
        return self._selected(tables, lambda is_expired: is_expired)

    def remaining(self, tables: ArchiveTables) -> ArchiveTables:
        """Return the retained rows of ``tables``, which may be the full archive or any subset of it."""
        return self._selected(
            tables, lambda is_expired: ~is_expired | is_expired.isNull()
        )

    def _selected(
        self, tables: ArchiveTables, predicate: Callable[[Column], Column]
    ) -> ArchiveTables:
        flagged = tables.skills.join(self._ids.hinted(self._ids.rows), "job_id", "left")
        skills = flagged.filter(
            predicate(isnotnull("had_posting") & (col("had_posting") | self._too_old))
        )
        return ArchiveTables(
            tables.postings.filter(predicate(self._too_old)),
            skills.select(tables.skills.columns),
        )


def with_days_since_posted(postings: DataFrame, today: date) -> DataFrame:
    """Set ``days_since_posted`` to the number of days from ``date_posted`` to ``today``."""
    return postings.withColumn(
        "days_since_posted", datediff(date_literal(today), "date_posted")
    )


def get_merge_changed_dates(
    archive: ArchiveTables, incoming: DataFrame
) -> ArchiveTables:
    """Return, for each table, the ``date_posted`` of the rows that ``merge`` deletes or inserts."""
    ids = incoming.select("job_id")
    dates = incoming.select("date_posted")
    return ArchiveTables(
        *[
            df.join(ids, "job_id", "left_semi").select("date_posted").union(dates)
            for df in archive
        ]
    )


def realias_skills(skills: DataFrame, rules: SkillRules = SKILL_RULES) -> DataFrame:
    """Map skills to their canonical names and drop blocked skills. Each canonical name is an implicit alias of itself.

    A job's rows that map to the same name are deduplicated, keeping the row whose original name sorts first.
    ``merged_rows`` is the row count before deduplication.
    """
    rules_df = build_rules_table(skills.sparkSession, rules)
    self_aliases = rules_df.dropna(subset="skill").select(
        lower("skill").alias("spelling"), "skill"
    )
    alias_lookup = first_per_key(
        rules_df.withColumn("implied", lit(False)).unionByName(
            self_aliases.withColumn("implied", lit(True))
        ),
        ["spelling"],
        "implied",
        "skill",
    ).select(
        "spelling", col("skill").alias("standard"), isnull("skill").alias("blocked")
    )

    other_cols = [name for name in skills.columns if name not in ("job_id", "skill")]
    return (
        join_lookup(
            skills.withColumn("spelling", lower("skill")),
            alias_lookup,
            ["spelling"],
            "left",
        )
        .filter("blocked IS NOT TRUE")
        .groupBy("job_id", coalesce("standard", "skill").alias("renamed"))
        .agg(
            F.min(struct("skill", *other_cols)).alias("first"),
            count("*").alias("merged_rows"),
        )
        .select(
            "job_id",
            col("renamed").alias("skill"),
            *[f"first.{name}" for name in other_cols],
            "merged_rows",
        )
    )


def find_inconsistencies(archive: ArchiveTables) -> DataFrame:
    """Return one row per job id and inconsistency type: ``orphan_skills``, ``no_skills`` or ``stale_<column>``.

    A job's skill rows nearly always share the same denormalised values, so they are pre-aggregated before the join.
    """
    skill_counts = archive.skills.groupBy("job_id", *DENORMALIZED_SKILL_COLUMNS).count()
    skills_df = skill_counts.select(
        "job_id", struct(*DENORMALIZED_SKILL_COLUMNS).alias("copy"), "count"
    )
    postings_df = archive.postings.select(
        "job_id", struct(*DENORMALIZED_SKILL_COLUMNS).alias("original")
    )
    actual = col("copy")
    expected = col("original")
    stale = [
        when(~actual[name].eqNullSafe(expected[name]), f"stale_{name}")
        for name in DENORMALIZED_SKILL_COLUMNS
    ]
    problems = (
        when(expected.isNull(), array(lit("orphan_skills")))
        .when(actual.isNull(), array(lit("no_skills")))
        .otherwise(array(stale))
    )
    return (
        skills_df.join(postings_df, "job_id", "full")
        .withColumn("problem", explode(problems))
        .dropna(subset="problem")
        .groupBy("job_id", "problem")
        .agg(zeroifnull(F.sum("count")).alias("skill_rows"))
    )
