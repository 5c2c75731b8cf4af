"""Parse free-form ``skills`` text into arrays of distinct canonical skill names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    size,
    sort_array,
    split,
    transform,
)

from jobloom import schemas
from jobloom.functions.text import (
    WHITE_SPACE,
    map_lookup,
    string_array,
    strip,
    tidy,
    title_case,
)
from jobloom.operators.joins import join_lookup
from jobloom.operators.projection import with_computed
from jobloom.rules import MIN_SKILL_LENGTH, SKILL_FLAGS, SKILL_RULES, SKILL_SEPARATORS
from jobloom.sources.tables import collect_at_most, create_local_df
from jobloom.sources.workspace import measure

# Lower-case spelling -> canonical name (None if blocked), or a DataFrame with the columns spelling and skill.
SkillRules = Mapping[str, str | None] | DataFrame

# For batch input, larger rule tables are joined instead of inlined in the query plan. The result is the same.
MAX_INLINE_RULES = 500


def parse_skills(postings: DataFrame, rules: SkillRules = SKILL_RULES) -> DataFrame:
    """Add ``skills_list``: the sorted, distinct canonical names in ``skills``, or an empty array if there are none.

    Tokens with no matching rule are title-cased. If the rules are a mapping or the input is streaming, the rules are
    inlined in the query plan, which avoids a shuffle. Streaming input with a rule table too large to broadcast
    raises ``ValueError``; parse each micro-batch instead, as the jobs in ``streaming`` do.
    """
    if "skills" not in postings.columns:
        return postings
    inlined_rules = _inline_rules(rules, postings.isStreaming)
    if inlined_rules is None:
        return _parse_by_join(postings, build_rules_table(postings.sparkSession, rules))
    skill_lookup = {spelling: skill or "" for spelling, skill in inlined_rules.items()}
    skill_names = transform(
        _split_skills(),
        lambda token: coalesce(map_lookup(token, skill_lookup), title_case(token)),
    )
    return with_computed(postings, skills_list=_as_skill_set(skill_names))


def summarize_skills(postings: DataFrame) -> DataFrame:
    """Add ``num_skills`` and ``skills_clean``, the pipe-delimited skill names."""
    if "skills_list" not in postings.columns:
        return postings
    return postings.withColumns(
        {
            "num_skills": size("skills_list"),
            "skills_clean": array_join("skills_list", "|"),
        }
    )


def flag_skills(
    postings: DataFrame, flags: Mapping[str, Sequence[str]] = SKILL_FLAGS
) -> DataFrame:
    """Add one boolean column per flag, true if the posting lists any of that flag's skills."""
    if "skills_list" not in postings.columns:
        return postings
    return postings.withColumns(
        {
            flag: arrays_overlap("skills_list", string_array(skills))
            for flag, skills in flags.items()
        }
    )


def clean_skills(postings: DataFrame, rules: SkillRules = SKILL_RULES) -> DataFrame:
    """Parse the skills, then add the summary and flag columns."""
    return flag_skills(summarize_skills(parse_skills(postings, rules)))


def explode_skills(postings: DataFrame) -> DataFrame:
    """Explode ``skills_list`` into the skill table, one row per posting and skill. Missing columns are null."""

    def column_or_null(name: str) -> Column:
        value = col(name) if name in postings.columns else lit(None)
        return value.cast(schemas.CLEANED_POSTINGS[name]).alias(name)

    return postings.select(
        column_or_null("seq"),
        column_or_null("job_id"),
        explode(column_or_null("skills_list")).alias("skill"),
        *map(
            column_or_null, (*schemas.DENORMALIZED_SKILL_COLUMNS, "is_high_growth_role")
        ),
    )


def build_rules_table(spark: SparkSession, rules: SkillRules) -> DataFrame:
    """Return the rules as a DataFrame with the columns ``spelling`` and ``skill``."""
    if isinstance(rules, DataFrame):
        return rules.select("spelling", "skill")
    return create_local_df(spark, rules.items(), schemas.to_ddl(schemas.SKILL_RULES))


def _inline_rules(
    rules: SkillRules, is_streaming: bool
) -> Mapping[str, str | None] | None:
    """Return the rules as a mapping, or None if the rule table should be joined instead."""
    if not isinstance(rules, DataFrame):
        return rules
    rows = collect_at_most(rules.select("spelling", "skill"), MAX_INLINE_RULES)
    if rows is None and is_streaming:
        measured_rules = measure(rules.select("spelling", "skill"))
        if not measured_rules.fits_broadcast:
            raise ValueError(
                "these skill rules are too large to broadcast; parse the stream's rows in foreachBatch"
            )
        rows = measured_rules.rows.collect()
    return None if rows is None else {row["spelling"]: row["skill"] for row in rows}


def _split_skills() -> Column:
    tokens = transform(
        split(lower(tidy("skills", WHITE_SPACE)), SKILL_SEPARATORS), strip
    )
    return coalesce(tokens, array())


def _as_skill_set(names: Column) -> Column:
    return sort_array(
        array_distinct(F.filter(names, lambda name: length(name) >= MIN_SKILL_LENGTH))
    )


def _parse_by_join(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve each distinct ``skills`` value once against a large rule table, then join back to the postings."""
    tokens = (
        postings.select("skills")
        .distinct()
        .select("skills", explode(_split_skills()).alias("spelling"))
    )
    skill_lookup = rules.select("spelling", coalesce("skill", lit("")).alias("name"))
    skill_name = coalesce("name", title_case(col("spelling")))
    skill_lists = (
        join_lookup(tokens, skill_lookup, ["spelling"], "left")
        .groupBy("skills")
        .agg(_as_skill_set(collect_set(skill_name)).alias("skills_list"))
    )
    parsed = join_lookup(postings.drop("skills_list"), skill_lists, ["skills"], "left")
    return parsed.withColumn("skills_list", coalesce("skills_list", array()))
