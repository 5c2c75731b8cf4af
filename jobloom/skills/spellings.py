"""Detection of skills that the rules miss: misspellings, and skills mentioned only in a description."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
)

from jobloom.cleaning.skill_lists import SkillRules, parse_skills, build_rules_table
from jobloom.functions.text import WORD_CHARACTERS, words
from jobloom.operators.edits import with_edit_patterns
from jobloom.operators.joins import join_lookup
from jobloom.operators.ranking import first_per_key
from jobloom.rules import SKILL_RULES
from jobloom.sources.workspace import checkpoint


def suggest_skill_aliases(
    skills: DataFrame,
    rules: SkillRules = SKILL_RULES,
    min_length: int = 4,
    min_ratio: int = 10,
) -> DataFrame:
    """For each skill without a rule, suggest the most frequent skill within one edit.

    The suggestion must be at least ``min_ratio`` times as frequent. Only the most frequent skill per edit pattern
    can be suggested, so each pattern is aggregated to that skill before the join.
    """
    counts = checkpoint(
        skills.groupBy("skill").count().withColumn("spelling", lower("skill"))
    )
    best_per_pattern = (
        with_edit_patterns(counts.filter(col("count") >= min_ratio), "spelling")
        .groupBy("pattern")
        .agg(
            F.min(struct((-col("count")).alias("rarity"), "skill", "spelling")).alias(
                "best"
            )
        )
    )
    rules_table = build_rules_table(skills.sparkSession, rules)
    unmatched_skills = counts.filter(length("skill") >= min_length).join(
        rules_table, "spelling", "left_anti"
    )
    return (
        with_edit_patterns(unmatched_skills, "spelling")
        .join(best_per_pattern, "pattern")
        .filter(
            (-col("best.rarity") >= min_ratio * col("count"))
            & (col("best.skill") != col("skill"))
        )
        .groupBy("skill", "spelling", "count")
        .agg(F.min("best").alias("best"))
        .select(
            "skill",
            col("best.skill").alias("suggested_skill"),
            col("count").alias("job_count"),
            (-col("best.rarity")).alias("suggested_job_count"),
            (col("best.spelling") != col("spelling")).cast("int").alias("edits"),
        )
    )


def find_phrase_mentions(df: DataFrame, text_col: str, phrases: DataFrame) -> DataFrame:
    """Join each row to every row of ``phrases`` whose lower-case ``phrase`` occurs in ``text_col`` as whole words.

    The phrase's first word is the join key, so a text is searched only for phrases whose first word it contains and
    the cost doesn't grow with the total number of phrases.
    """
    empty_word = lit("")
    first_word = coalesce(get(words("phrase"), 0), empty_word)
    phrases = phrases.filter("phrase != ''").distinct().withColumn("word", first_word)
    tokens = df.withColumn(
        "word", explode(array_distinct(array_append(words(text_col), empty_word)))
    )
    lower_text = lower(text_col)
    phrase = col("phrase")
    has_phrase = lower_text.contains(phrase) & _mark_word_boundaries(
        lower_text
    ).contains(_mark_word_boundaries(phrase))
    return (
        join_lookup(tokens, phrases, ["word"])
        .filter((phrase == col("word")) | has_phrase)
        .drop("word")
    )


def skills_from_descriptions(
    raw_postings: DataFrame, rules: SkillRules = SKILL_RULES
) -> DataFrame:
    """Find known skills that are in a posting's description but not its skill list, with the longest matched phrase."""
    with_description = raw_postings.select(
        "seq", "skills", "description_snippet"
    ).dropna(subset="description_snippet")
    phrase = explode(array(lower("spelling"), lower("skill"))).alias("phrase")
    phrases = (
        build_rules_table(raw_postings.sparkSession, rules)
        .dropna(subset="skill")
        .select("skill", phrase)
    )
    mentions = find_phrase_mentions(
        parse_skills(with_description, rules), "description_snippet", phrases
    )
    is_listed = exists(
        "skills_list", lambda listed_skill: lower(listed_skill) == lower("skill")
    )
    missing_skills = mentions.filter(~is_listed).select("seq", "skill", "phrase")
    return first_per_key(
        missing_skills, ["seq", "skill"], length("phrase").desc(), "phrase"
    )


def _mark_word_boundaries(lower_text: Column) -> Column:
    """Insert S wherever a phrase may start and E wherever one may end. Neither marker occurs in lower-case text."""
    return concat(
        lit("S"), regexp_replace(lower_text, f"[^{WORD_CHARACTERS}]", "E$0S"), lit("E")
    )
