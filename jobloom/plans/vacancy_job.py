"""Entity resolution job that consolidates raw postings into one master record per vacancy."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.cleaning.skill_lists import SkillRules
from jobloom.matching.vacancies import (
    build_master_records,
    standardize_sightings,
    vacancy_members,
)
from jobloom.rules import SKILL_RULES
from jobloom.sources.folders import validate_output_outside_input
from jobloom.sources.postings import read_raw
from jobloom.sources.tables import write_table
from jobloom.sources.workspace import drop_staged

MASTER_TABLE = "vacancy_master"
MEMBERS_TABLE = "vacancy_members"


def run_vacancy_master(
    spark: SparkSession, raw_path: str, output_dir: str, rules: SkillRules = SKILL_RULES
) -> DataFrame:
    """Create or overwrite the master table and the mapping from raw ``seq`` to vacancy; return the master table."""
    validate_output_outside_input(spark, raw_path, output_dir)
    postings = standardize_sightings(read_raw(spark, raw_path), rules)
    members = write_table(vacancy_members(postings), f"{output_dir}/{MEMBERS_TABLE}")
    master_records = write_table(
        build_master_records(postings, members), f"{output_dir}/{MASTER_TABLE}"
    )
    drop_staged(postings)
    return master_records
