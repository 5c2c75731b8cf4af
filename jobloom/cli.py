"""Command-line interface. Run ``python -m jobloom <command>``, or pass the same arguments to ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobloom.catalog import discover_queries
from jobloom.cleaning.skill_lists import explode_skills
from jobloom.cleaning.steps import CleaningOptions
from jobloom.dashboard.selections import apply_selection, filter_skills_by_postings
from jobloom.plans import cleaning_job, collection_jobs, insights_job, market_run
from jobloom.plans.archive_jobs import Archive
from jobloom.plans.delivery_run import run_folder_delivery
from jobloom.plans.gated_run import DEFAULT_CHECK_THRESHOLD, run_gated_publication
from jobloom.plans.refresh_run import run_refresh
from jobloom.plans.vacancy_job import run_vacancy_master
from jobloom.rules import SKILL_RULES
from jobloom.schemas import FACETS, TABLES, to_ddl
from jobloom.session import build_session
from jobloom.sources.folders import read_parquet
from jobloom.sources.postings import publish_curated, read_curated
from jobloom.sources.tables import ArchiveTables, table_path, write_table

Command = Callable[[SparkSession, argparse.Namespace], dict]


def collect(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Extract job cards from stored crawls into a CSV dataset."""
    return {
        "cards": collection_jobs.collect_cards(
            _read(spark, "listing_pages", args.pages), args.output
        ).count()
    }


def load(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load a folder of CSV files with differing headers as one raw table, and quarantine malformed records."""
    return {
        "raw_rows": collection_jobs.write_delivery_folder(
            spark, args.folder, args.output
        ).count()
    }


def clean(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean raw postings and write the analysis table, the skill table and an audit report."""
    return cleaning_job.run_cleaning(
        spark, args.raw, args.output, _options(spark, args)
    ).audit.steps


def insights(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write a JSON report answering the twelve market questions, for all postings or a filtered subset."""
    postings, skills = read_curated(spark, args.postings, args.skills)
    facet_filters = {facet: getattr(args, facet) for facet in FACETS}
    if any(facet_filters.values()):
        postings = apply_selection(postings, facet_filters)
        skills = None if skills is None else filter_skills_by_postings(postings, skills)
    report = insights_job.write_report(postings, skills, args.report)
    return {
        answer.question.key: answer.error or answer.sentence
        for answer in report.answers
    }


def export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Publish curated postings and their skills as the two CSV datasets that dashboards load."""
    return publish_curated(*_load_curated_tables(spark, args), args.output)._asdict()


def publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean raw postings and publish them if the rejection rate and drift checks pass."""
    result = run_gated_publication(
        args.raw,
        _load_curated_tables(spark, args),
        args.output,
        _options(spark, args),
        args.limit,
    )
    return {"published": not result.failed, "failed_checks": result.failed}


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean raw postings and analyse them."""
    return market_run.run_market(
        spark, args.raw, args.output, _options(spark, args), csv=args.csv
    ).counts


def live(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Extract, enrich, clean and analyse job cards from stored crawls."""
    pages = _read(spark, "listing_pages", args.pages)
    archive = _load_curated_tables(spark, args)
    return market_run.run_live_market(
        pages, archive, args.output, _options(spark, args)
    ).counts


def deliver(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Process a folder of delivered CSV files end to end, writing the dashboard datasets and both reports."""
    outcomes = run_folder_delivery(
        spark, args.folder, args.output, _options(spark, args)
    )
    return dict(outcomes.groupBy("outcome").count().collect())


def refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean raw postings, upsert them into an archive, expire old postings and report on the result."""
    archive = Archive(spark, args.archive, args.seed)
    return run_refresh(
        spark, args.raw, archive, args.output, _options(spark, args)
    ).changes


def consolidate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge all postings of each vacancy into one master record, across ids, sources and employer name variants."""
    return {
        "vacancies": run_vacancy_master(
            spark, args.raw, args.output, _options(spark, args).skill_rules
        ).count()
    }


def upsert(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge cleaned postings into an archive."""
    actions = Archive(spark, args.archive, args.seed).upsert(
        read_curated(spark, args.postings)[0]
    )
    return dict(actions.groupBy("action").count().collect())


def expire(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Remove postings older than the retention period from an archive."""
    return Archive(spark, args.archive, args.seed).expire(args.as_of)


def query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a named query over a folder of tables and write the result to <output>/<name>.parquet."""
    result = discover_queries()[args.name](spark, args.tables)
    return {"rows": write_table(result, table_path(args.output, args.name)).count()}


_ARGUMENTS = {
    "pages": {"help": "Parquet table of stored listing pages"},
    "folder": {"help": "folder of delivered CSV files"},
    "raw": {"help": "raw postings, as header CSV or Parquet"},
    "postings": {"help": "cleaned or archived postings, as header CSV or Parquet"},
    "archive": {"help": "folder that holds the archive's versions"},
    "name": {
        "help": "one of the names that 'list' prints",
        "choices": list(discover_queries()),
        "metavar": "name",
    },
    "tables": {"help": "folder with one <table>.parquet per input table"},
    "output": {"help": "output folder"},
    "report": {"help": "JSON file to write"},
    "--skills": {"help": "skill table, as header CSV or Parquet"},
    "--seed": {"help": "table folder that a new archive starts from"},
    "--as-of": {
        "help": "time to judge ages at (default: now)",
        "type": datetime.fromisoformat,
    },
    "--skill-rules": {
        "help": "Parquet table of spelling and skill that replaces the built-in rules"
    },
    "--date-format": {"help": "pattern of date_posted (default: yyyy-MM-dd)"},
    "--further-date-formats": {
        "help": "patterns to try on dates that don't fit",
        "nargs": "+",
    },
    "--limit": {
        "help": "largest share that may be rejected or drift",
        "type": float,
        "default": DEFAULT_CHECK_THRESHOLD,
    },
    "--csv": {"help": "also export both tables as CSV", "action": "store_true"},
    **{
        f"--{facet.replace('_', '-')}": {"help": "keep only these values", "nargs": "+"}
        for facet in FACETS
    },
}
_CLEANING_ARGUMENTS = (
    "--as-of",
    "--skill-rules",
    "--date-format",
    "--further-date-formats",
)
_COMMANDS: dict[Command, Sequence[str]] = {
    collect: ("pages", "output"),
    load: ("folder", "output"),
    clean: ("raw", "output", *_CLEANING_ARGUMENTS),
    insights: (
        "postings",
        "report",
        "--skills",
        "--role-category",
        "--seniority",
        "--remote-type",
        "--company-tier",
    ),
    export: ("postings", "output", "--skills"),
    publish: ("raw", "postings", "output", "--skills", "--limit", *_CLEANING_ARGUMENTS),
    run: ("raw", "output", "--csv", *_CLEANING_ARGUMENTS),
    live: ("pages", "postings", "output", "--skills", "--as-of", "--skill-rules"),
    deliver: ("folder", "output", *_CLEANING_ARGUMENTS),
    refresh: ("raw", "archive", "output", "--seed", *_CLEANING_ARGUMENTS),
    consolidate: ("raw", "output", "--skill-rules"),
    upsert: ("postings", "archive", "--seed"),
    expire: ("archive", "--seed", "--as-of"),
    query: ("name", "tables", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print a short JSON summary."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    print(json.dumps(args.command(spark, args), indent=2, ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobloom", description="Collect, clean and analyse job postings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.set_defaults(
            command=command,
            as_of=datetime.now(),
            date_format=None,
            further_date_formats=(),
        )
    subparsers.add_parser("list", help="Print the named queries.").set_defaults(
        command=None
    )
    return parser


def _read(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return read_parquet(spark, path, to_ddl(TABLES[table_name]))


def _load_curated_tables(
    spark: SparkSession, args: argparse.Namespace
) -> ArchiveTables:
    postings, skills = read_curated(spark, args.postings, args.skills)
    return ArchiveTables(
        postings, explode_skills(postings) if skills is None else skills
    )


def _options(spark: SparkSession, args: argparse.Namespace) -> CleaningOptions:
    rules = (
        _read(spark, "skill_rules", args.skill_rules)
        if args.skill_rules
        else SKILL_RULES
    )
    return CleaningOptions(
        args.as_of,
        rules,
        args.date_format,
        further_date_formats=args.further_date_formats,
    )
