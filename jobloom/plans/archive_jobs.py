"""Upsert and retention jobs for the versioned archive."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit

from jobloom.archive import upkeep
from jobloom.concurrency import run_concurrently
from jobloom.functions.dates import month_label
from jobloom.schemas import ARCHIVE_POSTINGS, TABLES, to_ddl
from jobloom.sources.batches import CompletionMarkers
from jobloom.sources.files import Location, read_json, write_json
from jobloom.sources.tables import (
    ArchiveTables,
    read_archive,
    create_local_df,
    concurrent_month_writers,
    write_table,
)
from jobloom.sources.workspace import stage

UNKEYED_TABLE = "without_job_id"
EXPIRY_REPORT = "expiry_report.json"

_MONTHS_FILE = "months.json"
_TABLE_NAMES = ("archive_postings", "archive_skills")
_MERGED_COLUMNS = ("seq", *ARCHIVE_POSTINGS, "skills_list")


class Archive:
    """The two archive tables, partitioned by month and stored as numbered versions under one folder.

    A job writes the changed partitions to the next version's folder, writes a manifest mapping each partition to the
    version that holds it, and then commits with a completion marker. Readers therefore always see a consistent
    snapshot of both tables, and a job interrupted at any point can be rerun. Version 0 is the read-only tables in
    ``seed_dir``, or empty if there is none.

    Full rows are read only from changed partitions. Expiry does not rewrite ``days_since_posted`` either: it records
    its date in the manifest, and for all partitions written up to then the column is recomputed on read as of that date.
    """

    def __init__(self, spark: SparkSession, folder: str, seed_dir: str | None = None):
        self.folder = folder
        self._spark = spark
        self._seed_dir = seed_dir
        self._done = CompletionMarkers(spark, folder)

    def version(self) -> int:
        return max(self._done.numbers(), default=0)

    def version_dir(self, version: int) -> str:
        return f"{self.folder}/version-{version}"

    def tables(self, version: int | None = None) -> ArchiveTables:
        """Read the tables at a version, defaulting to the current one."""
        version = self.version() if version is None else version
        if version == 0 and self._seed_dir is not None:
            return read_archive(self._spark, self._seed_dir)
        return ArchiveTables(
            *[
                self._read(name, version, self._holders(name, version))
                for name in _TABLE_NAMES
            ]
        )

    def upsert(
        self,
        cleaned_df: DataFrame,
        expire_as_of: datetime | None = None,
        *,
        in_full: bool = False,
    ) -> DataFrame:
        """Upsert cleaned postings and return the ``action`` taken for each incoming id.

        Postings without an id have no merge key and are quarantined in the new version's folder. With ``expire_as_of``,
        retention is also applied to the merged tables in the same version. With ``in_full`` instead, all merged
        postings are returned, each with its ``action`` (possibly ``kept``) and its ``skill_rows`` count.
        """
        if in_full and expire_as_of:
            raise ValueError("in_full cannot be combined with expire_as_of")
        version = self.version() + 1
        existing = self.tables()
        keyed_df = upkeep.get_archivable_postings(
            cleaned_df.select(
                [name for name in cleaned_df.columns if name.lower() in _MERGED_COLUMNS]
            )
        )
        write_table(
            cleaned_df.filter(isnull("job_id")),
            f"{self.version_dir(version)}/{UNKEYED_TABLE}",
        )
        if in_full:
            return self._merge_in_full(version, existing, keyed_df)

        incoming_df = stage(keyed_df)
        changed_dates = upkeep.get_merge_changed_dates(existing, incoming_df)
        if expire_as_of:
            retention = upkeep.RetentionPlan(
                upkeep.merge(existing, incoming_df), expire_as_of
            )
            affected, unchanged_partitions = self._affected(
                version, changed_dates, retention.removed(existing)
            )
            self._write(
                version,
                retention.remaining(upkeep.merge(affected, incoming_df)),
                unchanged_partitions,
                expire_as_of,
            )
        else:
            affected, unchanged_partitions = self._affected(version, changed_dates)
            self._write(
                version, upkeep.merge(affected, incoming_df), unchanged_partitions
            )
        self._done.add(version)
        return upkeep.get_merge_actions(existing.postings, incoming_df)

    def expire(self, as_of: datetime) -> dict[str, int]:
        """Delete rows past the retention period. Return the number removed per table and write it to a JSON report."""
        version = self.version() + 1
        existing = self.tables()
        retention = upkeep.RetentionPlan(existing, as_of)
        affected, unchanged_partitions = self._affected(
            version, retention.removed(existing)
        )
        self._write(version, retention.remaining(affected), unchanged_partitions, as_of)
        counts = run_concurrently(
            self._spark, *[table.count for table in (*existing, *self.tables(version))]
        )
        removed_counts = {
            "postings_removed": counts[0] - counts[2],
            "skill_rows_removed": counts[1] - counts[3],
        }
        report = {"as_of": as_of.isoformat(), **removed_counts}
        write_json(self._spark, f"{self.version_dir(version)}/{EXPIRY_REPORT}", report)
        self._done.add(version)
        return removed_counts

    def superseded(self, keep: int = 2) -> list[str]:
        """List the partition folders that none of the last ``keep`` versions references, which can be deleted."""
        versions = self._done.numbers()
        paths_per_version = [
            {
                path
                for name in _TABLE_NAMES
                for path in self._month_dirs(name, self._holders(name, version))
            }
            for version in versions
        ]
        return sorted(
            set().union(*paths_per_version) - set().union(*paths_per_version[-keep:])
        )

    def _listing(self, version: int) -> dict:
        return read_json(self._spark, f"{self.version_dir(version)}/{_MONTHS_FILE}")

    def _holders(self, name: str, version: int) -> dict[str, int]:
        """Map each partition folder of a table to the version that wrote it."""
        return self._listing(version).get(name, {})

    def _month_dirs(
        self, name: str, partition_versions: Mapping[str, int]
    ) -> list[str]:
        return [
            f"{self.version_dir(version)}/{name}/{partition}"
            for partition, version in partition_versions.items()
        ]

    def _read(
        self, name: str, version: int, partition_versions: Mapping[str, int]
    ) -> DataFrame:
        """Read the given partitions of a table, with ``days_since_posted`` as of the given version."""

        def read_partitions(partitions: Mapping[str, int]) -> DataFrame:
            schema = to_ddl(TABLES[name])
            paths = self._month_dirs(name, partitions)
            return (
                self._spark.read.schema(schema).parquet(*paths)
                if partitions
                else create_local_df(self._spark, [], schema)
            )

        last_expiry = self._listing(version).get("ageing")
        if not last_expiry or "days_since_posted" not in TABLES[name]:
            return read_partitions(partition_versions)
        newer = {
            partition: written_in
            for partition, written_in in partition_versions.items()
            if written_in > last_expiry["version"]
        }
        older = {
            partition: written_in
            for partition, written_in in partition_versions.items()
            if partition not in newer
        }
        return upkeep.with_days_since_posted(
            read_partitions(older), date.fromisoformat(last_expiry["day"])
        ).union(read_partitions(newer))

    def _merge_in_full(
        self, version: int, existing: ArchiveTables, keyed_df: DataFrame
    ) -> DataFrame:
        """Merge and label each posting while the merge has it grouped by id, avoiding a second shuffle."""
        merge_results_df = stage(upkeep.get_merge_results(existing.postings, keyed_df))
        incoming_df = merge_results_df.filter("match = 1")
        affected, unchanged_partitions = self._affected(
            version, upkeep.get_merge_changed_dates(existing, incoming_df)
        )
        rewritten_df = stage(
            upkeep.with_skill_row_count(
                upkeep.kept_rows(affected.postings, incoming_df), existing.skills
            )
        )
        self._write(
            version,
            upkeep.merge(affected, incoming_df, rewritten_df.drop("skill_rows")),
            unchanged_partitions,
        )
        self._done.add(version)

        unaffected_df = self._read(_TABLE_NAMES[0], version, unchanged_partitions[0])
        retained_df = rewritten_df.unionByName(
            upkeep.with_skill_row_count(unaffected_df, self.tables(version).skills)
        )
        columns = [*ARCHIVE_POSTINGS, "action", "skill_rows"]
        return (
            retained_df.withColumn("action", lit("kept"))
            .select(columns)
            .union(merge_results_df.select(columns))
        )

    def _affected(
        self, version: int, *changed_rows: ArchiveTables
    ) -> tuple[ArchiveTables, Sequence[dict[str, int]]]:
        """Return the rows to rewrite and, for each table, the versions of its unchanged partitions.

        A version rewrites every month partition that has a changed row; version 1 rewrites all partitions.
        """
        if version == 1:
            return self.tables(0), [{}, {}]
        split_tasks = [
            partial(self._split, name, version - 1, changed_dfs)
            for name, *changed_dfs in zip(_TABLE_NAMES, *changed_rows)
        ]
        affected, unchanged_partitions = zip(
            *run_concurrently(self._spark, *split_tasks)
        )
        return ArchiveTables(*affected), unchanged_partitions

    def _write(
        self,
        version: int,
        changed_tables: ArchiveTables,
        unchanged_partitions: Sequence[dict[str, int]],
        expire_as_of: datetime | None = None,
    ) -> None:
        """Write the changed partitions and a manifest that lists both them and the unchanged ones."""
        tables = zip(_TABLE_NAMES, changed_tables)
        with concurrent_month_writers(self._spark):
            written_partitions = run_concurrently(
                self._spark,
                *[partial(self._write_months, *table, version) for table in tables],
            )
        manifest = {
            name: old | new
            for name, old, new in zip(
                _TABLE_NAMES, unchanged_partitions, written_partitions
            )
        }
        if expire_as_of:
            manifest["ageing"] = {
                "version": version,
                "day": expire_as_of.date().isoformat(),
            }
        write_json(
            self._spark,
            f"{self.version_dir(version)}/{_MONTHS_FILE}",
            self._listing(version - 1) | manifest,
        )

    def _split(
        self, name: str, version: int, changed_dfs: list[DataFrame]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the existing rows of a table's changed partitions and the versions of its unchanged partitions."""
        changed_months = (
            reduce(
                DataFrame.union, (df.select(_partition_month()) for df in changed_dfs)
            )
            .distinct()
            .collect()
        )
        partition_versions = self._holders(name, version)
        changed_partitions = partition_versions.keys() & {
            f"year_month={month}" for month, in changed_months
        }
        return (
            self._read(
                name,
                version,
                {
                    partition: partition_versions.pop(partition)
                    for partition in changed_partitions
                },
            ),
            partition_versions,
        )

    def _write_months(self, name: str, rows: DataFrame, version: int) -> dict[str, int]:
        path = f"{self.version_dir(version)}/{name}"
        write_table(
            rows.withColumn("year_month", _partition_month()), path, "year_month"
        )
        return {
            folder: version
            for folder in Location(self._spark, path).names()
            if "=" in folder
        }


def _partition_month() -> Column:
    return coalesce(month_label("date_posted"), lit("undated"))
