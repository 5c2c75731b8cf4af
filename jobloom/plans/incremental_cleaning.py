"""Incremental batch cleaning that produces the same result as a single full run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from jobloom.cleaning.features import engineer_features
from jobloom.cleaning.key_tables import DedupKeyStore
from jobloom.cleaning.steps import CleaningOptions, clean_rows
from jobloom.operators.quantiles import exact_quantiles
from jobloom.schemas import CLEANED_ROWS, LISTING_COLUMNS
from jobloom.sources.batches import AppendTable, CompletionMarkers

_SALARY_COUNTS_SCHEMA = {
    "role_category": "string",
    "salary_midpoint": "double",
    "postings": "bigint",
}


class IncrementalCleaning:
    """A cleaned table under ``folder`` that ingests numbered batches of raw postings in ``seq`` order.

    Each batch appends its valid rows and updates the posting counts per role and salary. Because every batch changes
    the role medians, features are computed from those counts at read time and stored rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, options: CleaningOptions):
        self._options = options
        self._ids = DedupKeyStore(spark, f"{folder}/seen_ids", ["job_id"])
        self._listings = DedupKeyStore(
            spark, f"{folder}/seen_listings", LISTING_COLUMNS
        )
        self._kept = AppendTable(spark, f"{folder}/postings", CLEANED_ROWS)
        self._salaries = AppendTable(
            spark, f"{folder}/salary_counts", _SALARY_COUNTS_SCHEMA
        )
        self._begun = CompletionMarkers(spark, f"{folder}/begun")
        self._done = CompletionMarkers(spark, folder)

    def finished(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return self._done.numbers()

    def add(self, batch_id: int, raw_df: DataFrame) -> bool:
        """Clean and append a batch. Return False without reading it if it is already committed."""
        committed_ids = self.finished()
        if batch_id in committed_ids:
            return False
        last_started_id = max(self._begun.numbers(), default=batch_id)
        if batch_id < last_started_id:
            raise ValueError(
                f"delivery {batch_id} comes too late: {last_started_id} has already been taken"
            )
        if batch_id > last_started_id and last_started_id not in committed_ids:
            raise ValueError(
                f"delivery {last_started_id} was interrupted and has to be fed again before {batch_id}"
            )
        if batch_id in self._begun:
            self._ids.forget(batch_id)
            self._listings.forget(batch_id)
        self._begun.add(batch_id)

        new_ids = self._ids.admit(
            raw_df.select("seq", "job_id", *LISTING_COLUMNS), batch_id
        )
        deduplicated_seqs = self._listings.admit(new_ids, batch_id).select("seq")
        cleaned_df = clean_rows(
            raw_df.join(deduplicated_seqs, "seq", "left_semi"), self._options
        )
        valid_df = self._kept.rewrite(cleaned_df.filter("is_valid"), batch_id)
        new_counts = valid_df.select(
            "role_category", "salary_midpoint", lit(1).alias("postings")
        )
        counts = new_counts.unionByName(
            self._salaries.scan(committed_ids[-1:]).drop("batch")
        )
        totals = counts.groupBy("role_category", "salary_midpoint").agg(
            F.sum("postings").alias("postings")
        )
        self._salaries.rewrite(totals, batch_id)
        self._done.add(batch_id)
        return True

    def read(self) -> DataFrame:
        """Return the cleaned postings of all committed batches, with engineered features."""
        committed_ids = self.finished()
        counts = self._salaries.scan(committed_ids[-1:])
        medians = exact_quantiles(
            counts,
            ["role_category"],
            "salary_midpoint",
            {"role_median": 0.5},
            weight="postings",
        )
        return engineer_features(
            self._kept.scan(committed_ids).drop("batch"), medians.drop("count")
        )
