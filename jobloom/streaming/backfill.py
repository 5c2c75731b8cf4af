"""Backfill a streaming job from historical data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from jobloom.operators.ranges import build_range_predicates
from jobloom.sources.files import Location
from jobloom.streaming.job import StreamJob

# The column used to range-partition each table into deliveries.
_DELIVERY_ORDER = {
    "listing_pages": "page_id",
    "scraped_cards": "job_id",
    "csv_drops": "file_id",
    "raw_postings": "seq",
    "archive_postings": "job_id",
}


def backfill(
    job: StreamJob, tables: Mapping[str, DataFrame], deliveries: int = 3
) -> DataFrame:
    """Replay full tables, unchanged, through a new job's inbox in several deliveries, and return the job's output.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    staging_dir = f"{job.inbox}/_waiting"
    for name, df in tables.items():
        order_column = _DELIVERY_ORDER[name]
        range_key = (
            xxhash64(order_column)
            if dict(df.dtypes)[order_column] == "string"
            else col(order_column)
        )
        predicates = build_range_predicates(df, range_key, deliveries)
        delivery_index = coalesce(
            *[when(in_range, delivery) for delivery, in_range in enumerate(predicates)]
        )
        df.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
            f"{staging_dir}/{name}"
        )

    for delivery in range(deliveries):
        for name in tables:
            delivery_dir = Location(
                job.spark, f"{staging_dir}/{name}/delivery={delivery}"
            )
            if delivery_dir.exists():
                delivery_dir.move_to(
                    Location(job.spark, f"{job.inbox}/{name}/backfill-{delivery}")
                )
        job.catch_up()
    return job.read()
