"""Sum the leads from each company's skills without materialising a row per company and lead."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit, pmod, sequence, struct

from jobloom.session import get_max_group_rows
from jobloom.shipping import register_pickle_by_value
from jobloom.sources.workspace import measure, stage

register_pickle_by_value(__name__)

# Approximate number of array-packed leads that use as much memory as one ordinary row.
_LEADS_PER_ROW = 10


def top_skills_by_lead(
    companies: DataFrame, leads: DataFrame, lead_weight: float, k: int
) -> DataFrame:
    """Return ``company``, ``code`` and total ``lead`` for candidate skills a company lacks, including its top ``k``.

    Companies are hash-partitioned into chunks and leads are partitioned by target skill into blocks, both of bounded
    size. Each chunk is cogrouped with each block, so sums are complete within a task, which emits only the top ``k``
    per company.
    """
    spark = companies.sparkSession
    staged_leads = measure(leads, stage)
    num_blocks = staged_leads.count // (_LEADS_PER_ROW * get_max_group_rows(spark)) + 1
    num_chunks = max(
        companies.count() // get_max_group_rows(spark) + 1,
        2 * spark.sparkContext.defaultParallelism,
    )
    chunked_companies = companies.withColumn(
        "chunk", pmod(F.hash("company"), lit(num_chunks))
    )
    chunked_companies = chunked_companies.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    packed_leads = (
        staged_leads.rows.groupBy(
            pmod("code", lit(num_blocks)).alias("block"), "source"
        )
        .agg(collect_list(struct("code", "strength", "popularity")).alias("leads"))
        .withColumn("chunk", explode(sequence(lit(0), lit(num_chunks - 1))))
    )
    cogrouped = chunked_companies.groupBy("chunk", "block").cogroup(
        packed_leads.groupBy("chunk", "block")
    )
    return cogrouped.applyInArrow(
        lambda chunk, block: _top_skills_in_block(chunk, block, lead_weight, k),
        "company string, code int, lead double",
    )


def _top_skills_in_block(
    companies: pa.Table, block: pa.Table, lead_weight: float, k: int
) -> pa.Table:
    lead_lists = block["leads"].combine_chunks()
    targets, strengths, popularity = (
        field.to_numpy() for field in lead_lists.flatten().flatten()
    )
    codes, first_indices, targets = np.unique(
        targets, return_index=True, return_inverse=True
    )
    popularity = popularity[first_indices]
    index_by_code = {code: index for index, code in enumerate(codes.tolist())}
    offsets = np.cumsum(lead_lists.value_lengths().to_numpy())
    leads_by_source = dict(
        zip(
            block["source"].to_pylist(),
            zip(np.split(targets, offsets), np.split(strengths, offsets)),
        )
    )

    row_indices = []
    candidate_codes = []
    lead_sums = []
    for row_index, (company_codes, size) in enumerate(
        zip(companies["codes"], companies["size"].to_pylist())
    ):
        company_codes = company_codes.as_py()
        company_leads = [
            leads_by_source[code] for code in company_codes if code in leads_by_source
        ]
        if not company_leads:
            continue
        target_indices, target_strengths = map(np.concatenate, zip(*company_leads))
        totals = np.bincount(target_indices, target_strengths, len(codes))
        totals[
            [index_by_code[code] for code in company_codes if code in index_by_code]
        ] = 0
        candidate_indices = np.flatnonzero(totals > 0)
        lead = lead_weight * totals[candidate_indices] / size
        top_indices = _top_k_indices(popularity[candidate_indices] + lead, k)
        row_indices += [row_index] * len(top_indices)
        candidate_codes += codes[candidate_indices[top_indices]].tolist()
        lead_sums += lead[top_indices].tolist()
    names = companies["company"].take(pa.array(row_indices, pa.int64()))
    return pa.table(
        {
            "company": names,
            "code": pa.array(candidate_codes, pa.int32()),
            "lead": pa.array(lead_sums, pa.float64()),
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
