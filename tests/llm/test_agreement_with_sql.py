"""Parity tests against DuckDB for the jobs that can be expressed in SQL."""

import pytest

from staffgauge.llm import jobs, jobs_sql
from tests.support import assert_same_rows, duck

SQL_BY_JOB = {
    jobs.embedding_near_dedup: jobs_sql.EMBEDDING_GROUPS,
    jobs.benchmark_decontamination: jobs_sql.BENCHMARK_OVERLAP,
    jobs.minhash_near_dedup: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.centroid_clustering: jobs_sql.CENTROID_CLUSTERS,
    jobs.exact_top_k_search: jobs_sql.TOP_INNER_PRODUCTS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tiny_dir, job):
    assert_same_rows(job(spark, tiny_dir), duck(tiny_dir, SQL_BY_JOB[job]))
