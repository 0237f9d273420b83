"""Test that the most shuffle-heavy jobs return the same rows when shuffle outputs are lost mid-job."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.support import collect_sorted_tuples
from tests.test_lost_executors import drop_shuffle_outputs_until
from tripgauge.llm import queries

JOBS = [
    queries.exact_top_products,
    queries.group_near_duplicates,
    queries.pack_documents,
    queries.remove_repeated_passages,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_recovers_from_lost_shuffle_outputs(spark, corpus, job):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_sorted_tuples(job(spark, corpus)))
        assert drop_shuffle_outputs_until(spark, future.done) > 0
    assert future.result() == collect_sorted_tuples(job(spark, corpus))
