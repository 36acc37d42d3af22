"""Test each job against a small hand-computed example, independently of its reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import collect_tuples, write_extracts
from tests.worked_examples import CASES
from vaultmere.registry import JOBS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Run the selected cases four at a time and yield futures of their rows, keyed by job."""

    def run_case(job, source_dir):
        case = CASES[job]
        result_df = JOBS[job](
            spark, write_extracts(source_dir, **case.extracts)
        ).filter(case.where)
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in collect_tuples(result_df.select(case.columns.split()))
        ]

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run_case, job, tmp_path_factory.mktemp(job)) for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_output_matches_hand_computed_rows(results, job):
    assert Counter(results[job].result()) == Counter(CASES[job].expected)
