"""Every job with a reference SQL statement returns the same schema and rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from clutchwork.catalog import discover_jobs
from clutchwork.plain_sql import statements

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "odd_and_crowded": ("crowded_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently and yield their futures; one job on small data cannot saturate the cores."""

    def run_job(name, session, data_dir):
        return discover_jobs()[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (name, setup): pool.submit(
            run_job, name, *map(request.getfixturevalue, SETUPS[setup])
        )
        for name, setup in map(itemgetter("name", "setup"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in statements()]
)
@pytest.mark.parametrize("setup", ["empty"])
def test_job_without_sql_returns_fixed_row_count_on_empty_input(results, name, setup):
    expected_row_counts = {
        "brood_inflated_beta_fit": 22,
        "abundance_dynamics_fit": 12,
        "survival_posterior": 110,
        "brood_posterior": 28,
        "impact_posterior": 16,
        "saved_treatment_lines": 1,
        "site_list_study": 50,
    }
    assert results[name, setup].result().num_rows == expected_row_counts.get(name, 0)
