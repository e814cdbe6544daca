"""Test that every job with an exact result returns the same rows as its reference SQL statement."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from findaid.cli import jobs
from findaid.plain_sql import STATEMENTS
from tests.support import assert_matches_sql

EXACT_JOBS = {
    job.__name__: job for job in jobs().values() if job.__name__ in STATEMENTS
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data, empty_data):
    """Run the selected comparisons concurrently, since Spark query planning dominates runtime on tiny tables."""
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    data_dirs = {"odd": odd_data, "empty": empty_data}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = str(request.getfixturevalue("sample_root") / "sf0.01")

    def compare(name, tables):
        assert_matches_sql(
            EXACT_JOBS[name](spark, data_dirs[tables]), name, data_dirs[tables]
        )

    # Start the Py4J callback server up front: the first streaming query would start it, and startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty", "sample"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(request, comparisons, name, tables):
    if tables == "sample":
        request.getfixturevalue("sample_root")
    comparisons[name, tables].result()
