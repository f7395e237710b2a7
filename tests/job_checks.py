"""Validate jobs concurrently against their reference SQL and invariants.

On small tables, query planning dominates, so running jobs sequentially would leave the cores idle.
"""

import re
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from salestrata.jobs import discover_jobs
from salestrata.jobs.sql import has_statement, build_statement
from salestrata.session import session_settings
from tests import promises
from tests.helpers import assert_same_rows, connect_duckdb, plan_of

JOBS = discover_jobs()
parametrize_jobs = pytest.mark.parametrize("name", JOBS)

_MAX_CONCURRENT_JOBS = 5


def check_job(spark: SparkSession, name: str, folder: str, realistic: bool) -> None:
    df = JOBS[name](spark, folder)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(df))
    result = df.toArrow()
    with connect_duckdb(folder) as db:
        if has_statement(name):
            expected = db.sql(build_statement(name)).to_arrow_table()
            common_fields = [
                field for field in df.schema if field.name in expected.column_names
            ]
            assert [field.simpleString() for field in common_fields] == [
                field.simpleString() for field in from_arrow_schema(expected.schema)
            ]
            assert (
                len(common_fields) == len(df.columns)
                or name in promises.INVARIANT_CHECKS
            )
            assert_same_rows(result.select(expected.column_names), expected)
        if name in promises.INVARIANT_CHECKS:
            promises.INVARIANT_CHECKS[name](result.to_pandas(), db)
        if realistic:
            assert result.num_rows > 0
            if name in promises.REALISTIC_INPUT_CHECKS:
                promises.REALISTIC_INPUT_CHECKS[name](result.to_pandas(), db)


@contextmanager
def checking_jobs(
    request: pytest.FixtureRequest,
    folder: str,
    *,
    realistic: bool = False,
    settings: Mapping[str, str] | None = None,
) -> Iterator[dict[str, Future]]:
    """Submit a job check for each selected test that uses the requesting fixture."""
    spark = request.getfixturevalue("spark")

    def check_in_new_session(name: str) -> None:
        session = spark.newSession()
        with session_settings(session, settings or {}):
            check_job(session, name, folder, realistic)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        yield {name: pool.submit(check_in_new_session, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)
