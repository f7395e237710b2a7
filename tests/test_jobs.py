"""Test every job against its reference SQL and property checks on realistic, edge-case and empty input."""

import pytest

from tests.awkward import write_edge_case_inputs, write_inputs
from tests.job_checks import JOBS, checking_jobs, parametrize_jobs


@pytest.fixture(scope="class")
def realistic(request, data_root):
    with checking_jobs(request, str(data_root / "sf0.01"), realistic=True) as checks:
        yield checks


@pytest.fixture(scope="class")
def awkward(request, tmp_path_factory):
    input_dir = write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with checking_jobs(request, input_dir, settings=no_broadcast_conf) as checks:
        yield checks


@pytest.fixture(scope="class")
def empty(request, tmp_path_factory):
    with checking_jobs(
        request, write_inputs(tmp_path_factory.mktemp("empty"))
    ) as checks:
        yield checks


@parametrize_jobs
def test_job_has_docstring(name):
    assert JOBS[name].__doc__
