"""The main analyses against results worked out document by document, on tables with
NULLs, repeated rows and repeated keys."""

import pytest

from lotledger import jobs
from tests.plain_results import ANALYSES, PlainTables, check


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = f"{data_dir}/odd"
    return folder, PlainTables(spark, folder)


@pytest.mark.parametrize("name", ANALYSES)
def test_job_matches_plain_result(spark, odd, name):
    folder, tables = odd
    check(name, getattr(jobs, name)(spark, folder), tables)
