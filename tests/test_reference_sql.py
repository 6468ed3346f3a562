"""Each job with a reference statement returns exactly the statement's rows,
on the regular tables and on the small tables with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from apura.plans import jobs
from apura.plans.reference_sql import ORACLE_SQL
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    result = getattr(jobs, name)(spark, data_dir)
    problem = diff(spark_rows(result), duck_rows(data_dir, ORACLE_SQL[name]))
    assert problem == "", f"{name}: {problem}"
