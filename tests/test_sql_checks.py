"""Every job that has a SQL statement of its result must return exactly those rows."""

import pytest

from tests.sqlcheck import check, sql_names


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    problems = check(spark, f"{data_dir}/{scale}", name)
    assert not problems, "\n".join(problems)
