"""Test that every plan with a reference SQL query returns the same result as that query."""

import pytest

from raisebook.plans import catalog, sql
from tests.support import assert_matches_reference_sql


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_reference_sql(
        catalog.discover_plans()[name](spark, awkward_dir), name, awkward_dir
    )
