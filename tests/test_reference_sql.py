"""Every query that has a reference statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from cellflow.plans import over_tables
from cellflow.sql import reference_sql, reference_sql_names
from tests.helpers import assert_matches_sql

NAMES = reference_sql_names()


def test_every_statement_names_a_query():
    assert NAMES
    for name in NAMES:
        assert callable(getattr(over_tables, name, None)), name


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_query_matches_statement(spark, request, name, which):
    d = request.getfixturevalue(which)
    df = getattr(over_tables, name)(spark, d)
    assert_matches_sql(df, d, reference_sql(name), f"{name}@{which}")
