"""Test that every plan with an SQL statement returns the same rows as that statement."""

import pytest

from kerfline.plans.catalog import PLANS
from kerfline.plans.sql import load_statements
from tests.comparison import assert_matches_sql

STATEMENTS = load_statements()


def test_every_sql_statement_has_a_plan():
    assert set(STATEMENTS) <= set(PLANS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(PLANS[name](spark, sample_dir), sample_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_edge_case_data(spark, awkward_dir, many_chunks, name):
    assert_matches_sql(PLANS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", PLANS)
def test_plan_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
