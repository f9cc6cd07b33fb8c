"""Check each plan's output against its independent SQL definition."""

import pytest

from fareloom.plans import get_all_plans, get_sql_definitions
from tests.comparison import assert_matches_sql

PLANS = get_all_plans()
SQL = get_sql_definitions()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(PLANS[name](spark, sample_folder), SQL[name], sample_folder)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", sorted(SQL))
def test_large_input_path_matches_sql_on_edge_cases(spark, awkward_folder, name):
    assert_matches_sql(PLANS[name](spark, awkward_folder), SQL[name], awkward_folder)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_handles_empty_tables(spark, empty_folder, name):
    result_df = PLANS[name](spark, empty_folder)
    if name in SQL:
        assert_matches_sql(result_df, SQL[name], empty_folder)
    else:
        assert result_df.collect() == []
