"""Tests that each query with a SQL definition returns the same result as that SQL."""

import functools

import pytest

from claimsieve.plans.catalog import named_queries
from claimsieve.plans.definitions import SQL_FOLDER, load_sql_definition
from claimsieve.sources.workspace import run_concurrently
from tests.support.comparison import assert_same_table, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_dir, awkward_dir, empty_dir, name):
    folders = [sample_dir, awkward_dir, empty_dir]

    def run_query(folder):
        return QUERIES[name](spark, folder).toArrow()

    results = run_concurrently(
        spark, *[functools.partial(run_query, folder) for folder in folders]
    )
    for folder, result in zip(folders, results):
        assert_same_table(result, run_sql(load_sql_definition(name), folder))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_sql_definition_handles_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {
        "bootstrap_precision_recall": 2,
        "planted_fraud_backtest": 4,
        "rule_weight_model": 8,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )
