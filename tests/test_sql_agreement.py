"""Tests that every query with a DuckDB reference statement returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from airlens import queries
from tests.background import started
from tests.compare import assert_same_rows, run_sql


def _collect_query_sql_pairs() -> dict:
    pairs = {}
    for module in pkgutil.iter_modules(queries.__path__, prefix="airlens.queries."):
        if module.name.endswith("_sql"):
            statements = vars(importlib.import_module(module.name))
            query_module_name = module.name.removesuffix("_sql")
            for name, query in vars(importlib.import_module(query_module_name)).items():
                if (
                    getattr(query, "__module__", None) == query_module_name
                    and name.upper() in statements
                ):
                    pairs[name] = query, statements[name.upper()]
    return pairs


QUERY_SQL_PAIRS = _collect_query_sql_pairs()


@pytest.fixture(scope="module")
def result(request, any_snapshot):
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with started(
        (QUERY_SQL_PAIRS[name][0] for name in query_names), any_snapshot
    ) as wait_for:
        yield wait_for


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(name, result, any_snapshot):
    query, statement = QUERY_SQL_PAIRS[name]
    actual = result(query)
    expected = run_sql(statement, any_snapshot)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
