"""Check that each named query returns the same rows as its reference SQL, where one is defined."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from candlemill.plans.catalogue import discover_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
