"""Every query with a reference SQL statement must return the same rows as that statement."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows
from tillwise.queries.index import QUERIES


def _find_sql_statement(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query_name.upper(), None
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if _find_sql_statement(name)]
)
def test_query_matches_reference_sql(any_shop, name):
    expected = any_shop.sql(_find_sql_statement(name))
    assert expected
    assert_same_rows(any_shop.run(name), expected)
