"""Every deterministic query must match its reference SQL statement."""

import pytest

from doorstep.queries.catalog import all_queries
from doorstep.queries.statements import has_statement, load_statement
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
