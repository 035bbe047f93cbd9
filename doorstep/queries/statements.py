"""Reference DuckDB SQL for the queries, written against views named after the input tables."""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


@cache
def _find_sql_files() -> dict[str, Traversable]:
    topic_dirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        file
        for topic_dir in topic_dirs
        for file in topic_dir.iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file for file in sql_files}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def expand_includes(sql: str) -> str:
    """Replace every ``{{name}}`` with the contents of ``name.sql``."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), sql)


def load_statement(name: str) -> str:
    """Load the SQL for the named query, with includes expanded."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
