"""Predefined queries over a data directory, grouped by topic.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write or export data use
a temporary workspace; to persist the outputs, call the job in ``doorstep.plans`` with your own
workspace. A ``.sql`` file next to a query defines its expected result in plain DuckDB SQL, and the
tests compare the two.
"""
