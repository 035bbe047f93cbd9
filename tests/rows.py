"""Helpers for building and inspecting test tables. All names, phone numbers and IDs are synthetic."""

from __future__ import annotations

import io
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from doorstep.schemas import CRITERIA, TABLES

Rows = Sequence[dict[str, Any]]

DAY = date(2022, 12, 12)
OUTAGE_TIMESTAMP = datetime(2022, 9, 29, 10, 0)

MANIFEST = [
    {"kind": "pod", "sheet_url": "reviews"},
    {"kind": "dispute", "sheet_url": "disputes"},
    {"kind": "dispute", "sheet_url": "appeals"},
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def attempt(waypoint: int, **changes: Any) -> dict[str, Any]:
    """Build a freelancer's ``fake_fail`` attempt, deriving its order, tracking and route IDs from ``waypoint``."""
    return {
        "order_id": waypoint,
        "waypoint_id": waypoint,
        "tracking_id": f"P{waypoint}",
        "route_id": waypoint,
        "attempt_datetime": datetime(2022, 12, 12, 10, 0),
        "attempt_date": DAY,
        "hub_id": 1,
        "hub_name": "Hub",
        "region": "HCM",
        "driver_id": 1,
        "driver_name": "FRLA-An",
        "driver_contact": "84350000001",
        "callee": "350000002",
        "reason": "No answer",
        "result": "fake_fail",
        **dict.fromkeys(CRITERIA, "0"),
        **changes,
    }


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table as Parquet. Ordering columns default to the 1-based row number."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        rows = [
            {
                "row_id": row_number,
                "row_seq": row_number,
                "entry_no": row_number,
                "line_no": row_number,
                **row,
            }
            for row_number, row in enumerate(tables.get(name, ()), 1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def values(rows: DataFrame, *columns: str, by: str = "row_id") -> list:
    """Collect one column as values, or several as tuples, sorted by the ``by`` column."""
    sorted_rows = sorted(rows.collect(), key=lambda row: row[by])
    selected = [tuple(row[column] for column in columns) for row in sorted_rows]
    return [value for (value,) in selected] if len(columns) == 1 else selected


def unordered(rows: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples for order-insensitive comparison."""
    return sorted(map(tuple, rows.collect()), key=repr)


def get_query_plan(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()
