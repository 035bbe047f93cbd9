"""CSV readers and writers that round-trip text losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import ArrayType, StructType

from doorstep.period import Period
from doorstep.runtime.files import Folder
from doorstep.runtime.frames import create_empty_df

_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
DAILY_FILE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv"


def _create_csv_writer(df: DataFrame) -> DataFrameWriter:
    select_exprs = [
        f"{'to_json' if isinstance(field.dataType, ArrayType) else 'string'}(`{field.name}`)"
        f" AS `{field.name}`"
        for field in df.schema
    ]
    return df.selectExpr(*select_exprs).write.options(**_RFC_4180_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header. Arrays are serialized as JSON."""
    _create_csv_writer(df).csv(path)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    *,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read files written by ``write_csv``. Headers that do not match the schema raise an error."""
    options = {**_RFC_4180_OPTIONS, "multiLine": True, "enforceSchema": False}
    if keep_empty_text:
        # Spark only distinguishes "" from null if nullValue is a sentinel absent from the data.
        options["nullValue"] = uuid4().hex
    reader = spark.read.schema(", ".join(f"`{name}` string" for name in schema.names))
    select_exprs = []
    for field in schema:
        name, data_type = f"`{field.name}`", field.dataType.simpleString()
        is_array = isinstance(field.dataType, ArrayType)
        parse_expr = (
            f"from_json({name}, '{data_type}')"
            if is_array
            else f"try_cast({name} AS {data_type})"
        )
        select_exprs.append(f"{parse_expr} AS {name}")
    return reader.options(**options).csv(list(paths)).selectExpr(*select_exprs)


def read_column(
    spark: SparkSession, paths: Sequence[str], column_index: int
) -> DataFrame:
    """Read one column by zero-based index as ``cell``. Unlike ``read_csv``, this tolerates truncated files."""
    column_names = [*(f"before_{i}" for i in range(column_index)), "cell"]
    reader = spark.read.schema(", ".join(f"{name} string" for name in column_names))
    return (
        reader.options(**_RFC_4180_OPTIONS, multiLine=True)
        .csv(list(paths))
        .select("cell")
    )


def write_daily_files(attempts: DataFrame, path: str) -> None:
    """Write attempts with a non-null date to a new folder, as one ``yyyy-MM-dd.csv`` partition per day."""
    dated_attempts = attempts.filter("attempt_date IS NOT NULL").withColumn(
        "day", col("attempt_date")
    )
    _create_csv_writer(dated_attempts.hint("rebalance", "day")).partitionBy("day").csv(
        path
    )
    folder = Folder(attempts.sparkSession, path)
    for name in folder.names():
        if name.startswith("day="):
            folder.rename(name, f"{name.removeprefix('day=')}.csv")


def is_file_in_period(
    name: str, period: Period, pattern: str = DAILY_FILE_PATTERN
) -> bool:
    """Check whether a file name matches the pattern and its first group is a valid date in the period."""
    match = re.fullmatch(pattern, name)
    try:
        return match is not None and date.fromisoformat(match[1]) in period
    except ValueError:
        return False


def scan_date_range(
    spark: SparkSession, path: str, period: Period, schema: StructType
) -> DataFrame:
    """Read the files or folders in ``path`` that are named after a date in the period.

    No other entry is opened. ``file_date`` is parsed from the name, and empty strings become null.
    Use this for ``write_daily_files`` output; ``lines.read_daily_files`` reads files of any layout.
    """
    folder = Folder(spark, path)
    paths = [
        folder / name for name in folder.names() if is_file_in_period(name, period)
    ]
    if not paths:
        return create_empty_df(spark, schema).withColumn(
            "file_date", lit(None).cast("date")
        )
    df = read_csv(spark, paths, schema, keep_empty_text=False)
    file_path = df.metadataColumn("_metadata")["file_path"]
    file_date = regexp_extract(file_path, f"/{DAILY_FILE_PATTERN}(/[^/]*)?$", 1)
    return df.withColumn("file_date", file_date.cast("date"))
