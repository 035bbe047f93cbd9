"""Read audit input tables from Parquet or exported CSV using fixed schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, regexp_replace, when

from doorstep.functions.cells import parse_cell
from doorstep.functions.text import sql_string, sql_strings
from doorstep.operators.claims import (
    DISPUTE_KIND,
    REVIEW_KIND,
    filter_listed_disputes,
    filter_listed_reviews,
    number_sheets,
)
from doorstep.operators.feeds import parse_records, cast_columns
from doorstep.operators.shaping import union_by_name
from doorstep.operators.verdicts import Evidence
from doorstep.rules import STANDARD_REASONS
from doorstep.runtime.files import Folder
from doorstep.runtime.frames import create_empty_df
from doorstep.runtime.scratch import materialize
from doorstep.schemas import SHEET_HEADERS, TABLES, to_ddl
from doorstep.sources.lines import read_lines

_SHEET_KINDS = {"pod_reviews": REVIEW_KIND, "disputes": DISPUTE_KIND}
_POSITION_COLUMNS = ("row_id", "row_seq", "entry_no")
_BUG_FORM_NUMBERS = (1, 2)
_MAX_REPORTED_RECORDS = 20
_URI_SCHEME_PATTERN = r"^[^:/]+:/+"


def _read_sheet_csv(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read exported sheets, adding the source file URI as ``file_name``.

    A malformed record or a value that cannot be cast fails the job, since skipping evidence or
    volume rows would silently change verdicts and indexes.
    """
    schema = TABLES[table]
    aliases = SHEET_HEADERS.get(table, {})
    headers = {name: (name, *aliases.get(name, ())) for name in schema}
    cast_errors = (
        when(
            parse_cell(name, dtype).isNull(),
            concat(lit(f"has no {dtype} as {name}: "), name),
        )
        for name, dtype in schema.items()
        if dtype != "string"
    )
    error_expr = coalesce(
        when(col("state") == "malformed", "is malformed"), *cast_errors
    )
    records = parse_records(
        read_lines(spark, paths).filter("line != ''"), headers
    ).withColumn("damage", error_expr)
    position_cols = {
        name: coalesce(name, "line_no") for name in _POSITION_COLUMNS if name in schema
    }
    df = materialize(
        cast_columns(records, schema).withColumns(position_cols).drop("line")
    )
    if (
        invalid_rows := df.filter("damage IS NOT NULL")
        .orderBy("file_name", "line_no")
        .take(_MAX_REPORTED_RECORDS)
    ):
        raise ValueError(
            "\n".join(
                f"Record {row.line_no} of {row.file_name} {row.damage}"
                for row in invalid_rows
            )
        )
    return df.filter("state = 'ok'").selectExpr("file_name", *schema)


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table defined in ``schemas.TABLES`` from Parquet, or from CSV if the path ends in ``.csv``.

    Columns are matched by name, and in CSV also by sheet header alias. Extra columns are ignored and
    missing ones are null. In CSV, a missing position column defaults to the record number. Numbering
    restarts in each file, so attempts also include their source file as ``origin``.
    """
    if not path.endswith(".csv"):
        return spark.read.schema(to_ddl(TABLES[table])).parquet(path)
    df = _read_sheet_csv(spark, [path], table)
    return (
        df.withColumnRenamed("file_name", "origin")
        if table == "attempts"
        else df.drop("file_name")
    )


def scan_sheets(manifest: DataFrame, table: str) -> DataFrame:
    """Read ``pod_reviews`` or ``disputes`` from the distinct CSV files listed in a manifest."""
    spark = manifest.sparkSession
    urls = [
        row["sheet_url"]
        for row in number_sheets(manifest, _SHEET_KINDS[table]).collect()
    ]
    if not urls:
        return create_empty_df(spark, to_ddl(TABLES[table]))
    # Deduplicate URLs that resolve to the same path, keeping the first one listed.
    url_by_path = {
        re.sub(_URI_SCHEME_PATTERN, "", Folder(spark, url).uri): url
        for url in reversed(urls)
    }
    map_entries = ", ".join(
        f"{sql_string(path)}, {sql_string(url)}" for path, url in url_by_path.items()
    )
    url_expr = expr(f"map({map_entries})")[
        regexp_replace("file_name", _URI_SCHEME_PATTERN, "")
    ]
    df = _read_sheet_csv(spark, list(url_by_path.values()), table)
    return df.withColumn("sheet_url", url_expr).drop("file_name")


class InputTables:
    """The tables in a data directory, accessed by name, e.g. ``inputs["attempts"]``.

    Each table is read from ``<name>.parquet`` if present, otherwise ``<name>.csv``. Keyword arguments
    override stored tables. Some tables have a fallback: reviews and disputes use the sheets listed in
    the manifest, bug reports use ``bug_form_1.csv`` and ``bug_form_2.csv``, manually entered outages
    default to an empty table, and reason codes default to the standard list.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._tables = overrides

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def __contains__(self, table: str) -> bool:
        return table in self._tables or self._path(table) is not None

    def using(self, **overrides: DataFrame) -> InputTables:
        """Return a copy of these inputs with the given tables overridden."""
        return InputTables(
            self.spark, self._folder.path, **{**self._tables, **overrides}
        )

    def _path(self, table: str) -> str | None:
        file_names = (f"{table}.parquet", f"{table}.csv")
        return next(
            (self._folder / name for name in file_names if self._folder.has(name)), None
        )

    def _read(self, table: str) -> DataFrame:
        if path := self._path(table):
            return scan_table(self.spark, path, table)
        if table in _SHEET_KINDS:
            return scan_sheets(self["sheet_manifest"], table)
        if table == "bug_reports":
            return union_by_name(
                [self._bug_form(form_no) for form_no in _BUG_FORM_NUMBERS]
            )
        if table == "outages":
            return create_empty_df(self.spark, to_ddl(TABLES[table]))
        if table == "reason_codes":
            reasons_df = self.spark.sql(
                f"SELECT posexplode({sql_strings(STANDARD_REASONS)})"
            )
            return reasons_df.selectExpr("pos + 1L AS reason_code", "col AS phrase")
        raise FileNotFoundError(f"{self._folder.path} has no table {table}")

    def _bug_form(self, form_no: int) -> DataFrame:
        responses_df = scan_table(
            self.spark, self._folder / f"bug_form_{form_no}.csv", "bug_reports"
        )
        return responses_df.withColumn("form_no", lit(form_no))

    def evidence(self) -> Evidence:
        """Return reviews and disputes from sheets in the manifest, along with bug reports and outages."""
        manifest = self["sheet_manifest"]
        return Evidence(
            reviews=filter_listed_reviews(self["pod_reviews"], manifest),
            disputes=filter_listed_disputes(self["disputes"], manifest),
            bug_reports=self["bug_reports"],
            outages=self["outages"],
        )
