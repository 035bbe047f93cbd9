"""Parse raw CSV feed lines into typed attempts.

The input has one row per CSV record: ``file_name``, ``line_no`` and ``line``. Feeds are exported
manually, so the columns and their order vary by file. Headers are resolved once per file and
joined to the records, which can then be parsed in any partition.

File names are reused every week, so a *delivery* is identified by its file name and ``feed_day``,
the first date in the file. A corrected file has the same ``feed_day``; next week's file does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    md5,
    nullif,
    regexp_replace,
    substr,
    transform,
    when,
)

from doorstep.functions.cells import cell_text, parse_cell, split_record
from doorstep.functions.text import sql_strings
from doorstep.operators.keyed import (
    distinct_keys,
    find_hot_keys,
    keep_first,
    lookup,
    skew_aware_lookup,
)
from doorstep.rules import DEFAULT_RULES, NO_PHOTO, Rules
from doorstep.runtime.scratch import materialize
from doorstep.schemas import (
    ATTEMPT_FIELDS,
    FEED_HEADERS,
    PHOTO_KEY,
    REQUIRED_FIELDS,
    Headers,
    Schema,
)

# The ``origin`` of the store's initial rows, and the ``origin`` prefix of rows ingested from feeds.
STORE_ORIGIN = "store"
FEED_ORIGIN = "feed:"


def _resolve_file_layouts(lines: DataFrame, headers: Headers) -> DataFrame:
    """Return each file's header line number, header cells and the position of each expected column.

    The result is materialized so that Spark knows it is small and can avoid shuffling the records.
    """
    header_lines = keep_first(lines, ["file_name"], ["line_no"]).withColumn(
        "line", regexp_replace("line", "\\A\ufeff", "")
    )
    layouts = header_lines.select(
        "file_name",
        col("line_no").alias("header_no"),
        split_record("line").alias("header_cells"),
    )
    expected_headers = ", ".join(map(sql_strings, headers.values()))
    alias_positions = """transform(names, name -> array_position(header_cells, replace(name, '"', '""')))"""
    positions = f"transform(array({expected_headers}), names -> int(get(array_remove({alias_positions}, 0), 0)))"
    return materialize(layouts.withColumn("positions", expr(positions)))


def _split_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    state_expr = """
        CASE WHEN cells IS NULL OR NOT array_size(cells) <=> width THEN 'malformed'
             WHEN array_max(cells) = '' THEN 'blank'
             ELSE 'ok' END
    """
    layouts = layouts.withColumn("width", array_size("header_cells")).drop(
        "header_cells"
    )
    hot_keys = find_hot_keys(lines, file_name=layouts)
    # Parsing costs far more than reading, so repartition when too few files would limit parallelism.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if len(lines.inputFiles()) < parallelism:
        lines = lines.repartition(parallelism, "file_name", "line_no")
    return (
        lookup(lines, layouts, ["file_name"], "inner", hot_keys, spread_by="line_no")
        .filter("line_no != header_no")
        .withColumn("cells", split_record("line"))
        .withColumn("state", expr(state_expr))
    )


def parse_records(lines: DataFrame, headers: Headers = FEED_HEADERS) -> DataFrame:
    """Parse each record using its file's header, producing one string column per expected column.

    ``state`` is ``malformed`` if the record is invalid CSV or does not match its header,
    ``blank`` if all its cells are empty, and ``ok`` otherwise. Only ``ok`` records have values.
    Empty cells and columns missing from the file are null.
    """
    records = _split_records(lines, _resolve_file_layouts(lines, headers))
    selected_cells = transform(
        "positions", lambda position: nullif(cell_text("cells", position), lit(""))
    )
    columns = (f"get(picked, {index}) AS {name}" for index, name in enumerate(headers))
    return records.withColumn(
        "picked", when(col("state") == "ok", selected_cells)
    ).selectExpr("file_name", "line_no", "line", "state", *columns)


def feed_layouts(lines: DataFrame, headers: Headers = FEED_HEADERS) -> DataFrame:
    """Report schema drift per file: expected columns and unused headers, with non-empty cell counts."""
    layouts = _resolve_file_layouts(lines, headers)
    expected = layouts.selectExpr(
        "file_name",
        "header_cells",
        f"inline(arrays_zip({sql_strings(headers)}, positions)) AS (column_name, position)",
    )
    unused = layouts.filter("header_cells IS NOT NULL").selectExpr(
        "file_name",
        "header_cells",
        "string(NULL) AS column_name",
        "explode(array_except(sequence(1, size(header_cells)), positions)) AS position",
    )
    non_empty_counts = (
        _split_records(lines, layouts)
        .selectExpr(
            "file_name", "posexplode(IF(state = 'ok', cells, NULL)) AS (index, cell)"
        )
        .filter("cell != ''")
        .groupBy("file_name", expr("index + 1 AS position"))
        .count()
    )
    state_expr = """
        CASE WHEN column_name IS NULL THEN 'unused'
             WHEN position IS NULL THEN 'absent'
             WHEN count IS NULL THEN 'empty'
             ELSE 'filled' END AS state
    """
    return lookup(
        expected.unionByName(unused), non_empty_counts, ["file_name", "position"]
    ).select(
        "file_name",
        "column_name",
        "position",
        cell_text("header_cells", col("position")).alias("header"),
        expr("coalesce(count, 0) AS filled_cells"),
        expr(state_expr),
    )


def cast_columns(records: DataFrame, schema: Schema = ATTEMPT_FIELDS) -> DataFrame:
    """Cast string columns to their schema types. Invalid values become null."""
    cast_exprs = {
        name: parse_cell(name, data_type)
        for name, data_type in schema.items()
        if data_type != "string"
    }
    return records.withColumns(cast_exprs)


def migrate_legacy(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Backfill the two criteria missing from legacy records, identified by their ``attempt_date``."""
    violation_conditions = {
        "no_standard_call": "count_call_log = 0",
        "no_pod_photo": f"pod_photo = '{NO_PHOTO}'",
    }
    is_legacy = f"attempt_date <= DATE '{rules.legacy_until}'"
    derived_cols = {
        name: expr(f"IF({is_legacy}, IF({condition}, '1', '0'), {name})")
        for name, condition in violation_conditions.items()
    }
    return records.withColumns(derived_cols)


def validate_records(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse, cast and migrate records, adding a ``rejection`` reason that is null if accepted.

    The reason is the record's parse state or its first missing required field. Only
    rejected records keep their original ``line``.
    """
    records = migrate_legacy(cast_columns(parse_records(lines)), rules)
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in REQUIRED_FIELDS
    )
    rejection = expr(f"CASE WHEN state != 'ok' THEN state {null_checks} END")
    return records.withColumn("rejection", rejection).selectExpr(
        "file_name",
        "line_no",
        "IF(rejection IS NULL, NULL, line) AS line",
        "rejection",
        *ATTEMPT_FIELDS,
    )


def summarize_deliveries(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``feed_day`` and accepted and rejected record counts for each ``file_name`` in ``files``.

    ``feed_day`` comes from the first record with a date, accepted or not, and is null if there is none.
    """
    records = validated.select("file_name", "line_no", "rejection", "attempt_date")
    daily_counts = records.groupBy("file_name", "attempt_date").agg(
        F.min("line_no").alias("first_line"),
        count_if(col("rejection").isNull()).alias("accepted"),
        count("rejection").alias("rejected"),
    )
    first_dated_line = "IF(attempt_date IS NULL, NULL, first_line)"
    return (
        daily_counts.unionByName(
            distinct_keys(files, "file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            expr(f"min_by(attempt_date, {first_dated_line}) AS feed_day"),
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("accepted", "rejected")
            ),
            expr(
                f"coalesce(sum(accepted) - min_by(accepted, {first_dated_line}), 0) AS accepted_for_other_days"
            ),
        )
    )


def delivery_id(file_name: Column | str) -> Column:
    """Hash the row's ``feed_day`` and the file name into a path-safe delivery ID."""
    return md5(concat(expr("coalesce(string(feed_day), '')"), lit("/"), file_name))


def feed_name(origin_col: str) -> Column:
    """Extract the source file name from the origin of a row ingested from a feed."""
    return substr(origin_col, lit(len(FEED_ORIGIN) + 1))


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with the details needed to locate and fix them."""
    rejected = records.filter("rejection IS NOT NULL")
    return rejected.select("file_name", "feed_day", "line_no", "rejection", "line")


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return accepted records as attempts, with the file as ``origin`` and line number as ``row_id``."""
    id_cols = {
        "origin": concat(lit(FEED_ORIGIN), "file_name"),
        "row_id": col("line_no"),
    }
    return to_store_rows(validated.filter("rejection IS NULL").withColumns(id_cols))


def deduplicate_feed_attempts(validated: DataFrame) -> DataFrame:
    """Return the last accepted record per photo key and file, in the store schema.

    ``validated`` must be materialized. Duplicates are rare, so they are detected from the keys
    alone to avoid shuffling full rows.
    """
    accepted = get_accepted_records(validated)
    keys = [*PHOTO_KEY, "origin"]
    versions = accepted.groupBy(*keys).agg(
        F.max("row_id").alias("last_row"), count("*").alias("versions")
    )
    duplicate_keys = materialize(versions.filter("versions > 1").drop("versions"))
    return (
        skew_aware_lookup(accepted, duplicate_keys, keys)
        .filter("last_row IS NULL OR last_row = row_id")
        .drop("last_row")
    )


def to_store_rows(attempts: DataFrame) -> DataFrame:
    """Project attempts onto the store schema."""
    return with_origin(attempts).selectExpr(
        "origin", "feed_day", "row_id", *ATTEMPT_FIELDS
    )


def with_origin(attempts: DataFrame) -> DataFrame:
    """Add ``origin`` and ``feed_day`` if absent, defaulting to the values for the store's initial rows."""
    defaults = {"origin": lit(STORE_ORIGIN), "feed_day": lit(None).cast("date")}
    return attempts.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in attempts.columns
        }
    )
