"""Test that wide rows are stored compactly and shuffled only when necessary."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from doorstep.operators import sieve
from doorstep.operators.cleaning import clean_attempts
from doorstep.operators.keyed import keep_last
from doorstep.operators.verdicts import adjudicate
from doorstep.plans.ingest import initialize_store
from doorstep.queries.common import decided
from doorstep.runtime.files import Folder
from doorstep.runtime.scratch import materialize
from doorstep.sources import tables
from doorstep.sources.lines import read_physical_lines
from tests.comparison import assert_matches_sql
from tests.rows import attempt, get_query_plan, unordered, values

# No stored table is small enough to be broadcast.
LOW_BROADCAST_THRESHOLD_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def count_shuffled_rows(df, column_pattern):
    """Execute the DataFrame and sum the row counts of shuffles whose input columns match the pattern."""
    df.collect()
    stages = re.findall(
        r"\) Exchange\nInput(.*)\n.*\n\n\((\d+)\) ShuffleQueryStage",
        plan := get_query_plan(df),
    )
    row_counts = dict(
        re.findall(
            r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([^,)]+)", plan
        )
    )
    return sum(
        float(row_counts[stage])
        for columns, stage in stages
        if re.search(column_pattern, columns)
    )


def test_stored_and_scratch_tables_use_zstd_compression(spark, workspace):
    df = spark.range(10).selectExpr("id", "DATE '2022-12-01' AS attempt_date")
    workspace.decided.replace_days(df)
    for stored_df in (
        workspace.decided.read(),
        workspace.suspects.replace(df),
        materialize(df),
    ):
        footers = [
            pq.read_metadata(file.removeprefix("file:"))
            for file in stored_df.inputFiles()
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    keys_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS key")
    candidates, unmatched = map(unordered, sieve.split_by_bloom_filter(df, keys_df))
    assert sorted(candidates + unmatched, key=repr) == unordered(df)
    assert set(unmatched).isdisjoint(unordered(keys_df))
    assert words == 1 or len(candidates) < 300


def make_attempts_with_few_retries():
    """Return attempts for 400 parcels, 20 of which are retried the next day."""
    return [
        attempt(n, tracking_id=f"P{n % 400}", attempt_date=date(2022, 12, 1 + n // 400))
        for n in range(420)
    ]


@pytest.mark.parametrize(("file_rows", "files"), [(50, 4), (500, 2)])
def test_initialize_store_shuffles_only_to_avoid_small_files(
    given, workspace, configure, monkeypatch, file_rows, files
):
    configure(LOW_BROADCAST_THRESHOLD_CONFIG)
    monkeypatch.setattr(tables, "_MIN_FILE_ROWS", file_rows)
    attempts_df = materialize(
        given(attempts=make_attempts_with_few_retries())["attempts"].repartition(2)
    )
    initialize_store(attempts_df, workspace)
    stored_df = workspace.attempts.read()
    assert len(stored_df.inputFiles()) == files
    assert unordered(stored_df.select(*attempts_df.columns)) == unordered(attempts_df)


def test_file_listing_uses_one_task_per_core_and_single_file_stamp_matches(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "2"})
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    files = [tmp_path / f"{n}.csv" for n in range(3 * context.defaultParallelism)]
    for file in files:
        file.write_text("order_id\n")
    context.setLocalProperty("spark.jobGroup.id", "listing")
    lines_df = read_physical_lines(spark, list(map(str, files)))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert lines_df.count() == len(files)
    (job_id,) = tracker.getJobIdsForGroup("listing")
    assert (
        tracker.getStageInfo(tracker.getJobInfo(job_id).stageIds[0]).numTasks
        == context.defaultParallelism
    )
    folder = Folder(spark, str(tmp_path))
    assert (folder.stamp("0.csv"), folder.stamp("gone.csv")) == (
        folder.stamps()["0.csv"],
        None,
    )


def test_repartitioning_spreads_duplicate_retries_across_tasks(given, configure):
    retries = [attempt(2, tracking_id="P1", attempt_date=date(2022, 12, 13))] * 4000
    inputs = given(attempts=[attempt(1), *retries])
    configure(
        {
            **LOW_BROADCAST_THRESHOLD_CONFIG,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    result_df = adjudicate(
        clean_attempts(inputs["attempts"]), inputs.evidence(), regroup_by="attempt_date"
    )
    counts_df = result_df.groupBy(spark_partition_id()).agg(
        expr("count_if(first_attempt_date = '2022-12-12') AS n")
    )
    rows_per_task = values(counts_df, "n", by="n")
    assert sum(rows_per_task) == 4001 and rows_per_task[-1] < 4000 / 3


def test_keep_last_sorts_and_shuffles_only_duplicate_keys(spark, configure):
    df = spark.range(1020).selectExpr(
        "nullif(id % 1000, 0) AS key", "id", "string(id) AS note", "-id AS other"
    )
    expected = unordered(keep_last(df, ["key"], ["id"], "versions"))
    configure(LOW_BROADCAST_THRESHOLD_CONFIG)
    deduplicated_df = keep_last(df, ["key"], ["id"], "versions")
    assert 20 <= count_shuffled_rows(deduplicated_df, "key") < 100
    assert unordered(deduplicated_df) == expected
