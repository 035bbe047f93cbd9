"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from doorstep.model.bayes import load_model, score_candidates
from doorstep.operators.cleaning import find_retried_parcels
from doorstep.operators.feeds import validate_records
from doorstep.operators.keyed import find_hot_keys, lookup, skew_aware_lookup
from doorstep.operators.sampling import cap_per_driver
from doorstep.operators.scorecards import hub_metrics
from doorstep.queries.common import (
    decided,
    load_outage_flagged_attempts,
    create_trained_workspace,
)
from doorstep.sources.inputs import InputTables
from tests.comparison import assert_matches_sql
from tests.rows import get_query_plan, unordered, values

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# The JVM interprets methods whose bytecode exceeds this many bytes instead of JIT-compiling them.
JIT_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture(scope="module")
def attempts(inputs):
    return decided(inputs)


def test_hub_metrics_uses_one_pruned_scan_and_two_shuffles(attempts):
    plan = get_query_plan(hub_metrics(attempts))
    assert plan.count("attempts.parquet") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    assert "shipper_name" not in plan
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


def test_small_outage_list_avoids_join_and_shuffle(inputs):
    assert not re.search(
        "Join|Exchange", get_query_plan(load_outage_flagged_attempts(inputs))
    )


def test_results_match_with_and_without_broadcast_joins(inputs, attempts, configure):
    broadcast_rows = unordered(hub_metrics(attempts))
    configure(NO_BROADCAST_CONFIG)
    shuffled_df = hub_metrics(decided(inputs))
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert unordered(shuffled_df) == broadcast_rows


def test_lookup_supports_aqe_skew_join(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS tracking_id",
        "date_add('2022-12-01', int(id % 7)) AS attempt_date",
        "md5(string(id)) AS reason",
    )
    joined_df = lookup(skewed_df, find_retried_parcels(skewed_df), ["tracking_id"])
    summary_df = joined_df.groupBy("tracking_id", "first_attempt_date").agg(
        {"reason": "max"}
    )
    assert len(summary_df.collect()) == 40_001
    assert "SortMergeJoin(skew=true)" in get_query_plan(summary_df, "simple")


def test_broadcast_lookup_is_not_salted(spark, configure):
    skewed_df = spark.range(50_000).selectExpr("id % 2 AS id")
    lookup_df = spark.range(2)
    assert not find_hot_keys(skewed_df, id=lookup_df)
    configure(NO_BROADCAST_CONFIG)
    assert len(find_hot_keys(skewed_df, id=lookup_df)) == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_aware_lookup_balances_duplicates_without_row_id_on_composite_key(
    spark, configure, how
):
    configure({**NO_BROADCAST_CONFIG, "spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(30_000, numPartitions=40).selectExpr(
        "IF(id % 10 > 0, NULL, id % 7) AS hub_id", "IF(id % 10 > 0, 1, id % 11) AS slot"
    )
    lookup_df = spark.range(60).selectExpr(
        "int(nullif(id % 6, 5)) AS hub_id", "id div 6 AS slot", "id AS found"
    )
    joined_df = skew_aware_lookup(skewed_df, lookup_df, ["hub_id", "slot"], how)
    assert (
        values(joined_df.groupBy(spark_partition_id()).count(), "count", by="count")[-1]
        < 30_000 / 3
    )
    assert unordered(joined_df) == unordered(
        lookup(skewed_df, lookup_df, ["hub_id", "slot"], how)
    )


def test_single_large_feed_is_parsed_in_parallel(given, configure):
    lines = [
        {"file_name": "long.csv", "line": line}
        for line in ["order_id", *["1"] * 12_000]
    ]
    configure({**NO_BROADCAST_CONFIG, "spark.sql.adaptive.enabled": "false"})
    records_df = validate_records(given(feed_lines=lines)["feed_lines"])
    partition_counts_df = records_df.groupBy(spark_partition_id()).agg(
        count("order_id").alias("parsed")
    )
    partition_counts = values(partition_counts_df, "parsed", by="parsed")
    assert sum(partition_counts) == 12_000 and partition_counts[-1] < 12_000 / 3


def test_cap_per_driver_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(20_000).selectExpr("id AS row_id", "id % 3 AS driver_id")
    assert re.search(
        "WindowGroupLimit.*Partial", get_query_plan(cap_per_driver(df), "simple")
    )


def test_largest_codegen_stages_stay_below_jit_method_limit(
    inputs, attempts, configure
):
    model = load_model(create_trained_workspace(inputs, attempts).model)
    configure({"spark.sql.adaptive.enabled": "false"})
    for df in (
        hub_metrics(attempts),
        score_candidates(attempts, inputs["reason_codes"], model),
        validate_records(inputs["feed_lines"]),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT
