"""Tests that reports on large tables shuffle about one row per output row and match the small-table results."""

import pytest

from doorstep.operators import keyed, scorecards
from doorstep.queries.common import decided
from doorstep.runtime.scratch import materialize
from doorstep.sources.inputs import InputTables
from tests.comparison import assert_matches_sql
from tests.rows import attempt, values
from tests.test_traffic import LOW_BROADCAST_THRESHOLD_CONFIG, count_shuffled_rows


@pytest.fixture(scope="module")
def attempts(spark, awkward_dir):
    return materialize(decided(InputTables(spark, awkward_dir)))


def test_driver_metrics_shuffles_one_row_per_group(given, configure):
    decided_df = materialize(
        decided(given(attempts=[attempt(n, driver_id=n % 10) for n in range(400)]))
    )
    configure(LOW_BROADCAST_THRESHOLD_CONFIG)
    metrics_df = scorecards.driver_metrics(decided_df)
    assert count_shuffled_rows(metrics_df, "driver_name") == 10
    assert values(metrics_df, "total_attempts", by="driver_id") == [40] * 10


def test_split_off_large_groups_isolates_all_rows_of_each_large_group(spark):
    df = spark.range(3_001_000).selectExpr(
        "IF(id < 3000000, nullif(id % 150, 0), id) AS hub_id"
    )
    small_groups_df, large_groups_df = keyed.split_off_large_groups(df, ["hub_id"])
    assert (small_groups_df.count(), large_groups_df.count()) == (1000, 3_000_000)
