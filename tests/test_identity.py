"""Tests that rows stay distinct when weekly feeds reuse file names and record numbers."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from doorstep.operators.sampling import sample_by_tier
from doorstep.plans.ingest import ingest_files
from doorstep.plans.workspace import Workspace
from doorstep.queries.common import decided
from doorstep.sources.inputs import InputTables, scan_table
from tests.rows import MANIFEST, attempt, unordered, values

HEADER = "order_id,waypoint_id,hub_id,tracking_id,attempt_date,result\n"
WEEKS = {"2022-12-05": (1, 2, 3), "2022-12-12": (11, 12, 13)}
EVIDENCE = {
    "sheet_manifest": MANIFEST,
    "disputes": [{"waypoint_id": 1, "status": "Corrected", "sheet_url": "disputes"}],
}
EXPECTED_VERDICTS = [
    (1, 1, 0),
    *((waypoint_id, 0, 1) for waypoint_id in (2, 3, 11, 12, 13)),
]
BROADCAST_LIMITS = pytest.mark.parametrize("limit", ["10m", "-1"])


def feed(day):
    return HEADER + "".join(f"{n},{n},1,P{n},{day},fake_fail\n" for n in WEEKS[day])


def collect_verdicts(df):
    return values(df, "waypoint_id", "dispute_upheld", "final_result", by="waypoint_id")


@pytest.fixture(scope="module")
def two_mondays(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("mondays")
    workspace = Workspace(spark, str(base_dir / "workspace"))
    for day in WEEKS:
        (base_dir / "monday.csv").write_text(feed(day))
        ingest_files([str(base_dir / "monday.csv")], workspace)
    return workspace.attempts.read()


@BROADCAST_LIMITS
def test_rows_sharing_a_row_id_get_independent_verdicts(
    two_mondays, given, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert (
        collect_verdicts(decided(given(**EVIDENCE).using(attempts=two_mondays)))
        == EXPECTED_VERDICTS
    )


def test_sample_size_is_exact_with_reused_row_ids(two_mondays):
    high_risk_df = two_mondays.selectExpr("*", "0 AS tier")
    assert [
        sample_by_tier(high_risk_df, seed).filter("drawn").count() for seed in range(3)
    ] == [3] * 3


@BROADCAST_LIMITS
def test_row_id_is_required_for_sampling_but_not_for_verdicts(
    spark, data_dir, configure, limit
):
    input_dir = data_dir(attempts=[attempt(n) for n in (1, 2, 2)], **EVIDENCE)
    path = f"{input_dir}/attempts.parquet"
    pq.write_table(pq.read_table(path).drop_columns("row_id"), path)
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    decided_df = decided(InputTables(spark, input_dir))
    assert collect_verdicts(decided_df) == [(1, 1, 0), (2, 0, 1), (2, 0, 1)]
    with pytest.raises(PySparkException, match="needs a row_id"):
        sample_by_tier(decided_df.selectExpr("*", "0 AS tier"))


def test_origin_and_row_id_form_unique_key_across_csv_files(spark, tmp_path):
    (tmp_path / "attempts.csv").mkdir()
    for day in WEEKS:
        (tmp_path / "attempts.csv" / f"{day}.csv").write_text(feed(day))
    attempts_df = scan_table(spark, str(tmp_path / "attempts.csv"), "attempts")
    assert len(set(unordered(attempts_df.select("origin", "row_id")))) == 6
