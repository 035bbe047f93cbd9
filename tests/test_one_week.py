"""Tests that compare reports with hand-calculated results on a small one-week dataset."""

from datetime import date, timedelta

import pytest

from doorstep.queries.catalog import all_queries
from tests.rows import DAY, OUTAGE_TIMESTAMP, MANIFEST, attempt, write_tables

NEXT_DAY = DAY + timedelta(days=1)
DECEMBER = date(2022, 12, 1)

# Waypoint 2 retries waypoint 1's parcel. Only 1 and 5 are confirmed: 3 is not a fake fail, and 2 and 4 are excused.
ATTEMPTS = [
    *[attempt(1, sales_channel="Direct", late_attempt="1")] * 2,
    attempt(
        2,
        sales_channel="Direct",
        order_id=1,
        tracking_id="P1",
        route_id=1,
        attempt_date=NEXT_DAY,
    ),
    attempt(3, sales_channel="Direct", driver_id=2, result="qualified"),
    attempt(
        4,
        hub_name="Annex",
        driver_id=2,
        attempt_datetime=OUTAGE_TIMESTAMP,
        callee="350000009",
    ),
    attempt(5, sales_channel="Direct", driver_id=2, late_attempt="1"),
    {},
]
DISPUTES = [
    (2, "Corrected"),
    (3, "Corrected"),
    (4, "no"),
    (99, "Rejected"),
    (2, "Rejected"),
    (99, "no"),
]
REVIEWS = [(3, "Unqualified"), (4, "Qualified"), (5, "Unqualified"), (98, "Qualified")]
VOLUMES = [(DAY, 1, 10.0), (DAY, 2, 7.0), (NEXT_DAY, 1, 99.0)]
REPORTED_FAILS = [(1, 2), (3, 1), (3, 1), (4, 5), (6, 1)]

EXPECTED = {
    "driver_metrics": (
        "driver_id attempt_date hub_name total_attempts fake_fail_attempts upheld_attempts confirmed_attempts",
        (1, DAY, "Hub", 1, 1, 0, 1),
        (1, NEXT_DAY, "Hub", 1, 1, 1, 0),
        (2, DAY, "Annex", 1, 1, 1, 0),
        (2, DAY, "Hub", 2, 1, 0, 1),
    ),
    "channel_metrics": (
        "first_attempt_date total_attempts total_orders confirmed_orders pod_failed_attempts pod_failed_orders",
        (DAY, 4, 3, 2, 2, 1),
    ),
    "reason_metrics": (
        "attempt_date hub_name driver_result total_attempts upheld_attempts outage_attempts late_attempt",
        (DAY, "Annex", "fake_fail", 1, 1, 1, 0),
        (DAY, "Hub", "fake_fail", 2, 0, 0, 2),
        (DAY, "Hub", "qualified", 1, 1, 0, 0),
        (NEXT_DAY, "Hub", "fake_fail", 1, 1, 0, 0),
    ),
    "channel_fake_fails": ("*", (DAY, "HCM", "Direct", 2)),
    "slice_volume": (
        "hub_id volume label",
        (1, 10, "2022_12_to_2022_12"),
        (2, 7, "2022_12_to_2022_12"),
    ),
    "volume_gap_by_hub_day": (
        "*",
        (DAY, 1, "counted_twice", 10, 2, -10),
        (DAY, 2, "no_attempts", 7, 0, 7),
    ),
    "excuse_overlap": (
        "*",
        (DECEMBER, 1, 0, 0, 0, 2, 0.5),
        (DECEMBER, 1, 1, 0, 0, 1, 0.25),
        (DECEMBER, 1, 1, 1, 0, 1, 0.25),
    ),
    "criteria_patterns": (
        "*",
        ("00000000", 3, 2, 2, 0, 2, 1, 1),
        ("10000000", 2, 2, 0, 2, 1, 1, 0),
    ),
    "pod_review_yield": (
        "driver_result attempts reviewed unqualified rate rate_low rate_high",
        ("fake_fail", 4, 2, 1, 0.5, 0.0945, 0.9055),
        ("qualified", 1, 1, 1, 1, 0.2065, 1),
    ),
    "dispute_reversals": (
        "*",
        (2, 2, "Corrected", "Rejected", "revoked_later"),
        (99, 2, "Rejected", "no", "upheld_later"),
    ),
    "unmatched_claims": (
        "*",
        ("dispute", "99", 2),
        ("parcel", "P97", 1),
        ("pod", "98", 1),
        ("route", "96", 1),
    ),
    "route_reconciliation": (
        "*",
        (3, 2, 2, 1, "repeated_stats"),
        (4, 1, 5, 1, "count_differs"),
        (5, 0, 0, 1, "no_stats"),
        (6, 1, 1, 0, "no_attempts"),
    ),
    "top_drivers_per_hub": ("*", (DAY, 1, 1, 1, 1, 1), (DAY, 1, 2, 2, 1, 3)),
    "frequent_callees": ("*", ("350000002", 5, 6)),
}


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("week"),
        attempts=ATTEMPTS,
        sheet_manifest=MANIFEST,
        disputes=[
            {"waypoint_id": waypoint, "status": status, "sheet_url": "disputes"}
            for waypoint, status in DISPUTES
        ],
        pod_reviews=[
            {"waypoint_id": waypoint, "verdict": verdict, "sheet_url": "reviews"}
            for waypoint, verdict in REVIEWS
        ],
        bug_reports=[
            {"form_no": 1, "tracking_id": "P97", "decision": "accept"},
            {
                "form_no": 2,
                "report_scope": "Route report",
                "route_ids": "96; 96;1",
                "decision": "reject",
            },
        ],
        hub_volume=[
            {"volume_date": day, "hub_id": hub, "volume": n, "source_seq": 0}
            for day, hub, n in VOLUMES
        ],
        route_stats=[
            {"route_id": route, "fail_waypoints_on_route": fails}
            for route, fails in REPORTED_FAILS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_results(spark, week, name):
    columns, *expected = EXPECTED[name]
    actual = sorted(
        map(tuple, all_queries()[name](spark, week).select(columns.split()).collect())
    )
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]


def test_feed_delivery_date_uses_first_dated_record_even_if_rejected(spark, data_dir):
    header = "order_id,waypoint_id,hub_id,tracking_id,attempt_date"
    lines = [header, "x", f",1,1,P,{NEXT_DAY}", f"2,2,1,P,{DAY}", f"3,3,1,P,{NEXT_DAY}"]
    feed_lines = [
        *({"file_name": "a.csv", "line": line} for line in lines),
        {"file_name": "b.csv", "line": header},
    ]
    actual = all_queries()["feed_deliveries"](
        spark, data_dir(feed_lines=feed_lines)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("a.csv", NEXT_DAY, 2, 2, 1),
        ("b.csv", None, 0, 0, 0),
    ]
