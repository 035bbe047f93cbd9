"""Test small inputs against hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from doorstep.queries import feeds, reports, studies
from tests.rows import DAY, MANIFEST, attempt, unordered, values

UPHELD_DISPUTE = {"status": "Corrected", "sheet_url": "disputes"}


def day(offset):
    return DAY + timedelta(days=offset)


def feed(*lines):
    return [{"file_name": "a.csv", "line": line} for line in lines]


def test_day_without_fake_fails_ends_streak(spark, data_dir):
    rows = [
        attempt(n, attempt_date=day(n), result="qualified" if n == 2 else "fake_fail")
        for n in range(6)
    ]
    rows += [attempt(0), attempt(9), attempt(7, attempt_date=day(7))]
    streaks_df = studies.driver_streaks(spark, data_dir(attempts=rows))
    assert unordered(streaks_df) == [
        (1, day(0), day(1), 2, 3),
        (1, day(3), day(5), 3, 3),
    ]


def test_parcel_history_counts_delay_days_after_confirmed_fake_fails(spark, data_dir):
    steps = [
        (5, 0, "fake_fail"),
        (5, 0, None),
        (4, 3, "fake_fail"),
        (3, 4, "need_to_check"),
        (2, 9, "fake_fail"),
    ]
    rows = [
        attempt(n, tracking_id="P", attempt_date=day(d), result=result, driver_id=n % 2)
        for n, d, result in steps
    ]
    folder = data_dir(
        attempts=rows,
        sheet_manifest=MANIFEST,
        disputes=[{"waypoint_id": 4, **UPHELD_DISPUTE}],
    )
    outcomes = ["confirmed", "excused", "open", "confirmed"]
    assert unordered(studies.parcel_histories(spark, folder)) == [
        ("P", [5, 4, 3, 2], outcomes, day(0), day(9), 2, 3)
    ]


def test_rollup_counts_multi_hub_order_once_at_region_and_network_levels(
    spark, data_dir
):
    retry = attempt(
        2, order_id=1, tracking_id="P1", hub_id=2, attempt_date=date(2023, 1, 2)
    )
    rows = [
        attempt(1),
        retry,
        attempt(3, region="HN", hub_id=3),
        attempt(4, region=None),
    ]
    rollup = reports.monthly_rollup(spark, data_dir(attempts=rows)).collect()
    assert {row.month for row in rollup} == {date(2022, 12, 1)}
    assert {
        (row.level, row.region, row.hub_id): (row.total_attempts, row.total_orders)
        for row in rollup
    } == {
        ("network", None, None): (3, 2),
        ("region", "HCM", None): (2, 1),
        ("region", "HN", None): (1, 1),
        **{
            ("hub", region, hub_id): (1, 1)
            for hub_id, region in enumerate(["HCM", "HCM", "HN"], 1)
        },
    }


def test_attempt_is_counted_in_every_overlapping_outage_window(spark, data_dir):
    nine_am, ten_am, eleven_am = (datetime(2022, 12, 12, hour) for hour in (9, 10, 11))
    folder = data_dir(
        attempts=[
            attempt(1, callee="900000000"),
            attempt(2, hub_id=2),
            attempt(3, result="qualified"),
        ],
        outages=[
            {"starts_at": nine_am, "ends_at": ten_am},
            {"starts_at": ten_am, "ends_at": eleven_am, "carrier_only": True},
        ],
        disputes=[{"waypoint_id": 2, **UPHELD_DISPUTE}],
        sheet_manifest=MANIFEST,
    )
    counts = {
        row.starts_at: row[3:] for row in studies.outage_impact(spark, folder).collect()
    }
    assert (counts.pop(nine_am), counts.pop(ten_am)) == ((3, 2, 2, 1), (1, 1, 1, 1))
    assert list(counts.values()) == [(0, 0, 0, 0)] * 4


def test_detect_outages_flags_hour_with_eight_unconnected_attempts(spark, data_dir):
    hours = {9: (25, "0"), 10: (8, "1"), 11: (7, "1")}
    rows = [
        attempt(
            100 * hour + n,
            attempt_datetime=datetime(2022, 12, 12, hour, n),
            no_connected_call=flag,
        )
        for hour, (count, flag) in hours.items()
        for n in range(count)
    ]
    result_df = studies.detect_outages(spark, data_dir(attempts=rows))
    assert values(
        result_df, "unconnected", "usual_share", "suspect", "unlisted", by="hour_start"
    ) == [
        (0, 15 / 40, False, False),
        (8, 15 / 40, True, True),
        (7, 15 / 40, False, False),
    ]


def test_feed_layout_classifies_filled_empty_absent_and_unused_columns(spark, data_dir):
    lines = feed("hub_id,note,No Record,hub_id", "1,x,,", "2,,,9", "3,too short")
    layout_df = feeds.feed_layouts(spark, data_dir(feed_lines=lines)).drop("file_name")
    assert layout_df.filter("state = 'absent'").count() == 33
    assert values(
        layout_df.filter("state != 'absent'"), *layout_df.columns, by="position"
    ) == [
        ("hub_id", 1, "hub_id", 2, "filled"),
        (None, 2, "note", 1, "unused"),
        ("no_connected_call", 3, "No Record", 0, "empty"),
        (None, 4, "hub_id", 1, "unused"),
    ]


def test_ingest_changes_are_limited_to_ingested_dates(spark, data_dir):
    records = (
        f"{n},{n},1,P{n},{DAY},{result}"
        for n, result in [(1, "fake_fail"), (2, "qualified"), (4, "")]
    )
    lines = feed(
        "order_id,waypoint_id,hub_id,tracking_id,attempt_date,result", *records
    )
    stored_rows = [*map(attempt, (1, 2, 3, 3)), attempt(5, attempt_date=day(1))]
    changes_df = feeds.ingest_changes(
        spark, data_dir(attempts=stored_rows, feed_lines=lines)
    )
    assert values(
        changes_df,
        "change",
        "old_rows",
        "new_rows",
        "old_results",
        "new_results",
        by="order_id",
    ) == [
        ("redecided", 1, 1, ["fake_fail"], ["qualified"]),
        ("removed", 2, 0, ["fake_fail"], []),
        ("added", 0, 1, [], []),
    ]


def labelled_attempt(waypoint_id, is_late, is_fake, **overrides):
    return attempt(
        waypoint_id,
        late_attempt=str(is_late),
        result="fake_fail" if is_fake else "qualified",
        **overrides,
    )
