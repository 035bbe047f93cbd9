import re
from dataclasses import replace
from datetime import datetime, timedelta

from doorstep.operators.bugs import explode_routes, flag_bug_reports
from doorstep.operators.outages import flag_outages
from doorstep.queries import verdicts as queries
from doorstep.queries.common import decided, load_outage_flagged_attempts
from doorstep.queries.statements import load_statement
from doorstep.rules import DEFAULT_RULES
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import OUTAGE_TIMESTAMP, MANIFEST, attempt, get_query_plan, values


def dispute(waypoint_id, status, sheet_url="disputes"):
    return {"waypoint_id": waypoint_id, "status": status, "sheet_url": sheet_url}


def review(waypoint_id, verdict, sheet_url="reviews"):
    return {"waypoint_id": waypoint_id, "verdict": verdict, "sheet_url": sheet_url}


def parcel_report(tracking_id, decision, form_no):
    return {
        "tracking_id": tracking_id,
        "decision": decision,
        "form_no": form_no,
        "report_scope": "Single report",
    }


def test_first_listed_dispute_takes_precedence(given):
    disputes = [
        *(dispute(1, "Rejected"), dispute(1, "Corrected")),
        *(dispute(2, "Rejected", "appeals"), dispute(2, "no")),
        *(dispute(3, None), dispute(3, "Corrected")),
        *(dispute(4, "Corrected", "unlisted"), dispute(4, "Corrected", "reviews")),
    ]
    inputs = given(
        attempts=map(attempt, range(1, 5)), disputes=disputes, sheet_manifest=MANIFEST
    )
    flags = values(decided(inputs), "disputed", "dispute_upheld", "final_result")
    assert flags == [(1, 0, 1), (1, 1, 0), (1, 0, 1), (0, 0, 1)]


def test_any_unqualified_review_fails_pod_unless_excused(given):
    inputs = given(
        attempts=[attempt(1, result="qualified"), attempt(2), attempt(3)],
        pod_reviews=[
            review(1, "Qualified"),
            review(1, "Unqualified"),
            review(2, "Unqualified"),
        ],
        disputes=[dispute(2, "Corrected")],
        sheet_manifest=MANIFEST,
    )
    flags = values(
        decided(inputs), "pod_sampled", "pod_unqualified", "final_pod_result"
    )
    assert flags == [(1, 1, 1), (1, 1, 0), (0, 0, 0)]


def test_outage_ends_inclusively_at_start_of_last_minute(given):
    end = datetime(2022, 9, 29, 23, 59)
    rows = [
        attempt(1, attempt_datetime=timestamp)
        for timestamp in (end, end + timedelta(seconds=1), None)
    ]
    assert values(load_outage_flagged_attempts(given(attempts=rows)), "in_outage") == [
        1,
        0,
        0,
    ]


def test_carrier_outage_matches_callee_or_driver_phone(given):
    phones = [(None, "84900000001"), ("930000002", None), ("350000002", "84350000001")]
    timestamp = datetime(2022, 10, 24, 6)
    rows = [
        attempt(1, attempt_datetime=timestamp, callee=callee, driver_contact=caller)
        for callee, caller in phones
    ]
    assert values(load_outage_flagged_attempts(given(attempts=rows)), "in_outage") == [
        1,
        1,
        0,
    ]


def test_standing_outages_can_be_disabled(given):
    inputs = given(attempts=[attempt(1, attempt_datetime=OUTAGE_TIMESTAMP)])
    rules = replace(DEFAULT_RULES, standing_outages=())
    assert values(
        flag_outages(inputs["attempts"], inputs["outages"], rules), "in_outage"
    ) == [0]


def test_flag_outages_handles_many_and_open_ended_windows_without_shuffle(
    spark, data_dir
):
    starts = [datetime(2022, 9, 26) + timedelta(minutes=97 * n) for n in range(1000)]
    outages = [
        {
            "starts_at": start,
            "ends_at": start + timedelta(minutes=n % 120),
            "carrier_only": n % 3 > 0,
        }
        for n, start in enumerate(starts)
    ]
    outages.append(
        {
            "starts_at": datetime(2022, 10, 4),
            "ends_at": datetime.max,
            "carrier_only": True,
        }
    )
    folder = data_dir(attempts=generate_edge_case_tables()["attempts"], outages=outages)
    flagged_df = queries.flag_outages(spark, folder)
    assert not re.search("Join|Exchange|Generate", get_query_plan(flagged_df))
    assert_matches_sql(flagged_df, load_statement("flag_outages"), folder)


def test_form_1_uses_first_decision_and_form_2_uses_any_acceptance(given):
    reports = [
        parcel_report("P1", decision, form_no)
        for form_no in (1, 2)
        for decision in ("reject", "accept")
    ]
    inputs = given(attempts=[attempt(1)], bug_reports=reports)
    flagged_df = flag_bug_reports(
        load_outage_flagged_attempts(inputs), inputs["bug_reports"]
    )
    assert values(flagged_df, "by_form_1", "by_parcel") == [(0, 1)]


def test_bug_report_flags_all_matching_rows_if_any_is_outside_outages(given):
    rows = [
        attempt(1, attempt_datetime=OUTAGE_TIMESTAMP),
        attempt(2, attempt_datetime=OUTAGE_TIMESTAMP),
        attempt(2),
    ]
    inputs = given(
        attempts=rows,
        bug_reports=[
            parcel_report(tracking_id, "accept", 1) for tracking_id in ("P1", "P2")
        ],
    )
    for first_dates in (True, False):
        flags = values(
            decided(inputs, first_dates=first_dates), "in_outage", "bug_reported"
        )
        assert flags == [(1, 0), (1, 1), (0, 1)]


def test_explode_routes_trims_whitespace_and_skips_invalid_ids(given):
    report = {
        "form_no": 2,
        "report_scope": "Route report",
        "route_ids": "11; 12;;x;011;13,14;1 5",
    }
    routes_df = explode_routes(given(bug_reports=[report])["bug_reports"])
    assert values(routes_df, "route_id", by="route_id") == [11, 12]
