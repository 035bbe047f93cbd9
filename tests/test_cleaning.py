from datetime import date, datetime

from doorstep.functions.classify import (
    classify_driver,
    classify_driver_sampling,
    risk_tier,
)
from doorstep.functions.ratios import safe_ratio
from doorstep.functions.text import clean_reason
from doorstep.operators.cleaning import clean_attempts
from doorstep.operators.shaping import period_label, project_columns
from doorstep.queries import cleaning as queries
from tests.rows import attempt, create_df, values


def apply(spark, dtype, inputs, column_func):
    df = create_df(spark, f"row_id int, x {dtype}", list(enumerate(inputs)))
    return values(df.withColumn("y", column_func("x")), "y")


def test_reporting_and_sampling_rules_classify_some_drivers_differently(spark):
    names = ["518-FRLA-x", "next-x", "AHA-x", "GRAB-NEXT", None]
    expected_reporting = ["3PLs", "fulltime", "others", "fulltime", "others"]
    expected_sampling = ["freelancer", "others", "3PLs", "fulltime", "others"]
    assert apply(spark, "string", names, classify_driver) == expected_reporting
    assert apply(spark, "string", names, classify_driver_sampling) == expected_sampling


def test_risk_tier_assigns_boundary_values_to_middle_tier(spark):
    percents = [80.01, 80.0, 30.0, 29.99, None, float("nan")]
    assert apply(spark, "double", percents, risk_tier) == [0, 1, 1, 2, 2, 2]


def test_clean_reason_removes_semicolons_after_normalizing_whitespace(spark):
    reasons = ["a  b;", "a ;", "\u00a0a\t", "a ; b", "a\t\tb", None]
    assert apply(spark, "string", reasons, clean_reason) == [
        "a b",
        "a ",
        "a",
        "a  b",
        "a\t\tb",
        "nan",
    ]


def test_safe_ratio_is_null_only_for_positive_count_over_zero(spark):
    df = create_df(
        spark,
        "row_id int, n int, base double",
        [(1, 2, None), (2, 0, 0), (3, 2, 0), (4, 2, 8)],
    )
    assert values(df.withColumn("ratio", safe_ratio("n", "base")), "ratio") == [
        0,
        0,
        None,
        0.25,
    ]


def test_criteria_are_parsed_as_numbers(given):
    raw_values = ["-", "1.0", "0.0", "1", "#N/A", " 1", None]
    attempts_df = given(
        attempts=[attempt(1, late_attempt=value) for value in raw_values]
    )["attempts"]
    assert values(clean_attempts(attempts_df), "late_attempt") == [
        0,
        1,
        0,
        1,
        None,
        None,
        None,
    ]


def test_third_party_attempts_need_review_and_overrides_take_precedence(given):
    rows = [
        attempt(1, driver_name="grab-1"),
        attempt(2, fully_driver_result="qualified"),
        attempt(3),
    ]
    cleaned_df = clean_attempts(given(attempts=rows)["attempts"])
    assert values(cleaned_df, "driver_result") == [
        "need_to_check",
        "qualified",
        "fake_fail",
    ]
    assert values(cleaned_df, "result") == ["fake_fail"] * 3


def test_tracking_id_tokens_override_booked_sales_channel(given):
    parcels = [
        ("NLVN1", "RSPVNSPEVN"),
        ("NLVNSPE1", None),
        ("X1", "RSPVNSPEVN"),
        ("X1", None),
    ]
    rows = [
        attempt(1, tracking_id=tracking_id, sales_channel=channel)
        for tracking_id, channel in parcels
    ]
    cleaned_df = clean_attempts(given(attempts=rows)["attempts"])
    assert values(cleaned_df, "sales_channel") == ["Lazada", "Shopee", "Shopee", None]


def test_drops_all_null_columns_but_keeps_empty_strings(spark, data_dir):
    input_dir = data_dir(attempts=[{"order_id": 1}, {"reason": ""}])
    assert queries.drop_empty_columns(spark, input_dir).columns == [
        "row_id",
        "order_id",
        "reason",
    ]
    assert queries.drop_empty_columns(spark, data_dir()).columns == ["row_id"]


def test_projection_tolerates_missing_columns(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, 3)])
    projected_df = project_columns(
        df, rename={"a": "x"}, drop=["b", "retired"], first=["c", "new"]
    )
    assert list(projected_df.first().asDict().items()) == [
        ("c", 3),
        ("new", None),
        ("x", 1),
    ]


def test_null_timestamps_sort_last(spark, data_dir):
    timestamps = [
        None,
        datetime(2022, 12, 2),
        datetime(2022, 12, 1),
        datetime(2022, 12, 1),
    ]
    input_dir = data_dir(
        attempts=[{"attempt_datetime": timestamp} for timestamp in timestamps]
    )
    assert [row.row_id for row in queries.sort_by_time(spark, input_dir).collect()] == [
        3,
        4,
        2,
        1,
    ]


def test_period_label_spans_year_boundary(spark):
    dates_df = create_df(
        spark, "day date", [(date(2023, 1, 5),), (date(2022, 9, 30),), (None,)]
    )
    assert period_label(dates_df, "day").first().month_span == "2022_09_to_2023_01"
