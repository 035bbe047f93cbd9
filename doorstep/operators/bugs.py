"""Flag attempts excused by a bug report for their parcel or route.

Form 1 covers one parcel, and only the first response per parcel counts. Form 2 covers one
parcel or a list of routes, and any accepted response counts. A report has no effect when all
attempts for its parcel or route fall within outages, as those are already excused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from doorstep.operators.keyed import (
    HotKeys,
    distinct_keys,
    find_hot_keys,
    join_flags,
    join_attempt_flags,
)
from doorstep.rules import ACCEPTED, PARCEL_SCOPE, ROUTE_SCOPE

PARCEL_FLAGS = ("by_form_1", "by_parcel")
ROUTE_FLAGS = ("by_route",)

_IS_ACCEPTED = f"decision = '{ACCEPTED}'"


def filter_parcel_reports(bug_reports: DataFrame) -> DataFrame:
    """Return parcel-level reports from either form that have a ``tracking_id``."""
    is_parcel_report = (
        f"form_no = 1 OR (form_no = 2 AND report_scope = '{PARCEL_SCOPE}')"
    )
    return bug_reports.filter(f"tracking_id IS NOT NULL AND ({is_parcel_report})")


def explode_routes(bug_reports: DataFrame) -> DataFrame:
    """Explode each route report into one row per distinct ``route_id``, skipping malformed IDs."""
    route_ids_expr = (
        r"regexp_extract_all(route_ids, r'(?:\A|;) *+([0-9]{1,18}) *+(?=;|\z)', 1)"
    )
    return bug_reports.filter(
        f"form_no = 2 AND report_scope = '{ROUTE_SCOPE}'"
    ).selectExpr(
        "row_seq",
        "decision",
        f"explode(array_distinct(cast({route_ids_expr} AS array<bigint>))) AS route_id",
    )


def get_accepted_routes(bug_reports: DataFrame) -> DataFrame:
    """Return the distinct ``route_id`` values from accepted route reports."""
    return distinct_keys(explode_routes(bug_reports.filter(_IS_ACCEPTED)), "route_id")


def get_accepted_parcels(bug_reports: DataFrame) -> DataFrame:
    """Return parcels that have an accepted report, with ``by_form_1`` and ``by_parcel`` flags."""
    first_response_seq = "min(IF(form_no = 1, row_seq, NULL))"
    first_accepted_seq = f"min(IF(form_no = 1 AND {_IS_ACCEPTED}, row_seq, NULL))"
    return (
        filter_parcel_reports(bug_reports)
        .groupBy("tracking_id")
        .agg(
            expr(f"IF({first_response_seq} = {first_accepted_seq}, 1, 0) AS by_form_1"),
            expr(f"max(IF(form_no = 2 AND {_IS_ACCEPTED}, 1, 0)) AS by_parcel"),
        )
        .filter("by_form_1 = 1 OR by_parcel = 1")
    )


def _find_keys_outside_outages(
    reported_keys: DataFrame, attempts: DataFrame, key: str
) -> DataFrame:
    """Return the reported keys that have at least one attempt outside all outages.

    Spark filters the attempts first if it can broadcast the reported keys, and aggregates them
    first if it cannot.
    """
    return distinct_keys(attempts.filter("in_outage = 0"), key).join(
        reported_keys, key, "left_semi"
    )


def parcel_marks(attempts: DataFrame, bug_reports: DataFrame) -> DataFrame:
    """Build per-form flags for parcels covered by a report. ``attempts`` must include ``in_outage``."""
    accepted = get_accepted_parcels(bug_reports)
    non_outage_keys = _find_keys_outside_outages(accepted, attempts, "tracking_id")
    return accepted.join(non_outage_keys, "tracking_id", "left_semi")


def build_route_flags(attempts: DataFrame, bug_reports: DataFrame) -> DataFrame:
    """Build flags for routes covered by a report. ``attempts`` must include ``in_outage``."""
    covered_routes = _find_keys_outside_outages(
        get_accepted_routes(bug_reports), attempts, "route_id"
    )
    return covered_routes.withColumn("by_route", lit(1))


def join_bug_flags(
    attempts: DataFrame,
    parcel_flags: DataFrame,
    route_flags: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join the ``parcel_marks`` and ``build_route_flags`` flags and derive ``bug_reported``."""
    flagged = join_flags(attempts, parcel_flags, "tracking_id", PARCEL_FLAGS, hot_keys)
    return with_bug_reported(
        join_flags(flagged, route_flags, "route_id", ROUTE_FLAGS, hot_keys)
    )


def with_bug_reported(attempts: DataFrame) -> DataFrame:
    """Add ``bug_reported``, which is 1 if any parcel or route flag is set."""
    return attempts.withColumn("bug_reported", greatest(*PARCEL_FLAGS, *ROUTE_FLAGS))


def flag_bug_reports(attempts: DataFrame, bug_reports: DataFrame) -> DataFrame:
    """Add ``by_form_1``, ``by_parcel``, ``by_route`` and ``bug_reported``."""
    parcel_flags = parcel_marks(attempts, bug_reports)
    route_flags = build_route_flags(attempts, bug_reports)
    hot_keys = find_hot_keys(attempts, tracking_id=parcel_flags, route_id=route_flags)
    return join_bug_flags(attempts, parcel_flags, route_flags, hot_keys)


def flag_first_bug_report(attempts: DataFrame, bug_reports: DataFrame) -> DataFrame:
    """Add only the ``by_form_1`` flag."""
    flags_df = parcel_marks(attempts, bug_reports.filter("form_no = 1")).drop(
        "by_parcel"
    )
    return join_attempt_flags(attempts, flags_df, "tracking_id", ["by_form_1"])


def flag_parcel_bugs(attempts: DataFrame, bug_reports: DataFrame) -> DataFrame:
    """Add only the ``by_parcel`` flag."""
    flags_df = parcel_marks(attempts, bug_reports.filter("form_no = 2")).drop(
        "by_form_1"
    )
    return join_attempt_flags(attempts, flags_df, "tracking_id", ["by_parcel"])


def flag_route_bugs(attempts: DataFrame, bug_reports: DataFrame) -> DataFrame:
    """Add only the ``by_route`` flag."""
    return join_attempt_flags(
        attempts, build_route_flags(attempts, bug_reports), "route_id", ROUTE_FLAGS
    )
