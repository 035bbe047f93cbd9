"""Build the delivery attempt history of each parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from doorstep.operators.cleaning import IS_FAKE_FAIL
from doorstep.operators.scorecards import IS_CONFIRMED
from doorstep.rules import UNDECIDED

_OUTCOME = f"""
    CASE WHEN bool_or({IS_CONFIRMED}) THEN 'confirmed'
         WHEN bool_or({IS_FAKE_FAIL}) THEN 'excused'
         WHEN bool_or(driver_result = '{UNDECIDED}') THEN 'open'
         ELSE 'clear' END AS outcome
"""
_DAYS_LOST = """
    aggregate(
        zip_with(history, slice(history, 2, size(history)),
                 (this, next) -> IF(this.outcome = 'confirmed', datediff(next.day, this.day), 0)),
        0L, (total, days) -> total + coalesce(days, 0)
    ) AS days_lost
"""


def parcel_histories(decided: DataFrame) -> DataFrame:
    """Return the ordered attempts and the days lost to confirmed fake fails for each tracking id.

    Rows are pre-aggregated to one per attempt and one per driver, so the only array collected
    for a parcel is the history included in its output row.
    """
    pre_aggregated = decided.groupingSets(
        [["tracking_id", "waypoint_id"], ["tracking_id", "driver_id"]],
        "tracking_id",
        "waypoint_id",
        "driver_id",
    ).agg(
        F.min("attempt_date").alias("day"),
        F.min("attempt_datetime").alias("time"),
        expr(_OUTCOME),
    )
    attempt_struct = "struct(day, time IS NULL AS untimed, time, waypoint_id, outcome)"
    parcels = pre_aggregated.groupBy("tracking_id").agg(
        expr(
            f"sort_array(collect_list(IF(waypoint_id IS NULL, NULL, {attempt_struct}))) AS history"
        ),
        count("driver_id").alias("drivers"),
    )
    return parcels.selectExpr(
        "tracking_id",
        "history.waypoint_id AS waypoint_ids",
        "history.outcome AS outcomes",
        "element_at(history, 1).day AS first_date",
        "element_at(history, -1).day AS last_date",
        "drivers",
        _DAYS_LOST,
    )
