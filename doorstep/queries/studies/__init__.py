"""Analysis queries for drivers, hubs, parcels, excuses and reasons, plus data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.analysis import (
    drivers,
    effects,
    excuses,
    hidden,
    parcels,
    reasons,
    reconciliation,
    sketches,
)
from doorstep.model.bayes import load_model, score_candidates
from doorstep.operators import sessions
from doorstep.operators.claims import flag_pod_reviews
from doorstep.plans.workspace import Workspace
from doorstep.queries.common import (
    load_cleaned_attempts,
    decided,
    load_latest_volume,
    load_outage_flagged_attempts,
    create_trained_workspace,
)
from doorstep.sources.inputs import InputTables


def _load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decided(InputTables(spark, data_dir), first_dates=False)


def driver_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every driver account and name, flagging conflicts between report and sampling rules."""
    inputs = InputTables(spark, data_dir)
    return drivers.driver_type_conflicts(inputs["attempts"], inputs["route_stats"])


def top_drivers_per_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five drivers with the most confirmed fake-fail orders per hub and week."""
    return drivers.top_drivers_per_hub(_load_verdicts(spark, data_dir))


def driver_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each driver's streaks of two or more consecutive days with a confirmed fake fail."""
    return drivers.driver_streaks(_load_verdicts(spark, data_dir))


def driver_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group driver accounts by shared phone numbers to aggregate fake fails across accounts."""
    return drivers.driver_identity_groups(
        load_cleaned_attempts(InputTables(spark, data_dir))
    )


def driver_hub_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each driver and each hub on the confirmed fake-fail rate."""
    return effects.driver_hub_effects(_load_verdicts(spark, data_dir))


def fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more fail events at most two minutes apart in the stored attempts."""
    fail_events = sessions.get_fail_events(InputTables(spark, data_dir)["attempts"])
    return sessions.fail_bursts(sessions.find_sessions(fail_events))


def frequent_callees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers called on implausibly many attempts, a sign of dummy calls to pass the call rules."""
    return sketches.frequent_callees(InputTables(spark, data_dir)["attempts"])


def approx_fail_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate route fail rate quantiles per month and driver type to validate the tier thresholds."""
    return sketches.fail_rate_quantiles(InputTables(spark, data_dir)["route_stats"])


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attempts, orders and drivers by month and hub from stored sketches."""
    summaries = Workspace.temporary(spark).summaries
    summaries.replace_days(
        sketches.daily_summaries(load_cleaned_attempts(InputTables(spark, data_dir)))
    )
    return sketches.roll_up_summaries(summaries.read())


def parcel_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's failed attempts in order and the days of delay caused by fake fails."""
    return parcels.parcel_histories(_load_verdicts(spark, data_dir))


def excuse_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fake fails by month, hub and exact combination of applicable excuses."""
    return excuses.excuse_overlap(_load_verdicts(spark, data_dir))


def criteria_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fake fails, upheld disputes and failed photos by combination of violated rules."""
    return excuses.criteria_patterns(_load_verdicts(spark, data_dir))


def pod_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the photo review failure rate by month, region, driver type and automatic result."""
    inputs = InputTables(spark, data_dir)
    return excuses.pod_review_yield(
        flag_pod_reviews(load_cleaned_attempts(inputs), inputs.evidence().reviews)
    )


def dispute_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waypoints whose latest dispute contradicts the first one, which decides the verdict."""
    return excuses.dispute_reversals(InputTables(spark, data_dir).evidence().disputes)


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each outage window's coverage and the fake fails excused only by an outage."""
    return excuses.outage_impact(
        _load_verdicts(spark, data_dir), InputTables(spark, data_dir)["outages"]
    )


def detect_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of unconnected calls to detect unreported outages."""
    return excuses.detect_outages(
        load_outage_flagged_attempts(InputTables(spark, data_dir))
    )


def unmatched_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews, disputes and bug reports that match no attempt and so have no effect."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.unmatched_claims(
        load_cleaned_attempts(inputs), inputs.evidence()
    )


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes whose statistics do not match their stored failed attempts."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.route_reconciliation(
        load_cleaned_attempts(inputs), inputs["route_stats"]
    )


def match_unknown_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reason under the catch-all code with its fuzzy-matched known phrase, if any."""
    inputs = InputTables(spark, data_dir)
    return reasons.match_unknown_reasons(
        load_cleaned_attempts(inputs), inputs["reason_codes"]
    )


def discover_reason_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster free-text reasons by wording and propose a new code and phrase per cluster."""
    inputs = InputTables(spark, data_dir)
    return reasons.discover_reason_groups(
        load_cleaned_attempts(inputs), inputs["reason_codes"]
    )


def discover_remark_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers' free-text remarks in the same way as the free-text reasons."""
    inputs = InputTables(spark, data_dir)
    return reasons.discover_reason_groups(
        inputs["reason_remarks"], inputs["reason_codes"]
    )
