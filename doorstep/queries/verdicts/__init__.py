"""Queries for evidence, individual flags and final verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import bugs, claims, keyed, outages
from doorstep.operators.verdicts import EXCUSE_FLAGS
from doorstep.plans.workspace import Workspace
from doorstep.queries.common import (
    load_cleaned_attempts,
    decided,
    load_outage_flagged_attempts,
)
from doorstep.sources.inputs import InputTables

_ATTEMPT_ID_COLUMNS = ("row_id", "waypoint_id")


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews and disputes from the sheets in the manifest, including each sheet once."""
    evidence = InputTables(spark, data_dir).evidence()
    return claims.union_sheet_entries(evidence.reviews, evidence.disputes)


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate disputes by waypoint, keeping the first one on the first listed sheet."""
    disputes = InputTables(spark, data_dir).evidence().disputes
    return keyed.keep_first(disputes, ["waypoint_id"], claims.DISPUTE_ORDER)


def explode_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode route bug reports into one row per listed route."""
    return bugs.explode_routes(InputTables(spark, data_dir)["bug_reports"])


def flag_pod_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each attempt's photo was reviewed and whether it failed any review."""
    inputs = InputTables(spark, data_dir)
    flagged = claims.flag_pod_reviews(
        load_cleaned_attempts(inputs), inputs.evidence().reviews
    )
    return flagged.select(*_ATTEMPT_ID_COLUMNS, *claims.REVIEW_FLAGS)


def flag_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each attempt was disputed and whether its first dispute was upheld."""
    inputs = InputTables(spark, data_dir)
    flagged = claims.flag_disputes(
        load_cleaned_attempts(inputs), inputs.evidence().disputes
    )
    return flagged.select(*_ATTEMPT_ID_COLUMNS, *claims.DISPUTE_FLAGS)


def flag_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts made during a system outage or an outage of their phone carrier."""
    return load_outage_flagged_attempts(InputTables(spark, data_dir)).select(
        *_ATTEMPT_ID_COLUMNS, "on_carrier", "in_outage"
    )


def flag_carrier_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts made during an outage that affected only their phone carrier."""
    inputs = InputTables(spark, data_dir)
    flagged = outages.flag_carrier_outages(
        load_cleaned_attempts(inputs), inputs["outages"]
    )
    return flagged.select(*_ATTEMPT_ID_COLUMNS, "on_carrier", "in_outage")


def flag_bug_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts covered by an accepted bug report, overall and by report type."""
    inputs = InputTables(spark, data_dir)
    flagged = bugs.flag_bug_reports(
        load_outage_flagged_attempts(inputs), inputs["bug_reports"]
    )
    return flagged.select(
        *_ATTEMPT_ID_COLUMNS, *bugs.PARCEL_FLAGS, *bugs.ROUTE_FLAGS, "bug_reported"
    )


def flag_first_bug_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts covered by the first form 1 report for their parcel."""
    inputs = InputTables(spark, data_dir)
    flagged = bugs.flag_first_bug_report(
        load_outage_flagged_attempts(inputs), inputs["bug_reports"]
    )
    return flagged.select(*_ATTEMPT_ID_COLUMNS, "by_form_1")


def flag_parcel_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts covered by a form 2 report for their parcel."""
    inputs = InputTables(spark, data_dir)
    flagged = bugs.flag_parcel_bugs(
        load_outage_flagged_attempts(inputs), inputs["bug_reports"]
    )
    return flagged.select(*_ATTEMPT_ID_COLUMNS, "by_parcel")


def flag_route_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts covered by a form 2 report for their route."""
    inputs = InputTables(spark, data_dir)
    flagged = bugs.flag_route_bugs(
        load_outage_flagged_attempts(inputs), inputs["bug_reports"]
    )
    return flagged.select(*_ATTEMPT_ID_COLUMNS, "by_route")


def final_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each attempt is a confirmed fake fail, with the supporting flags."""
    attempts = decided(InputTables(spark, data_dir), first_dates=False)
    return attempts.select(
        *_ATTEMPT_ID_COLUMNS, "driver_result", *EXCUSE_FLAGS, "final_result"
    )


def final_pod_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each attempt has an unexcused failed photo review, with the supporting flags."""
    attempts = decided(InputTables(spark, data_dir), first_dates=False)
    return attempts.select(
        *_ATTEMPT_ID_COLUMNS, "pod_unqualified", *EXCUSE_FLAGS, "final_pod_result"
    )


def adjudicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete attempts with their verdict flags, computed on the fly."""
    return decided(InputTables(spark, data_dir))
