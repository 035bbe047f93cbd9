"""Queries for risk tiers, train/test splits, the audit sample and the daily job that produces it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions import classify
from doorstep.model.features import audit_candidates, filter_training_rows, with_label
from doorstep.operators import sampling
from doorstep.plans.workspace import Workspace
from doorstep.queries.common import (
    load_cleaned_attempts,
    decided,
    create_trained_workspace,
)
from doorstep.runtime.scratch import materialize
from doorstep.sources.exports import SAMPLE_EXPORT
from doorstep.sources.inputs import InputTables

_RISK_COLUMNS = ("row_id", "waypoint_id", "driver_id", "fail_percent", "tier")


def cap_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the audit candidates retained when a long list is downsampled by the per-driver cap."""
    candidates = audit_candidates(
        load_cleaned_attempts(InputTables(spark, data_dir))
    ).filter("driver_id IS NOT NULL")
    return sampling.cap_per_driver(
        materialize(candidates.select("row_id", "driver_id"))
    )


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training rows chronologically and hold out those after the first 500,000."""
    training = filter_training_rows(
        load_cleaned_attempts(InputTables(spark, data_dir))
    ).select("row_id", *sampling.TIME_ORDER)
    return sampling.split_by_position(training).select("row_id", "position", "split")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random 20% of the training rows to the test split, stratified by label."""
    labelled = with_label(
        filter_training_rows(decided(InputTables(spark, data_dir), first_dates=False))
    )
    return sampling.split_stratified(materialize(labelled.select("row_id", "label")))
