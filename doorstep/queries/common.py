"""Data loading and setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorstep.operators.cleaning import clean_attempts, prepare_attempts
from doorstep.operators.outages import flag_outages
from doorstep.operators.verdicts import adjudicate
from doorstep.operators.volume import upsert_volume
from doorstep.plans.training import train_model
from doorstep.plans.workspace import Workspace
from doorstep.sources.inputs import InputTables


def load_cleaned_attempts(inputs: InputTables) -> DataFrame:
    return clean_attempts(inputs["attempts"])


def load_prepared_attempts(inputs: InputTables) -> DataFrame:
    return prepare_attempts(inputs["attempts"])


def load_outage_flagged_attempts(inputs: InputTables) -> DataFrame:
    return flag_outages(load_cleaned_attempts(inputs), inputs["outages"])


def decided(inputs: InputTables, *, first_dates: bool = True) -> DataFrame:
    return adjudicate(
        load_cleaned_attempts(inputs), inputs.evidence(), first_dates=first_dates
    )


def load_latest_volume(inputs: InputTables) -> DataFrame:
    return upsert_volume(inputs["hub_volume"])


def create_trained_workspace(
    inputs: InputTables, decided_attempts: DataFrame
) -> Workspace:
    """Create a temporary workspace with a classifier trained on these attempts, if one can be fitted."""
    workspace = Workspace.temporary(inputs.spark)
    train_model(decided_attempts, inputs["reason_codes"], workspace.model)
    return workspace
