"""Queries for feature engineering, the naive Bayes classifier, its evaluation and challenger models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorstep.model import bayes, features, neighbours, rivals
from doorstep.operators.sampling import DEFAULT_SEED
from doorstep.plans.workspace import Workspace
from doorstep.queries.common import (
    load_cleaned_attempts,
    decided,
    create_trained_workspace,
)
from doorstep.runtime.frames import create_empty_df
from doorstep.runtime.scratch import materialize
from doorstep.sources.inputs import InputTables


def _load_labelled_attempts(inputs: InputTables) -> DataFrame:
    return decided(inputs, first_dates=False)


def _encode_candidates(inputs: InputTables) -> DataFrame:
    candidates = features.audit_candidates(load_cleaned_attempts(inputs))
    return features.encode_reason(candidates, inputs["reason_codes"])


def _materialize_training_patterns(inputs: InputTables) -> DataFrame:
    return materialize(
        features.count_training_patterns(
            _load_labelled_attempts(inputs), inputs["reason_codes"]
        )
    )


def _find_training_features(inputs: InputTables) -> tuple[features.Feature, ...]:
    training = features.filter_training_rows(load_cleaned_attempts(inputs))
    return features.find_features(
        features.encode_reason(training, inputs["reason_codes"])
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled attempts used to train the classifier."""
    labelled = features.with_label(
        features.filter_training_rows(
            _load_labelled_attempts(InputTables(spark, data_dir))
        )
    )
    return labelled.select("row_id", "waypoint_id", "result", "label")


def audit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undecided attempts by drivers who are not full-time."""
    candidates = features.audit_candidates(
        load_cleaned_attempts(InputTables(spark, data_dir))
    )
    return candidates.select("row_id", "waypoint_id", "driver_id", "driver_type")


def encode_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each attempt's failure reason to its reason code."""
    inputs = InputTables(spark, data_dir)
    encoded = features.encode_reason(inputs["attempts"], inputs["reason_codes"])
    return encoded.select("row_id", "reason_code")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the region and reason of each complete attempt using the training categories."""
    inputs = InputTables(spark, data_dir)
    training_features = _find_training_features(inputs)
    return features.encode_reason(
        load_cleaned_attempts(inputs), inputs["reason_codes"]
    ).select(
        "row_id",
        features.one_hot("region", training_features).alias("regions"),
        features.one_hot("reason_code", training_features).alias("reasons"),
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector, role and label for each training row and audit candidate."""
    inputs = InputTables(spark, data_dir)
    training_features = _find_training_features(inputs)
    df = features.build_features(
        _load_labelled_attempts(inputs), inputs["reason_codes"], training_features
    )
    attempt_columns = ("row_id", "order_id", "waypoint_id", "driver_id", "attempt_date")
    return df.select(*attempt_columns, "role", "label", "reason_code", "features")


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and return its parameters without saving them."""
    inputs = InputTables(spark, data_dir)
    patterns = features.count_training_patterns(
        _load_labelled_attempts(inputs), inputs["reason_codes"]
    )
    return bayes.fit_parameters(patterns).select(*bayes.PARAMETERS_SCHEMA)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then return its reloaded parameters."""
    inputs = InputTables(spark, data_dir)
    return bayes.load_parameters(
        create_trained_workspace(inputs, _load_labelled_attempts(inputs)).model
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression model, then predict each candidate's fake-fail probability."""
    inputs = InputTables(spark, data_dir)
    try:
        classifier = rivals.fit_logistic(_materialize_training_patterns(inputs))
    except rivals.NoModelError:
        return create_empty_df(
            spark, "row_id bigint, waypoint_id bigint, probability double"
        )
    classifier.save(Workspace.temporary(spark).rival("logistic"))
    scored = classifier.score(_encode_candidates(inputs))
    return scored.select("row_id", "waypoint_id", "probability")


def neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate by the fake-fail rate of its nearest neighbours in the training set."""
    inputs = InputTables(spark, data_dir)
    scored = neighbours.neighbour_scores(
        _encode_candidates(inputs), _materialize_training_patterns(inputs)
    )
    return scored.select("row_id", "radius", "neighbours", "score", "prediction")
