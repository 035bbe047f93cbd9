"""Streaming inference and incremental training for the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from doorstep.model.bayes import (
    fit_and_save,
    load_model,
    score_candidates,
    filter_suspects,
)
from doorstep.model.features import count_training_patterns
from doorstep.operators.cleaning import RESULT_FIELDS, coerce_types, resolve_attempts
from doorstep.operators.feeds import with_origin
from doorstep.operators.risk import join_driver_risk
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.schemas import CRITERIA, Schema
from doorstep.sources.tables import SnapshotTable

# Attempt columns required for scoring, in addition to the row id.
SCORED_FIELDS = (*RESULT_FIELDS, "driver_id", "reason", *CRITERIA, "region")

QUEUE_SCHEMA: Schema = {
    "origin": "string",
    "row_id": "bigint",
    "waypoint_id": "bigint",
    "driver_id": "bigint",
    "attempt_date": "date",
    "log_odds": "double",
    "tier": "int",
}


def queue_suspects(
    attempts: DataFrame,
    reason_codes: DataFrame,
    fail_rates: DataFrame,
    model_table: SnapshotTable,
    queue_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Score incoming attempts and append the suspects, with driver risk, to a Parquet queue.

    Rows are scored independently, so the query is stateless. Spark's file sink logs the files
    of each micro-batch, which guarantees exactly-once writes.
    """
    cleaned = coerce_types(resolve_attempts(with_origin(attempts), rules))
    scored = score_candidates(cleaned, reason_codes, load_model(model_table))
    suspects = join_driver_risk(filter_suspects(scored), fail_rates)
    return (
        suspects.select(*QUEUE_SCHEMA)
        .writeStream.format("parquet")
        .option("path", queue_path)
    )


def refresh_model(
    labeled_attempts: DataFrame, reason_codes: DataFrame, model_table: SnapshotTable
) -> DataStreamWriter:
    """Refit and save the model after each micro-batch, using all labeled attempts so far.

    The state holds one count per label and feature pattern, so earlier attempts are never reread.
    """
    writer = count_training_patterns(
        labeled_attempts, reason_codes
    ).writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda pattern_counts, _: fit_and_save(pattern_counts, model_table)
    )
