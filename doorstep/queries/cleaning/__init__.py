"""Queries for the attempt cleaning pipeline and its individual steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions import classify, text
from doorstep.operators import cleaning, keyed, shaping
from doorstep.operators.outages import CALLEE_PREFIX_POSITION, CONTACT_PREFIX_POSITION
from doorstep.period import Period
from doorstep.queries.common import load_cleaned_attempts, load_prepared_attempts
from doorstep.schemas import ATTEMPT_FIELDS, CRITERIA, PHOTO_KEY
from doorstep.sources.inputs import InputTables

LAST_QUARTER_OF_2022 = Period(date(2022, 10, 1), date(2022, 12, 31))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project attempts for sharing: rename ``result``, drop phone columns, and put parcel and time first."""
    return shaping.project_columns(
        InputTables(spark, data_dir)["attempts"],
        rename={"result": "upstream_result"},
        drop=["driver_contact", "callee", "link_to_search_callee"],
        first=["tracking_id", "attempt_datetime"],
    )


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the blank attempt rows left by spreadsheets."""
    return shaping.drop_empty_rows(
        InputTables(spark, data_dir)["attempts"], list(ATTEMPT_FIELDS)
    )


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop attempt columns that are empty in every row, always keeping ``row_id``."""
    return shaping.drop_empty_columns(
        InputTables(spark, data_dir)["attempts"], keep=["row_id"]
    )


def filter_date_range(
    spark: SparkSession, data_dir: str, period: Period = LAST_QUARTER_OF_2022
) -> DataFrame:
    """Filter attempts to an inclusive date range."""
    return shaping.filter_date_range(InputTables(spark, data_dir)["attempts"], period)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the eight criteria of each attempt to 0, 1 or null."""
    return cleaning.coerce_types(InputTables(spark, data_dir)["attempts"]).select(
        "row_id", *CRITERIA
    )


def fill_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's call count, filling missing values with 0."""
    filled = cleaning.fill_call_count(InputTables(spark, data_dir)["attempts"])
    return filled.select("row_id", "count_call_log")


def classify_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the contract type used in reports from each attempt's driver name."""
    driver_type = classify.classify_driver("driver_name").alias("driver_type")
    return InputTables(spark, data_dir)["attempts"].select(
        "row_id", "driver_name", driver_type
    )


def classify_driver_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the contract type used for risk tiers from each route's driver name."""
    driver_type = classify.classify_driver_sampling("driver_name").alias("driver_type")
    return InputTables(spark, data_dir)["route_stats"].select(
        "route_id", "driver_name", driver_type
    )


def resolve_driver_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved driver result and its source columns for each complete attempt."""
    columns = (
        "row_id",
        "driver_type",
        "result",
        "fully_driver_result",
        "driver_result",
    )
    return load_cleaned_attempts(InputTables(spark, data_dir)).select(*columns)


def attribute_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's sales channel after matching marketplace tokens."""
    attributed = cleaning.attribute_channel(InputTables(spark, data_dir)["attempts"])
    return attributed.select("row_id", "tracking_id", "sales_channel")


def first_attempt_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel's first attempt date for each complete attempt."""
    columns = ("row_id", "tracking_id", "attempt_date", "first_attempt_date")
    return load_prepared_attempts(InputTables(spark, data_dir)).select(*columns)


def carrier_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the carrier prefixes from each attempt's callee and driver phone numbers."""
    return InputTables(spark, data_dir)["attempts"].select(
        "row_id",
        classify.carrier_prefix("callee", CALLEE_PREFIX_POSITION).alias(
            "callee_prefix"
        ),
        classify.carrier_prefix("driver_contact", CONTACT_PREFIX_POSITION).alias(
            "contact_prefix"
        ),
    )


def clean_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove extra whitespace and semicolons from each attempt's failure reason."""
    reason = text.clean_reason("reason").alias("clean_reason")
    return InputTables(spark, data_dir)["attempts"].select("row_id", reason)


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate attempts by photo key, keeping the last stored row."""
    return keyed.keep_last(
        InputTables(spark, data_dir)["attempts"], PHOTO_KEY, ["row_id"]
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tracking IDs of parcels with a failed attempt."""
    return keyed.distinct_keys(InputTables(spark, data_dir)["attempts"], "tracking_id")


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort attempts by timestamp, nulls last."""
    return shaping.sort_by_time(
        InputTables(spark, data_dir)["attempts"], "attempt_datetime", ["row_id"]
    )


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month labels used to name exports that cover all attempts."""
    return shaping.period_label(
        InputTables(spark, data_dir)["attempts"], "attempt_date"
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union hub and channel volumes by column name. Hub-level rows have a null channel."""
    inputs = InputTables(spark, data_dir)
    return shaping.union_by_name([inputs["hub_volume"], inputs["channel_volume"]])
