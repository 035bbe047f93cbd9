"""Clean and enrich stored attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from doorstep.functions.cells import parse_criterion
from doorstep.functions.classify import classify_channel, classify_driver
from doorstep.operators.keyed import HotKeys, find_hot_keys, lookup
from doorstep.operators.shaping import filter_date_range, union_by_name
from doorstep.operators.sieve import split_by_bloom_filter
from doorstep.period import ALL_DATES, Period
from doorstep.rules import DEFAULT_RULES, FAKE_FAIL, THIRD_PARTY, UNDECIDED, Rules
from doorstep.runtime.frames import fits_broadcast_threshold
from doorstep.runtime.scratch import materialize
from doorstep.schemas import CRITERIA, REQUIRED_FIELDS

RESULT_FIELDS = (*REQUIRED_FIELDS, "driver_name", "result", "fully_driver_result")

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
IS_FAKE_FAIL = f"driver_result = '{FAKE_FAIL}'"
IS_RETRY = "first_attempt_date < attempt_date"


def coerce_types(attempts: DataFrame) -> DataFrame:
    """Parse the eight criteria columns from spreadsheet text into 0, 1 or null."""
    return attempts.withColumns({name: parse_criterion(name) for name in CRITERIA})


def fill_call_count(attempts: DataFrame) -> DataFrame:
    """Fill null ``count_call_log`` with 0, since a missing call log means no calls were made."""
    return attempts.withColumn("count_call_log", expr("coalesce(count_call_log, 0)"))


def resolve_driver_result(attempts: DataFrame) -> DataFrame:
    """Add ``driver_result``: the upstream verdict with any override applied.

    Automatic verdicts do not apply to third-party drivers, whose attempts stay undecided.
    """
    upstream_result = "coalesce(fully_driver_result, result)"
    resolved_result = (
        f"IF(driver_type = '{THIRD_PARTY}', '{UNDECIDED}', {upstream_result})"
    )
    return attempts.withColumn("driver_result", expr(resolved_result))


def resolve_attempts(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop incomplete attempts and derive ``driver_type`` and ``driver_result`` from ``RESULT_FIELDS``."""
    complete = attempts.filter(IS_COMPLETE)
    classified = complete.withColumn(
        "driver_type", classify_driver("driver_name", rules)
    )
    return resolve_driver_result(classified)


def attribute_channel(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace ``sales_channel`` with the parcel's known source marketplace."""
    channel = classify_channel("tracking_id", "sales_channel", rules)
    return attempts.withColumn("sales_channel", channel)


def clean_attempts(
    attempts: DataFrame, period: Period = ALL_DATES, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to complete attempts in ``period`` and apply all row-level transformations.

    Requires no shuffle and supports streaming DataFrames.
    """
    return (
        filter_date_range(attempts, period)
        .transform(resolve_attempts, rules)
        .transform(coerce_types)
        .transform(fill_call_count)
        .transform(attribute_channel, rules)
    )


def count_incomplete(attempts: DataFrame, period: Period = ALL_DATES) -> int:
    """Count the rows in ``period`` that cleaning drops because a required field is null."""
    return filter_date_range(attempts, period).filter(f"NOT ({IS_COMPLETE})").count()


def aggregate_parcel_dates(attempts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``first_attempt_date``, ``last_date`` and any extra aggregates for each parcel."""
    return attempts.groupBy("tracking_id").agg(
        F.min("attempt_date").alias("first_attempt_date"),
        F.max("attempt_date").alias("last_date"),
        *extra_aggs,
    )


def find_retried_parcels(attempts: DataFrame) -> DataFrame:
    """Return the ``first_attempt_date`` of each parcel attempted on more than one day.

    Most parcels are attempted on a single day, so excluding them keeps the lookup table small.
    """
    return (
        aggregate_parcel_dates(attempts)
        .filter("first_attempt_date < last_date")
        .drop("last_date")
    )


def fill_first_date(attempts: DataFrame) -> DataFrame:
    """Fill null ``first_attempt_date`` with ``attempt_date`` after a join to ``find_retried_parcels``."""
    first_date = coalesce("first_attempt_date", "attempt_date")
    return attempts.withColumn("first_attempt_date", first_date)


def find_matching_parcel_dates(
    attempts: DataFrame, parcels: DataFrame, condition: str, hot_keys: HotKeys
) -> DataFrame:
    """Join attempts to ``parcels`` and return (``tracking_id``, ``attempt_date``) where ``condition`` holds."""
    parcel_dates = attempts.select("tracking_id", "attempt_date")
    matched = lookup(
        parcel_dates,
        parcels,
        ["tracking_id"],
        "inner",
        hot_keys,
        "spark_partition_id()",
    )
    return matched.filter(condition).select(*parcel_dates.columns)


def first_attempt_date(attempts: DataFrame) -> DataFrame:
    """Add or overwrite ``first_attempt_date`` with each parcel's earliest date in the input.

    If the retried parcels are too large to broadcast, only their later days' rows are shuffled.
    """
    attempts = attempts.drop("first_attempt_date")
    retried = materialize(find_retried_parcels(attempts))
    if fits_broadcast_threshold(retried):
        return fill_first_date(lookup(attempts, retried, ["tracking_id"]))
    hot_keys = find_hot_keys(attempts, tracking_id=retried)
    retry_candidates, first_attempts = split_by_bloom_filter(
        attempts,
        find_matching_parcel_dates(
            attempts, retried, f"{IS_RETRY} OR attempt_date IS NULL", hot_keys
        ),
    )
    return fill_first_date(
        union_by_name(
            [
                lookup(retry_candidates, retried, ["tracking_id"], hot=hot_keys),
                first_attempts,
            ]
        )
    )


def prepare_attempts(
    attempts: DataFrame, period: Period = ALL_DATES, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean attempts and add ``first_attempt_date``, ignoring attempts outside ``period``."""
    return first_attempt_date(clean_attempts(attempts, period, rules))
