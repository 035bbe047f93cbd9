"""Monthly report archive, published at stable paths for dashboards."""

from __future__ import annotations

from datetime import date
from functools import partial

from doorstep.functions.times import month_start
from doorstep.operators.cleaning import clean_attempts
from doorstep.operators.verdicts import adjudicate
from doorstep.operators.volume import upsert_volume
from doorstep.period import ALL_DATES, Period
from doorstep.plans.report import publish_all
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.concurrent import run_concurrently
from doorstep.runtime.scratch import materialize, scratch_scope
from doorstep.sources.exports import ExportStore
from doorstep.sources.inputs import InputTables

_MAX_CONCURRENT_MONTHS = 4


def label_of(month: date) -> str:
    """Format the month as ``YYYY_MM`` for use in export paths."""
    return f"{month.year:04}_{month.month:02}"


def find_months_with_attempts(
    inputs: InputTables, period: Period = ALL_DATES
) -> list[date]:
    """Return the first day of each month that has a complete attempt in the period."""
    months = (
        clean_attempts(inputs["attempts"], period)
        .select(month_start("attempt_date"))
        .distinct()
    )
    return sorted(month for (month,) in months.collect())


def publish_months(
    inputs: InputTables,
    exports: ExportStore,
    first: date | None = None,
    last: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Publish all reports for each calendar month from ``first`` through ``last``; return the month labels.

    Each month is adjudicated using only its own attempts, so other months never affect its
    metrics. Republishing a month overwrites only that month's exports.
    """
    spark = inputs.spark
    hubs = inputs["hubs"]
    evidence = inputs.evidence()
    period = Period(
        first and Period.month_of(first).first, last and Period.month_of(last).last
    )
    months = find_months_with_attempts(inputs, period)
    volume = materialize(upsert_volume(inputs["hub_volume"]))

    def publish_month(month: date) -> None:
        with scratch_scope(spark):
            cleaned = clean_attempts(inputs["attempts"], Period.month_of(month), rules)
            verdicts = materialize(adjudicate(cleaned, evidence, rules))
            publish_all(verdicts, volume, hubs, exports, month=label_of(month))

    run_concurrently(
        spark,
        *(partial(publish_month, month) for month in months),
        at_once=_MAX_CONCURRENT_MONTHS,
    )
    return list(map(label_of, months))
