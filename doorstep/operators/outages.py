"""Delivery app and phone carrier outages, which excuse the attempts made during them."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from doorstep.functions.classify import carrier_prefix
from doorstep.rules import DEFAULT_RULES, OutageWindow, Rules

# Outage scope: who is excused at a given time.
_NOBODY, _CARRIER, _EVERYONE = range(3)

# Start position of the carrier prefix. Recipient numbers are national; driver numbers have a country code.
CALLEE_PREFIX_POSITION = 1
CONTACT_PREFIX_POSITION = 3


def on_carrier(rules: Rules = DEFAULT_RULES) -> Column:
    """Return 1 if the recipient's or the driver's phone is on the affected carrier, else 0."""
    callee_matches = carrier_prefix("callee", CALLEE_PREFIX_POSITION).isin(
        *rules.carrier_prefixes
    )
    contact_matches = carrier_prefix("driver_contact", CONTACT_PREFIX_POSITION).isin(
        *rules.carrier_prefixes
    )
    return when(callee_matches | contact_matches, 1).otherwise(0)


def _get_manual_windows(outages: DataFrame) -> DataFrame:
    valid_outages = outages.filter("starts_at <= ends_at")
    return valid_outages.selectExpr(
        "starts_at", "ends_at", "carrier_only IS TRUE AS carrier_only"
    )


def _window_sql(window: OutageWindow) -> str:
    return (
        f"(TIMESTAMP_NTZ '{window.starts_at}' AS starts_at,"
        f" TIMESTAMP_NTZ '{window.ends_at}' AS ends_at, {window.carrier_only} AS carrier_only)"
    )


def get_outage_windows(outages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return distinct configured and manual windows, dropping manual ones with null or reversed bounds."""
    windows = _get_manual_windows(outages)
    if rules.standing_outages:
        configured_sql = ", ".join(map(_window_sql, rules.standing_outages))
        windows = windows.union(outages.sparkSession.sql(f"VALUES {configured_sql}"))
    return windows.distinct()


def join_windows(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each row to every window that contains its ``attempt_datetime``.

    Windows are clipped to the input's time range and exploded by day, turning the range join into an equi-join.
    """
    time_range = df.selectExpr(
        "struct(min(attempt_datetime) AS first, max(attempt_datetime) AS last)"
    ).scalar()
    clipped_days_sql = "sequence(date(greatest(starts_at, _span.first)), date(least(ends_at, _span.last)))"
    daily_windows = (
        windows.withColumn("_span", time_range)
        .filter("starts_at <= _span.last AND ends_at >= _span.first")
        .selectExpr(*windows.columns, f"explode({clipped_days_sql}) AS _day")
    )
    join_condition = "date(attempt_datetime) = _day AND attempt_datetime BETWEEN starts_at AND ends_at"
    return df.join(daily_windows, expr(join_condition)).drop("_day")


def _build_timeline(windows: Sequence[OutageWindow]) -> dict[datetime, int]:
    """Merge the windows into a sorted mapping from each change point to the new outage scope."""
    deltas: dict[datetime, Counter[int]] = defaultdict(Counter)
    for window in windows:
        scope = _CARRIER if window.carrier_only else _EVERYONE
        deltas[window.starts_at][scope] += 1
        if window.ends_at < datetime.max:
            deltas[window.ends_at + datetime.resolution][scope] -= 1
    timeline = {datetime.min: _NOBODY}
    active_scopes = Counter()
    for timestamp in sorted(deltas):
        previous_scope = max(active_scopes, default=_NOBODY)
        active_scopes += deltas[timestamp]
        if (scope := max(active_scopes, default=_NOBODY)) != previous_scope:
            timeline[timestamp] = scope
    return timeline


def _is_in_any_outage(windows: Sequence[OutageWindow]) -> Column:
    """Return a 0/1 outage flag using a binary search of the timeline, which is inlined as literals."""
    timeline = _build_timeline(windows)
    timestamps_sql = ", ".join(f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in timeline)
    steps_sql = ", ".join(
        str(1 << power) for power in reversed(range(len(timeline).bit_length()))
    )
    index_sql = f"""aggregate(
        array({steps_sql}), 0, (at, step) -> IF(get(array({timestamps_sql}), at + step) <= attempt_datetime, at + step, at)
    )"""
    scope_sql = f"array({', '.join(map(str, timeline.values()))})[{index_sql}]"
    return expr(f"IF({scope_sql} >= IF(on_carrier = 1, {_CARRIER}, {_EVERYONE}), 1, 0)")


def flag_outages(
    attempts: DataFrame, outages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``on_carrier`` and ``in_outage``.

    An attempt is in an outage if it falls in a global window, or in a carrier-only window with
    either phone on that carrier. The manually maintained windows are collected and compiled into
    one expression regardless of their count or length, so the attempts need no join or shuffle.
    """
    attempts = attempts.withColumn("on_carrier", on_carrier(rules))
    windows = [
        *rules.standing_outages,
        *(OutageWindow(*row) for row in _get_manual_windows(outages).collect()),
    ]
    return attempts.withColumn("in_outage", _is_in_any_outage(windows))


def flag_carrier_outages(
    attempts: DataFrame, outages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``flag_outages`` using just the carrier-only windows."""
    carrier_windows = tuple(
        window for window in rules.standing_outages if window.carrier_only
    )
    carrier_rules = replace(rules, standing_outages=carrier_windows)
    return flag_outages(attempts, outages.filter("carrier_only"), carrier_rules)
