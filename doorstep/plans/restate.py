"""Restate published hub metrics for late-arriving dispute sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorstep.analysis.hubs import HUB_DAY, hub_day_counts
from doorstep.operators.claims import flag_disputes
from doorstep.operators.keyed import (
    distinct_keys,
    find_hot_keys,
    lookup,
    skew_aware_lookup,
)
from doorstep.operators.verdicts import EXCUSE_FLAGS, final_verdict
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.scratch import materialize
from doorstep.sources.tables import KeyedTable

RESTATED_METRICS = ("disputed_orders", "upheld_orders", "confirmed_orders")

# Columns of the adjudicated attempts needed to compute the metrics.
RESTATEMENT_INPUT_COLUMNS = (
    "row_id",
    *HUB_DAY,
    "order_id",
    "waypoint_id",
    "driver_result",
    "disputed",
    *EXCUSE_FLAGS,
    "final_result",
)


def publish_hub_metrics(decided: DataFrame, table: KeyedTable) -> None:
    """Write the dispute-dependent order counts for each hub-day."""
    table.replace(hub_day_counts(decided, *RESTATED_METRICS))


def restate_hub_metrics(
    decided: DataFrame,
    disputes: DataFrame,
    processed_sheet_count: int,
    table: KeyedTable,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update stored metrics and return the changed hub-days with old and new values.

    ``decided`` holds the attempts the stored metrics were computed from. ``disputes`` covers all
    listed sheets, of which the first ``processed_sheet_count`` are already reflected in the metrics.
    Only hub-days affected by later sheets are recomputed, and only changed rows are upserted.
    The update is idempotent: a second call returns no changes.
    """
    late_keys = distinct_keys(
        disputes.filter(f"sheet_no > {processed_sheet_count}"), "waypoint_id"
    )
    hot_keys = find_hot_keys(decided, waypoint_id=late_keys)
    affected_hub_days = materialize(
        lookup(decided, late_keys, ["waypoint_id"], "left_semi", hot_keys)
        .select(*HUB_DAY)
        .distinct()
    )
    reflagged = flag_disputes(
        skew_aware_lookup(decided, affected_hub_days, HUB_DAY, "left_semi"),
        disputes,
        rules,
    )
    new_metrics = hub_day_counts(final_verdict(reflagged), *RESTATED_METRICS)
    old_metrics = table.read().withColumnsRenamed(
        {name: f"old_{name}" for name in RESTATED_METRICS}
    )
    changed = materialize(
        lookup(new_metrics, old_metrics, HUB_DAY).filter(
            " OR ".join(f"NOT old_{n} <=> {n}" for n in RESTATED_METRICS)
        )
    )
    table.upsert(changed.select(*HUB_DAY, *RESTATED_METRICS))
    diff_exprs = (
        sql for n in RESTATED_METRICS for sql in (f"old_{n}", f"{n} AS new_{n}")
    )
    return changed.selectExpr(*HUB_DAY, *diff_exprs)
