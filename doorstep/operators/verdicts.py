"""Adjudication of failed attempts to determine which were fake."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from doorstep.operators.bugs import (
    PARCEL_FLAGS,
    ROUTE_FLAGS,
    get_accepted_parcels,
    join_bug_flags,
    parcel_marks,
    build_route_flags,
)
from doorstep.operators.claims import DISPUTE_FLAGS, REVIEW_FLAGS, build_waypoint_flags
from doorstep.operators.cleaning import (
    IS_FAKE_FAIL,
    IS_RETRY,
    find_matching_parcel_dates,
    fill_first_date,
    aggregate_parcel_dates,
)
from doorstep.operators.keyed import find_hot_keys, lookup, sorted_lookup, join_flags
from doorstep.operators.outages import flag_outages
from doorstep.operators.sieve import split_by_bloom_filter
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.runtime.concurrent import run_concurrently
from doorstep.runtime.frames import fits_broadcast_threshold
from doorstep.runtime.scratch import materialize
from doorstep.schemas import VERDICT_FLAGS

EXCUSE_FLAGS = ("dispute_upheld", "in_outage", "bug_reported")

_NOT_EXCUSED = " AND ".join(f"{excuse} = 0" for excuse in EXCUSE_FLAGS)
_EVIDENCE_FLAGS = (
    *REVIEW_FLAGS,
    *DISPUTE_FLAGS,
    *PARCEL_FLAGS,
    *ROUTE_FLAGS,
    "bug_reported",
)


class Evidence(NamedTuple):
    """All inputs to a verdict other than the attempts.

    ``reviews`` and ``disputes`` contain rows from listed sheets only.
    """

    reviews: DataFrame
    disputes: DataFrame
    bug_reports: DataFrame
    outages: DataFrame


def final_verdict(attempts: DataFrame) -> DataFrame:
    """Add ``final_result``: 1 for a fake fail not excused by a dispute, outage or bug report."""
    confirmed = expr(f"IF({IS_FAKE_FAIL} AND {_NOT_EXCUSED}, 1, 0)")
    return attempts.withColumn("final_result", confirmed)


def final_pod_verdict(attempts: DataFrame) -> DataFrame:
    """Add ``final_pod_result``: 1 for a failed photo review with no excuse flag set."""
    confirmed = expr(f"IF(pod_unqualified = 1 AND {_NOT_EXCUSED}, 1, 0)")
    return attempts.withColumn("final_pod_result", confirmed)


def _build_parcel_flags_and_dates(
    flagged: DataFrame, bug_reports: DataFrame
) -> DataFrame:
    """Compute ``parcel_marks`` and ``find_retried_parcels`` as one table, aggregating the attempts once."""
    parcels = aggregate_parcel_dates(
        flagged, expr("1 - min(in_outage) AS seen_outside")
    )
    return (
        parcels.join(get_accepted_parcels(bug_reports), "tracking_id", "left")
        .filter("first_attempt_date < last_date OR by_parcel IS NOT NULL")
        .withColumns({flag: expr(f"{flag} * seen_outside") for flag in PARCEL_FLAGS})
        .drop("last_date", "seen_outside")
    )


def add_evidence_flags(
    cleaned: DataFrame,
    evidence: Evidence,
    rules: Rules = DEFAULT_RULES,
    *,
    first_dates: bool = True,
    regroup_by: str | None = None,
    regroup_all: bool = False,
) -> DataFrame:
    """Add all evidence flags to cleaned attempts, including the per-form flags.

    Narrow scans first reduce the evidence to three sparse, materialized flag tables, keyed by
    waypoint, parcel and route. Small tables are broadcast. If any are too large, rows unaffected
    by the large tables skip the shuffle. For the remaining rows, only the distinct keys go
    through the three joins, and the flags are joined back on those keys. In both cases a full row
    is shuffled for at most one join, and the row count is preserved. The same shuffle also
    repartitions the rows; see ``adjudicate``.
    """
    flagged = flag_outages(cleaned, evidence.outages, rules)
    build_parcel_flags = _build_parcel_flags_and_dates if first_dates else parcel_marks
    waypoints, parcels, routes = run_concurrently(
        cleaned.sparkSession,
        lambda: materialize(
            build_waypoint_flags(evidence.reviews, evidence.disputes, rules)
        ),
        lambda: materialize(build_parcel_flags(flagged, evidence.bug_reports)),
        lambda: materialize(build_route_flags(flagged, evidence.bug_reports)),
    )
    flags_by_key = {
        "waypoint_id": waypoints,
        "tracking_id": parcels,
        "route_id": routes,
    }
    hot_keys = find_hot_keys(cleaned, **flags_by_key)

    def apply_flags(df: DataFrame, skip_keys: Collection[str] = ()) -> DataFrame:
        tables = {
            key: table.filter("false") if key in skip_keys else table
            for key, table in flags_by_key.items()
        }
        with_claims = join_flags(
            df,
            tables["waypoint_id"],
            "waypoint_id",
            REVIEW_FLAGS + DISPUTE_FLAGS,
            hot_keys,
        )
        return join_bug_flags(
            with_claims, tables["tracking_id"], tables["route_id"], hot_keys
        )

    def get_affected_keys(key: str) -> DataFrame:
        if key == "tracking_id" and first_dates:
            return find_matching_parcel_dates(
                cleaned,
                parcels,
                f"{IS_RETRY} OR 1 IN ({', '.join(PARCEL_FLAGS)})",
                hot_keys,
            )
        return flags_by_key[key].select(key)

    def flag_and_repartition(df: DataFrame, candidates: DataFrame) -> DataFrame:
        # Co-locate each hub's rows so that reports can partially aggregate them before their own shuffle.
        sort_cols = (regroup_by, "hub_id", "row_id")
        keys = list(flags_by_key)
        flags = apply_flags(candidates.select(*sort_cols, *keys))
        return sorted_lookup(df.drop(*_EVIDENCE_FLAGS), flags, sort_cols, keys).fillna(
            0, _EVIDENCE_FLAGS
        )

    large_table_keys = [
        key
        for key, table in flags_by_key.items()
        if not fits_broadcast_threshold(table)
    ]
    shuffle_all = regroup_by and regroup_all
    if not large_table_keys:
        enriched = apply_flags(
            flagged.hint("rebalance", regroup_by) if shuffle_all else flagged
        )
    elif shuffle_all:
        candidates, _ = split_by_bloom_filter(
            flagged, *map(get_affected_keys, flags_by_key)
        )
        enriched = flag_and_repartition(flagged, candidates)
    else:
        candidates, unaffected = split_by_bloom_filter(
            flagged, *map(get_affected_keys, large_table_keys)
        )
        if regroup_by:
            joined = flag_and_repartition(candidates, candidates)
        elif len(large_table_keys) == 1:
            joined = apply_flags(candidates)
        else:
            keys = candidates.groupBy(*flags_by_key).agg(
                F.min("row_id").alias("row_id")
            )
            joined = lookup(
                candidates,
                apply_flags(keys).drop("row_id"),
                list(flags_by_key),
                hot=hot_keys,
            )
        enriched = joined.unionByName(
            apply_flags(unaffected, skip_keys=large_table_keys)
        )
    return fill_first_date(enriched) if first_dates else enriched


def adjudicate(
    cleaned: DataFrame,
    evidence: Evidence,
    rules: Rules = DEFAULT_RULES,
    *,
    first_dates: bool = True,
    regroup_by: str | None = None,
    regroup_all: bool = False,
) -> DataFrame:
    """Add ``first_attempt_date`` and the eight verdict flags to cleaned attempts.

    Values from an earlier run are overwritten. If the first attempt date is not needed, pass
    ``first_dates=False`` to keep the parcel table much smaller. Rows that must be shuffled for
    a join are repartitioned by the ``regroup_by`` column. All other rows stay in their partitions
    unless ``regroup_all`` is set.
    """
    cleaned = cleaned.drop("first_attempt_date", *VERDICT_FLAGS)
    flagged = add_evidence_flags(
        cleaned,
        evidence,
        rules,
        first_dates=first_dates,
        regroup_by=regroup_by,
        regroup_all=regroup_all,
    )
    added_cols = (
        ("first_attempt_date", *VERDICT_FLAGS) if first_dates else VERDICT_FLAGS
    )
    return final_pod_verdict(final_verdict(flagged)).selectExpr(
        *cleaned.columns, *added_cols
    )
