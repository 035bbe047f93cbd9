"""Flag individual attempts based on manual photo reviews and disputes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, row_number

from doorstep.operators.keyed import keep_first, lookup, join_attempt_flags
from doorstep.operators.shaping import drop_empty_rows, union_by_name
from doorstep.rules import DEFAULT_RULES, UNQUALIFIED, Rules

# Sheet kinds listed in the manifest.
REVIEW_KIND = "pod"
DISPUTE_KIND = "dispute"

DISPUTE_ORDER = ("sheet_no", "row_seq")
REVIEW_FLAGS = ("pod_sampled", "pod_unqualified")
DISPUTE_FLAGS = ("disputed", "dispute_upheld")


def number_sheets(manifest: DataFrame, kind: str) -> DataFrame:
    """Assign a ``sheet_no`` to each distinct sheet URL of ``kind``, in order of first appearance.

    The manifest is maintained manually, so it is small enough for a single window partition.
    """
    return (
        manifest.filter((col("kind") == kind) & isnotnull("sheet_url"))
        .repartition("kind")
        .groupBy("kind", "sheet_url")
        .agg(F.min("entry_no").alias("entry_no"))
        .withColumn(
            "sheet_no",
            row_number().over(Window.partitionBy("kind").orderBy("entry_no")),
        )
        .select("sheet_url", "sheet_no")
    )


def _filter_by_manifest(
    df: DataFrame, manifest: DataFrame, kind: str, outcome_col: str
) -> DataFrame:
    non_empty = drop_empty_rows(df, ["waypoint_id", outcome_col])
    return lookup(
        non_empty, number_sheets(manifest, kind), ["sheet_url"], "inner"
    ).drop("sheet_url")


def filter_listed_reviews(pod_reviews: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return non-blank reviews from sheets in the manifest, replacing the URL with ``sheet_no``."""
    return _filter_by_manifest(pod_reviews, manifest, REVIEW_KIND, "verdict")


def filter_listed_disputes(disputes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return non-blank disputes from sheets in the manifest, replacing the URL with ``sheet_no``."""
    return _filter_by_manifest(disputes, manifest, DISPUTE_KIND, "status")


def union_sheet_entries(reviews: DataFrame, disputes: DataFrame) -> DataFrame:
    """Union manifest-filtered reviews and disputes, with the verdict or status as ``outcome``."""
    dfs = [
        reviews.selectExpr("*", f"'{REVIEW_KIND}' AS kind", "verdict AS outcome"),
        disputes.selectExpr("*", f"'{DISPUTE_KIND}' AS kind", "status AS outcome"),
    ]
    return union_by_name(dfs).select(
        "kind", "sheet_no", "row_seq", "waypoint_id", "outcome"
    )


def is_upheld(status_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a dispute was upheld, excusing the attempt. A null status yields false."""
    return coalesce(col(status_col).isin(*rules.upheld_statuses), lit(False))


def build_review_flags(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed waypoint, flagging whether any review rated the photo unqualified."""
    return reviews.groupBy("waypoint_id").agg(
        lit(1).alias("pod_sampled"),
        expr(f"max(IF(verdict = '{UNQUALIFIED}', 1, 0)) AS pod_unqualified"),
    )


def build_dispute_flags(disputes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag whether the first dispute for each waypoint was upheld. Later disputes are ignored."""
    outcomes = disputes.select(
        "waypoint_id", *DISPUTE_ORDER, is_upheld("status", rules).alias("upheld")
    )
    first_disputes = keep_first(outcomes, ["waypoint_id"], DISPUTE_ORDER)
    return first_disputes.selectExpr(
        "waypoint_id", "1 AS disputed", "int(upheld) AS dispute_upheld"
    )


def flag_pod_reviews(attempts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``pod_sampled`` and ``pod_unqualified`` from manifest-filtered reviews."""
    return join_attempt_flags(
        attempts, build_review_flags(reviews), "waypoint_id", REVIEW_FLAGS
    )


def flag_disputes(
    attempts: DataFrame, disputes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``disputed`` and ``dispute_upheld`` from manifest-filtered disputes."""
    return join_attempt_flags(
        attempts, build_dispute_flags(disputes, rules), "waypoint_id", DISPUTE_FLAGS
    )


def build_waypoint_flags(
    reviews: DataFrame, disputes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Combine review and dispute flags into one table so that attempts need only one join."""
    return build_review_flags(reviews).join(
        build_dispute_flags(disputes, rules), "waypoint_id", "full"
    )
