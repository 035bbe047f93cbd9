"""Classifier features for an attempt: its reason code, eight criteria and region.

These have low cardinality, so billions of attempts reduce to a few thousand distinct combinations,
or *patterns*. All models are trained on patterns weighted by their row counts, which takes one pass
over the attempts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from doorstep.functions.text import clean_reason, sql_string
from doorstep.operators.keyed import skew_aware_lookup
from doorstep.rules import FULL_TIME, OTHER_REASON_CODE, UNDECIDED
from doorstep.schemas import CRITERIA

PATTERN_COLUMNS = ("reason_code", *CRITERIA, "region")

# The columns of a decided attempt that training requires.
TRAINING_COLUMNS = ("result", "final_result", "reason", *CRITERIA, "region")

MAX_INLINE_PHRASES = 128

# Both roles are based on the original upstream result, before any override.
_IS_TRAINING = f"NOT result <=> '{UNDECIDED}'"
_IS_CANDIDATE = f"result = '{UNDECIDED}' AND NOT driver_type <=> '{FULL_TIME}'"


class Feature(NamedTuple):
    """A numeric column or, if ``category`` is set, a one-hot indicator for that value."""

    column: str
    category: str | None = None

    @property
    def name(self) -> str:
        if self.category is None:
            return self.column
        return f"{self.column.removesuffix('_code')}_{self.category}"

    @property
    def sql(self) -> str:
        """SQL for the feature as a double. Null is treated as 0 and matches no category."""
        if self.category is None:
            return f"coalesce(double({self.column}), 0D)"
        return f"IF({self.column} = {sql_string(self.category)}, 1D, 0D)"


def filter_training_rows(attempts: DataFrame) -> DataFrame:
    """Return the attempts whose upstream result is a verdict or null."""
    return attempts.filter(_IS_TRAINING)


def audit_candidates(attempts: DataFrame) -> DataFrame:
    """Return the undecided attempts of drivers who are not full-time."""
    return attempts.filter(_IS_CANDIDATE)


def assign_roles(attempts: DataFrame) -> DataFrame:
    """Keep training rows and candidates, and set ``role`` to ``train`` or ``candidate``."""
    eligible = attempts.filter(f"{_IS_TRAINING} OR {_IS_CANDIDATE}")
    return eligible.withColumn(
        "role", expr(f"IF({_IS_TRAINING}, 'train', 'candidate')")
    )


def with_label(decided: DataFrame) -> DataFrame:
    """Add ``label``: the final verdict for training rows, and null for all others."""
    return decided.withColumn("label", expr(f"IF({_IS_TRAINING}, final_result, NULL)"))


def match_phrases(attempts: DataFrame, reason_codes: DataFrame) -> DataFrame:
    """Add ``clean_reason`` and the lowest ``reason_code`` among exact phrase matches, or null.

    Attempts are skewed towards a few phrases, so a small lookup table (the usual case) is inlined
    as a map literal instead of joined.
    """
    cleaned = attempts.withColumn("clean_reason", clean_reason("reason"))
    phrase_rows = reason_codes.select("phrase", "reason_code").take(
        MAX_INLINE_PHRASES + 1
    )
    if not 0 < len(phrase_rows) <= MAX_INLINE_PHRASES:
        phrases = reason_codes.groupBy(col("phrase").alias("clean_reason"))
        codes = phrases.agg(F.min("reason_code").alias("reason_code"))
        return skew_aware_lookup(cleaned, codes, ["clean_reason"])
    min_codes = dict(sorted(phrase_rows, reverse=True))
    entries = ", ".join(
        f"{sql_string(phrase)}, {code}L" for phrase, code in min_codes.items()
    )
    return cleaned.withColumn("reason_code", expr(f"map({entries})[clean_reason]"))


def encode_reason(attempts: DataFrame, reason_codes: DataFrame) -> DataFrame:
    """Add ``reason_code`` by looking up the cleaned reason, defaulting to ``OTHER_REASON_CODE``."""
    encoded = match_phrases(attempts, reason_codes).drop("clean_reason")
    return encoded.withColumn(
        "reason_code", expr(f"coalesce(reason_code, {OTHER_REASON_CODE})")
    )


def count_patterns(encoded: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Count ``rows`` per pattern and ``by`` group."""
    criteria = (expr(f"coalesce({name}, 0) AS {name}") for name in CRITERIA)
    return encoded.groupBy(*by, "reason_code", *criteria, "region").agg(
        count("*").alias("rows")
    )


def count_training_patterns(
    decided: DataFrame, reason_codes: DataFrame, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Count training rows per pattern and ``label``. Also supports streaming DataFrames."""
    encoded = encode_reason(with_label(filter_training_rows(decided)), reason_codes)
    return count_patterns(encoded, [*by, "label"])


def find_features(training: DataFrame) -> tuple[Feature, ...]:
    """Return the features in vector order, using the categories in the encoded rows or patterns.

    Categories are fixed at training time, so an unseen value encodes as all zeros and does not
    shift any index. The data collected to the driver is about the size of one feature vector.
    """
    category_counts = training.groupingSets(
        [["region"], ["reason_code"]], "region", "reason_code"
    ).count()
    category_rows = category_counts.collect()
    indicators = [
        Feature(column, str(value))
        for column in ("region", "reason_code")
        for value in sorted({row[column] for row in category_rows} - {None})
    ]
    return (Feature("reason_code"), *map(Feature, CRITERIA), *indicators)


def feature_array(features: Sequence[Feature]) -> Column:
    """Return the feature values as an array of doubles."""
    values = ", ".join(feature.sql for feature in features)
    return expr(f"cast(array({values}) AS array<double>)")


def one_hot(column: str, features: Sequence[Feature]) -> Column:
    """One-hot encode a column using its categories in ``features``."""
    return feature_array(
        [f for f in features if f.column == column and f.category is not None]
    )


def build_features(
    decided: DataFrame, reason_codes: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Return training rows and candidates with ``role``, ``label``, ``reason_code`` and ``features``."""
    encoded = encode_reason(with_label(assign_roles(decided)), reason_codes)
    return encoded.withColumn("features", feature_array(features))
