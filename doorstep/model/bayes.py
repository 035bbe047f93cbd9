"""Gaussian naive Bayes, fitted by aggregation and applied as a column expression.

The parameters are derived from sums, so one job can fit many models at once (per fold or month)
and a stream can update a model from running counts. Scoring needs no feature vectors: it compiles
to a few comparisons per row. Regions are entered manually and can have high cardinality, so their
weights are joined from a lookup table.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from doorstep.model.features import Feature, audit_candidates, encode_reason
from doorstep.operators.keyed import skew_aware_lookup
from doorstep.runtime.frames import create_empty_df
from doorstep.runtime.scratch import materialize
from doorstep.schemas import CRITERIA, Schema, to_ddl
from doorstep.sources.tables import NoRowsError, SnapshotTable

log = logging.getLogger(__name__)

# This fraction of the largest feature variance is added to all variances to keep them nonzero.
VARIANCE_SMOOTHING = 1e-9

PARAMETERS_SCHEMA: Schema = {
    "label": "int",
    "feature": "string",
    "class_rows": "bigint",
    "prior": "double",
    "mean": "double",
    "variance": "double",
}

_MOMENTS = {"rows": "1", "sum": "value", "squares": "value * value"}


def _variance_sql(count_col: str, sum_col: str, sum_sq_col: str) -> str:
    return f"greatest(try_divide({sum_sq_col}, {count_col}) - pow(try_divide({sum_col}, {count_col}), 2), 0D)"


def fit_parameters(patterns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit one model per ``by`` group, returning one row per model, label and feature.

    ``patterns`` holds labelled counts, as returned by ``count_training_patterns``. A model that
    cannot be fitted has no rows. ``source`` and ``category`` identify a feature's input column and
    category.
    """
    entries = [
        *(
            f"'{name}', '{name}', NULL, double({name})"
            for name in ("reason_code", *CRITERIA)
        ),
        "concat('region_', region), 'region', region, 1D",
        "concat('reason_', reason_code), 'reason_code', string(reason_code), 1D",
    ]
    feature_values = patterns.selectExpr(
        *by,
        "label",
        "rows",
        f"stack({len(entries)}, {', '.join(entries)}) AS (feature, source, category, value)",
    ).filter("feature IS NOT NULL")

    # Each label needs a row even for indicators never observed with it, so emit every value
    # under both labels: with its row count for its own label, and zero weight for the other.
    weighted = feature_values.selectExpr(
        "*", "stack(2, label, rows, 1 - label, 0L) AS (class, own_rows)"
    )
    sums = weighted.groupBy(*by, "class", "feature", "source", "category").agg(
        *(
            expr(f"sum({weight} * {factor}) AS {scope}_{moment}")
            for scope, weight in (("class", "own_rows"), ("all", "rows"))
            for moment, factor in _MOMENTS.items()
        )
    )
    # The numeric features occur in every row, so the largest count is the number of rows.
    class_window = Window.partitionBy(*by, "class")
    overall_variance = expr(_variance_sql("all_rows", "all_sum", "all_squares"))
    class_variance = _variance_sql("class_rows", "class_sum", "class_squares")
    return (
        sums.withColumns(
            {
                name: F.max(name).over(class_window)
                for name in ("class_rows", "all_rows")
            }
        )
        .withColumn("widest", F.max(overall_variance).over(class_window))
        .filter("class_rows > 0 AND class_rows < all_rows AND widest > 0")
        .selectExpr(
            *by,
            "class AS label",
            "feature",
            "class_rows",
            "class_rows / all_rows AS prior",
            "class_sum / class_rows AS mean",
            f"{class_variance} + {VARIANCE_SMOOTHING}D * widest AS variance",
            "source",
            "category",
        )
    )


class NormalDistribution(NamedTuple):
    mean: float
    variance: float

    @property
    def log_peak(self) -> float:
        return -0.5 * math.log(2 * math.pi * self.variance)

    def log_density(self, value: float) -> float:
        return self.log_peak - (value - self.mean) ** 2 / (2 * self.variance)

    def log_density_sql(self, value: str) -> str:
        return f"({self.log_peak}D - pow({value} - {self.mean}D, 2) / {2 * self.variance}D)"


def _region_log_likelihood_sql(value: int) -> str:
    """Build SQL for one label's log-odds contribution when a region indicator equals ``value``."""
    return f"(2 * label - 1) * (-ln(2 * pi() * variance) - pow({value} - mean, 2) / variance) / 2"


@dataclass(frozen=True)
class GaussianModel:
    """Class priors and per-class feature distributions for labels 0 and 1."""

    priors: Mapping[int, float]
    normals: Mapping[Feature, Mapping[int, NormalDistribution]]
    """The distributions of the criteria and reason code features."""
    no_region: float
    """The log-likelihood ratio when all region indicators are 0."""
    regions: DataFrame = field(compare=False)
    """For each ``region``, the ``_weight`` added to the log odds when its indicator is 1."""

    @classmethod
    def from_table(cls, parameters: DataFrame) -> GaussianModel:
        """Build a model from the stored output of ``fit_parameters``."""
        region_params = parameters.filter("source = 'region'")
        no_region = region_params.selectExpr(
            f"coalesce(sum({_region_log_likelihood_sql(0)}), 0D)"
        ).scalar()
        weight = expr(
            f"sum({_region_log_likelihood_sql(1)} - {_region_log_likelihood_sql(0)}) AS _weight"
        )
        non_region_rows = (
            parameters.filter("source != 'region'")
            .withColumn("no_region", no_region)
            .collect()
        )
        priors: dict[int, float] = {}
        normals: dict[Feature, dict[int, NormalDistribution]] = defaultdict(dict)
        for row in sorted(non_region_rows, key=lambda row: row["feature"]):
            priors[row["label"]] = row["prior"]
            feature = Feature(row["source"], row["category"])
            normals[feature][row["label"]] = NormalDistribution(
                row["mean"], row["variance"]
            )
        region_weights = region_params.groupBy(col("category").alias("region")).agg(
            weight
        )
        return cls(
            priors, dict(normals), non_region_rows[0]["no_region"], region_weights
        )

    def _evidence(self, feature: Feature, value: float) -> float:
        normals = self.normals[feature]
        return normals[1].log_density(value) - normals[0].log_density(value)

    def _category_evidence(self, column: str) -> tuple[dict[str, float], float]:
        """Sum the indicators' log-likelihood ratios for each known category, and for unseen ones."""
        indicators = [
            f for f in self.normals if f.column == column and f.category is not None
        ]
        baseline = math.fsum(self._evidence(feature, 0) for feature in indicators)
        category_weights = {
            feature.category: baseline
            + (self._evidence(feature, 1) - self._evidence(feature, 0))
            for feature in indicators
        }
        return category_weights, baseline

    def _criterion_sql(self, column: str) -> str:
        weight_0, weight_1 = (
            self._evidence(Feature(column), value) for value in (0, 1)
        )
        return f"IF({column} = 1, {weight_1}D, {weight_0}D)"

    def _reason_sql(self) -> str:
        """Build SQL that scores the reason code as both a numeric and a categorical feature.

        Known codes need a single lookup. This matters because a filter on the score re-evaluates
        the reason cleaning expression for every reference to the code.
        """
        numeric_feature = Feature("reason_code")
        category_weights, baseline = self._category_evidence(numeric_feature.column)
        entries = ", ".join(
            f"{code}L, {weight + self._evidence(numeric_feature, int(code))}D"
            for code, weight in category_weights.items()
        )
        log_pdf_0, log_pdf_1 = (
            self.normals[numeric_feature][label].log_density_sql(numeric_feature.column)
            for label in (0, 1)
        )
        return f"coalesce(map({entries})[reason_code], {baseline}D + ({log_pdf_1} - {log_pdf_0}))"

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add the ``log_odds`` of label 1 to rows with a ``reason_code``, the criteria and a region."""
        prior_sql = f"{math.log(self.priors[1]) - math.log(self.priors[0])}D"
        region_sql = f"({self.no_region}D + coalesce(_weight, 0D))"
        terms = [
            prior_sql,
            *map(self._criterion_sql, CRITERIA),
            region_sql,
            self._reason_sql(),
        ]
        weighted = skew_aware_lookup(encoded, self.regions, ["region"])
        return weighted.withColumn("log_odds", expr(" + ".join(terms))).drop("_weight")


def fit_models(patterns: DataFrame, by: str) -> dict[Hashable, GaussianModel]:
    """Fit one model per value of a low-cardinality column, skipping any that cannot be fitted."""
    parameters = materialize(fit_parameters(patterns, [by]))
    keys = sorted(key for (key,) in parameters.select(by).distinct().collect())
    return {
        key: GaussianModel.from_table(parameters.filter(col(by) == key)) for key in keys
    }


def fit_and_save(patterns: DataFrame, model_table: SnapshotTable) -> bool:
    """Fit and save a model. If none can be fitted, warn, keep the old one and return ``False``."""
    try:
        model_table.replace(fit_parameters(patterns), allow_empty=False)
    except NoRowsError:
        log.warning(
            "No model can be trained: the training rows must hold both labels and differ in at "
            "least one feature. %s is left as it was.",
            model_table.root.path,
        )
        return False
    return True


def load_parameters(model_table: SnapshotTable) -> DataFrame:
    """Load the saved model parameters, or return an empty DataFrame if there is no saved model."""
    if not model_table.exists():
        return create_empty_df(model_table.spark, to_ddl(PARAMETERS_SCHEMA))
    return model_table.read().select(*PARAMETERS_SCHEMA)


def load_model(model_table: SnapshotTable) -> GaussianModel | None:
    """Load the saved model with its categories, or return ``None`` if there is none.

    It is copied to scratch space, so it remains usable after a newer model has replaced it.
    """
    return (
        GaussianModel.from_table(materialize(model_table.read()))
        if model_table.exists()
        else None
    )


def predict(encoded: DataFrame, model: GaussianModel | None) -> DataFrame:
    """Add ``log_odds`` and a 0/1 ``prediction``. Return no rows if ``model`` is ``None``."""
    if model is None:
        scored = encoded.filter("false").withColumn(
            "log_odds", lit(None).cast("double")
        )
    else:
        scored = model.score(encoded)
    return scored.withColumn("prediction", expr("int(log_odds > 0)"))


def score_candidates(
    attempts: DataFrame, reason_codes: DataFrame, model: GaussianModel | None
) -> DataFrame:
    """Select the audit candidates from cleaned or decided attempts and add predictions."""
    candidates = encode_reason(audit_candidates(attempts), reason_codes)
    return predict(candidates, model).drop("reason_code")


def filter_suspects(scored: DataFrame) -> DataFrame:
    """Return the scored candidates predicted to be fake fails."""
    return scored.filter("prediction = 1").drop("prediction")
