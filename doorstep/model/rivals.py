"""MLlib classifiers to compare with naive Bayes: logistic regression and a random forest."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from doorstep.model.features import (
    PATTERN_COLUMNS,
    Feature,
    count_patterns,
    find_features,
)
from doorstep.runtime.scratch import materialize
from doorstep.sources.versions import VersionedFolder

# Random forest bootstrapping samples whole input rows. Splitting each pattern into this many shards
# lets a tree sample part of a frequent pattern, as it would with unaggregated attempts.
BOOTSTRAP_SHARDS = 8

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (LogisticRegressionModel, RandomForestClassificationModel)
}

Scaling = Sequence[tuple[float, float]]
"""The (mean, scale factor) pair used to standardise each feature."""


class NoModelError(ValueError):
    """Raised when the training data does not contain both labels."""


def _build_feature_vector(
    features: Sequence[Feature], scaling: Scaling | None
) -> Column:
    exprs = [feature.sql for feature in features]
    if scaling is not None:
        exprs = [
            f"({sql} - {mean}D) * {factor}D"
            for sql, (mean, factor) in zip(exprs, scaling)
        ]
    return array_to_vector(expr(f"array({', '.join(exprs)})"))


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib model with its feature categories and scaling parameters."""

    model: LogisticRegressionModel | RandomForestClassificationModel
    features: Sequence[Feature]
    scaling: Scaling | None = None

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add the ``probability`` of a fake fail. Requires a ``reason_code`` column."""
        vectors = encoded.withColumn(
            "features", _build_feature_vector(self.features, self.scaling)
        )
        scored = self.model.transform(vectors).drop(
            "features", "rawPrediction", "prediction"
        )
        return scored.withColumn("probability", vector_to_array("probability")[1])

    def save(self, location: VersionedFolder) -> None:
        base_version = location.current()
        metadata = {"features": self.features, "scaling": self.scaling}
        with location.writing(base_version) as part:
            self.model.save(location.root / part)
            location.publish(
                base_version,
                {"model": part},
                kind=type(self.model).__name__,
                **metadata,
            )

    @classmethod
    def load(cls, location: VersionedFolder) -> Classifier:
        version = location.published()
        model = _MODEL_TYPES[version.facts["kind"]].load(
            location.root / version.parts["model"]
        )
        features = tuple(Feature(*feature) for feature in version.facts["features"])
        return cls(model, features, version.facts["scaling"])


def _require_both_labels(patterns: DataFrame) -> None:
    if tuple(patterns.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise NoModelError(
            "No model can be trained: the training rows must hold both labels"
        )


def fit_logistic(patterns: DataFrame) -> Classifier:
    """Fit an L2-regularised logistic regression on standardised features.

    The objective is the summed log loss plus half the sum of squared weights.
    ``patterns`` must be materialized pattern counts with labels.
    """
    _require_both_labels(patterns)
    features = find_features(patterns)
    summarizer = Summarizer.metrics("mean", "normL2", "min", "max")
    summary, row_count = patterns.agg(
        summarizer.summary(
            _build_feature_vector(features, None), col("rows").cast("double")
        ),
        F.sum("rows"),
    ).first()
    scaling = [
        (
            float(mean),
            (
                1 / math.sqrt(norm**2 / row_count - mean**2)
                if min_value < max_value
                else 0.0
            ),
        )
        for mean, norm, min_value, max_value in zip(*summary)
    ]
    # MLlib minimises the mean loss, so divide the penalty and tolerance by the row count.
    estimator = LogisticRegression(
        weightCol="rows",
        regParam=1 / row_count,
        standardization=False,
        tol=1e-4 / row_count,
        maxIter=1000,
    )
    model = estimator.fit(
        patterns.withColumn("features", _build_feature_vector(features, scaling))
    )
    return Classifier(model, features, scaling)


def fit_forest(
    train_df: DataFrame, seed: int, num_trees: int = 100, max_depth: int = 8
) -> Classifier:
    """Fit a random forest on encoded training data with a ``label`` column."""
    shard = pmod(xxhash64(lit(seed), "row_id"), lit(BOOTSTRAP_SHARDS)).alias("shard")
    patterns = materialize(count_patterns(train_df, [shard, "label"]))
    _require_both_labels(patterns)
    features = find_features(patterns)
    # Bootstrap sampling depends on row order, so reproducibility needs a fixed order as well as a seed.
    sort_keys = ("shard", "label", *PATTERN_COLUMNS)
    sorted_patterns = patterns.repartition(
        BOOTSTRAP_SHARDS, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    estimator = RandomForestClassifier(
        weightCol="rows",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        seed=seed,
    )
    model = estimator.fit(
        sorted_patterns.withColumn("features", _build_feature_vector(features, None))
    )
    return Classifier(model, features)
