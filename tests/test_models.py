import numpy as np
import pytest

from doorstep.model import bayes, rivals
from doorstep.model.features import MAX_INLINE_PHRASES, count_training_patterns
from doorstep.queries import models as queries
from doorstep.queries.common import decided
from doorstep.queries.statements import load_statement
from doorstep.runtime.scratch import materialize
from doorstep.schemas import CRITERIA
from doorstep.sources.inputs import InputTables
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, connect
from tests.rows import attempt, unordered, values


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture(scope="module")
def attempts(inputs):
    return materialize(decided(inputs))


@pytest.fixture(scope="module")
def vectors(spark, awkward_dir):
    return materialize(queries.build_features(spark, awkward_dir))


def pairwise_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def test_encode_reason_matches_sql_above_inline_phrase_limit(spark, data_dir):
    tables = generate_edge_case_tables()
    extra_codes = [
        {"reason_code": 100 + n, "phrase": " " * n} for n in range(MAX_INLINE_PHRASES)
    ]
    input_dir = data_dir(
        attempts=tables["attempts"],
        reason_codes=[*tables["reason_codes"], *extra_codes],
    )
    assert_matches_sql(
        queries.encode_reason(spark, input_dir),
        load_statement("encode_reason"),
        input_dir,
    )


def test_model_with_high_cardinality_region_can_be_saved_and_loaded(spark, workspace):
    criteria_exprs = (f"0 AS {name}" for name in CRITERIA)
    patterns_df = spark.range(101_000).selectExpr(
        "int(id % 2) AS label",
        "16L AS reason_code",
        *criteria_exprs,
        "string(id) AS region",
        "1L AS rows",
    )
    assert bayes.fit_and_save(patterns_df, workspace.model)
    model = bayes.load_model(workspace.model)
    assert len(model.normals) == 10
    assert (
        bayes.predict(patterns_df, model).filter("prediction = label").count()
        == 101_000
    )


def test_logistic_scores_match_newton_method_reference(spark, awkward_dir, vectors):
    train_df = vectors.filter("role = 'train'")
    features = np.array(values(train_df, "features"))
    labels = np.array(values(train_df, "label"))
    mean = features.mean(axis=0)
    std = features.std(axis=0)

    def build_design_matrix(samples):
        scaled = np.where(std > 0, (samples - mean) / np.where(std > 0, std, 1), 0)
        return np.column_stack([scaled, np.ones(len(samples))])

    x_train = build_design_matrix(features)
    penalty = np.diag([1.0] * len(mean) + [0.0])
    weights = np.zeros(len(mean) + 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probabilities * (1 - probabilities)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probabilities - labels) + penalty @ weights
        )

    x_candidates = build_design_matrix(
        np.array(values(vectors.filter("role = 'candidate'"), "features"))
    )
    scores = values(queries.logistic_scores(spark, awkward_dir), "probability")
    assert scores == pytest.approx(1 / (1 + np.exp(-x_candidates @ weights)), abs=0.002)


def test_challenger_model_scores_are_unchanged_after_save_and_load(
    inputs, attempts, workspace
):
    patterns_df = materialize(count_training_patterns(attempts, inputs["reason_codes"]))
    classifier = rivals.fit_logistic(patterns_df)
    classifier.save(workspace.rival("logistic"))
    loaded = rivals.Classifier.load(workspace.rival("logistic"))
    assert unordered(loaded.score(patterns_df)) == unordered(
        classifier.score(patterns_df)
    )


def test_knn_uses_all_rows_of_small_training_set(spark, data_dir):
    rows = [
        attempt(1, region=None),
        attempt(2, result="qualified", region="HN", late_attempt="1"),
        attempt(3, result="need_to_check", region="unseen"),
    ]
    assert unordered(queries.neighbour_scores(spark, data_dir(attempts=rows))) == [
        (3, 2, 2, 0.5, 0)
    ]
