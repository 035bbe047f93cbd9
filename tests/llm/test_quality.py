from zlib import crc32

import numpy as np
import pytest

from doorstep.llm import quality
from doorstep.llm.boosting import BoostingParams, grow_forest
from doorstep.llm.quality import (
    FEATURE_NAMES,
    document_statistics,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from doorstep.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    DOC_SCHEMA,
    collect_column_by_id,
    create_docs_df,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def text_of(number):
    """Generate synthetic prose for even numbers and low-quality uppercase text for odd ones."""
    text = generate_text(number, 20 + number)
    return text.upper().replace(" ", "!! ") if number % 2 else f"{text}."


def reference_forest_score(forest, row):
    """Score a single row by traversing each tree in turn."""
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


@pytest.fixture(scope="module")
def training(spark):
    labels = [(n, 1 - n % 2) for n in range(60)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return create_docs_df(spark, map(text_of, range(80))), table(
        spark, LABEL_SCHEMA, labels
    )


def test_forest_learns_feature_interaction_and_matches_reference_scores():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(int)
    forest = grow_forest(
        features[:2000], labels[:2000], BoostingParams(feature_share=1)
    )
    scores = forest.probabilities(features[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.97
    assert scores[:20] == pytest.approx(
        [reference_forest_score(forest, row) for row in features[2000:2020]]
    )


def test_forest_separates_minority_class_smaller_than_one_bin():
    rng = np.random.default_rng(0)
    labels = (np.arange(5000) % 200 > 0).astype(int)
    forest = grow_forest((rng.random(5000) + 5 * (1 - labels))[:, None], labels)
    majority_score, minority_score = forest.probabilities(
        np.array([[0.9999], [5.0001]])
    )
    assert majority_score > 0.9 > 0.1 > minority_score


def test_document_statistics_for_short_text():
    stats = dict(
        zip(
            FEATURE_NAMES,
            document_statistics(b"go go | Stop.\ngo go | Stop."),
            strict=True,
        )
    )
    expected = {
        "bars": 2 / 27,
        "repeated_words": 5 / 8,
        "doubled_words": 2 / 8,
        "repeated_lines": 0.5,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)


def test_drops_unlabelled_low_quality_docs_regardless_of_partitioning(training):
    docs_df, labels_df = training
    forest = train_quality_model(docs_df, labels_df)
    assert collect_column_by_id(drop_low_quality(docs_df, forest), "doc_id") == list(
        range(0, 80, 2)
    )
    assert np.array_equal(
        train_quality_model(docs_df.repartition(5), labels_df.repartition(3)).leaves,
        forest.leaves,
    )


def test_training_respects_max_rows(training, monkeypatch):
    monkeypatch.setattr(
        quality, "grow_forest", lambda features, labels, params: len(features)
    )
    assert train_quality_model(*training, max_rows=25) == 25
    assert train_quality_model(*training) == 60


def test_handles_edge_case_rows(spark, training):
    rows = [
        (0, None),
        (1, ""),
        (2, text_of(2)),
        (2, text_of(2)),
        (3, f"{text_of(2)} {text_of(300_001)}"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOC_SCHEMA, rows), "score label row quality"
    )
    null_score, empty_score, good_score, duplicate_score, bad_score = (
        collect_column_by_id(
            score_quality(docs_df, train_quality_model(*training)), "score"
        )
    )
    assert (
        0 <= null_score == empty_score <= 1
        and bad_score < 0.5 < good_score == duplicate_score
    )
    untrained_model = train_quality_model(docs_df.limit(0), training[1])
    assert set(
        collect_column_by_id(score_quality(docs_df, untrained_model), "score")
    ) == {0.5}
    positive_only_model = train_quality_model(
        docs_df, training[1].filter("quality = 1")
    )
    assert drop_low_quality(docs_df, positive_only_model).count() == len(rows)
    assert score_quality(docs_df.limit(0), untrained_model).count() == 0


def test_quality_scores_query_predicts_held_out_labels(spark, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    held_out_rows = [
        row
        for row in quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels_by_id[row.doc_id] == label
                ]
            )
            > 0.9
        )


def test_quality_scores_query_matches_reference_without_label_leakage(spark, tmp_path):
    texts = [*map(text_of, range(90)), None, "", " \n", "🚚"]
    held_out = [crc32(str(n).encode()) % 3 == 1 for n in range(len(texts))]
    # Held-out labels are flipped, so leaking any into training would change the scores.
    labels = [(n, n % 2 if held_out[n] else 1 - n % 2) for n in range(80)]
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABEL_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))
    train_labels_df = table(
        spark, LABEL_SCHEMA, [(n, label) for n, label in labels if not held_out[n]]
    )
    forest = train_quality_model(
        read_table(spark, str(tmp_path), "documents"), train_labels_df
    )
    scores = [
        reference_forest_score(forest, document_statistics((text or "").encode()))
        for text in texts
    ]
    expected = [
        (n, held_out[n], pytest.approx(score), int(score >= 0.5))
        for n, score in enumerate(scores)
    ]
    assert (
        sorted(map(tuple, quality_scores(spark, str(tmp_path)).collect())) == expected
    )
