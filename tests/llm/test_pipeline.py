"""Tests for the corpus pipeline. The corpus is synthetic, including the password it contains."""

from shutil import copytree

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from corpus_pipeline import STAGES, hide_secrets, keep_good_quality, run
from doorstep.llm.quality import score_quality, train_quality_model
from doorstep.llm.staging import stage
from tests.llm.corpus import (
    generate_text,
    replace_words,
    table,
    with_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)
LOW_QUALITY_DOCS = {
    n: generate_text(n).upper().replace(" ", "!! ") for n in range(100, 120)
}
CLEAN_DOCS = {n: generate_text(n) for n in range(40)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: replace_words(CLEAN_DOCS[1], 50),
    202: f"{generate_text(202)} {BENCHMARK_ITEM}",
    203: f"{generate_text(203)} password: hunter2hunter2",
    204: generate_text("long", 50_000),
}


def create_corpus_df(spark, docs):
    rows = [
        (n, text, "xx", None if n == 3 else f"s{(n or 0) % 2}", text and len(text))
        for n, text in docs
    ]
    return table(spark, DOC_SCHEMA, [(*row[:4], row[4] or 0) for row in rows])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in CLEAN_DOCS)) for n in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    create_corpus_df(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    edge_cases = [
        (300, None),
        (301, ""),
        (None, generate_text("no id")),
        (2, CLEAN_DOCS[2]),
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *CLEAN_DOCS.items(),
            *LOW_QUALITY_DOCS.items(),
            *INJECTED_DOCS.items(),
            *edge_cases,
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df, "score size copies secrets component_id"
    )
    input_dtypes = docs_df.dtypes
    rows_by_stage = {"input": docs_df.collect()}
    for name, apply in STAGES:
        docs_df = stage(apply(spark, docs_df, folder))
        rows_by_stage[name] = docs_df.collect()
        assert docs_df.dtypes[: len(input_dtypes)] == input_dtypes

    ids_by_stage = [
        {row.doc_id for row in rows} - {300, 301} for rows in rows_by_stage.values()
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:5])
    ] == [set(LOW_QUALITY_DOCS), {200, 201}, {202}, set()]
    assert [row.doc_id for row in rows_by_stage["near_duplicates"]].count(2) == 1
    (redacted_row,) = set(rows_by_stage["secrets"]) - set(
        rows_by_stage["decontamination"]
    )
    assert (
        redacted_row.text == f"{generate_text(203)} password: [SECRET]"
        and redacted_row.n_chars == len(redacted_row.text)
    )

    word_counts = {
        name: sum(len((row.text or "").split()) for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert abs(word_counts["mixing"] - 1.5 * word_counts["secrets"]) <= 25_100
    assert {row[:-1] for row in rows_by_stage["mixing"]} <= set(
        map(tuple, rows_by_stage["secrets"])
    )
    assert {row.copy_no for row in rows_by_stage["mixing"]} == {1, 2}


@pytest.mark.parametrize(
    "name, apply", STAGES[1:], ids=lambda value: value if isinstance(value, str) else ""
)
def test_stages_after_quality_filter_keep_rows_with_nulls(spark, folder, name, apply):
    docs_df = table(
        spark,
        DOC_SCHEMA,
        [(None,) * 5, (1, "", None, None, None), (2, "a b", None, None, None)],
    )
    assert {row.doc_id for row in apply(spark, docs_df, folder).collect()} == {
        None,
        1,
        2,
    }


def test_empty_corpus_produces_empty_mix(spark, folder):
    mix_df = run(spark, folder)
    assert mix_df.count() == 0 and mix_df.columns[-1] == "copy_no"


def test_quality_filter_treats_null_and_empty_texts_the_same(spark, folder):
    docs_df = create_corpus_df(
        spark, [*CLEAN_DOCS.items(), *LOW_QUALITY_DOCS.items(), (300, None), (301, "")]
    )
    docs_df = docs_df.unionByName(table(spark, DOC_SCHEMA, [(None,) * 5]))
    retained_ids = {
        row.doc_id for row in keep_good_quality(spark, docs_df, folder).collect()
    }
    assert retained_ids in [{*CLEAN_DOCS}, {*CLEAN_DOCS, 300, 301, None}]


def test_quality_threshold_is_inclusive(spark, folder, monkeypatch):
    docs_df = create_corpus_df(spark, [(1, "the same"), (2, "the same"), (None, None)])
    constant_model = train_quality_model(
        docs_df, table(spark, "doc_id long, quality int", [(1, 0), (2, 1)])
    )
    monkeypatch.setattr(corpus_pipeline, "quality_forest", lambda *_: constant_model)
    assert {row.score for row in score_quality(docs_df, constant_model).collect()} == {
        0.5
    }
    assert keep_good_quality(spark, docs_df, folder).count() == 3


def test_redacts_secrets_without_n_chars_column(spark, folder):
    redacted_df = hide_secrets(
        spark,
        create_corpus_df(spark, [(1, INJECTED_DOCS[203])]).drop("n_chars"),
        folder,
    )
    assert "n_chars" not in redacted_df.columns and redacted_df.first().text.endswith(
        "[SECRET]"
    )


def test_end_to_end_run_keeps_exactly_the_clean_documents(spark, folder, tmp_path):
    for name in ("labels", "benchmark"):
        copytree(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    docs_df = create_corpus_df(
        spark, [*CLEAN_DOCS.items(), *LOW_QUALITY_DOCS.items(), *INJECTED_DOCS.items()]
    ).withColumn("source", lit("web"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    mix_rows = run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in mix_rows} == {*CLEAN_DOCS, 203, 204} and not any(
        "hunter2" in row.text for row in mix_rows
    )
