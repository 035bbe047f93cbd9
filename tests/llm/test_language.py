from collections import Counter, defaultdict
from hashlib import sha256
from math import log2
from zlib import crc32

import numpy as np
import pytest

from doorstep.llm.language import code_lengths, identify_languages, train_languages
from doorstep.llm.queries import languages
from tests.llm.corpus import (
    collect_column_by_id,
    create_docs_df,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne"],
    "bb": ["sch", "üb", "er", "ne"],
    "cc": ["да", "не", "то"],
}
EXAMPLES = [
    (generate_text(n, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(10)
]


def reference_ppm_bits(training_texts, text, order):
    """Return the code length of the text in bits, using byte-level PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for example in training_texts:
        padded = b"\xff" * order + example
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, b"\xff" * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            if counts := context_counts.get(padded[pos - depth : pos]):
                total = sum(
                    n for byte, n in counts.items() if byte not in excluded
                ) + len(counts)
                bits += log2(total / counts.get(padded[pos], len(counts)))
                excluded |= set(counts)
                if padded[pos] in counts:
                    break
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module", params=[2_000_000, 100], ids=["whole", "joined"])
def model(spark, request):
    examples_df = table(
        spark,
        LABELLED_TEXT_SCHEMA,
        [*EXAMPLES, (None, "dd"), ("", "dd"), ("zzz", None)],
    )
    return train_languages(examples_df, max_entries=request.param)


def collect_code_lengths(spark, texts, model):
    bits_by_digest = {
        bytes(row.digest): row.bits
        for row in code_lengths(create_docs_df(spark, texts), model).collect()
    }
    return np.array([bits_by_digest[sha256(text.encode()).digest()] for text in texts])


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    trained_model = train_languages(table(spark, LABELLED_TEXT_SCHEMA, EXAMPLES), order)
    texts = [
        text.encode()
        for text in (
            generate_text("new", 20, SYLLABLES["aa"]),
            "",
            "k",
            "ne да 🚚 über\0",
        )
    ]
    expected = [
        [
            reference_ppm_bits(
                [t.encode() for t, label in EXAMPLES if label == lang], text, order
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert trained_model.coder.code(texts)[0] == pytest.approx(np.array(expected))


@pytest.mark.parametrize("order, max_entries", [(4, 40), (6, 300)])
def test_code_lengths_are_exact_when_model_far_exceeds_max_entries(
    spark, configure, order, max_entries
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pruned_model = train_languages(
        table(spark, LABELLED_TEXT_SCHEMA, EXAMPLES), order, max_entries
    )
    assert (
        pruned_model.rare_contexts.selectExpr("sum(size(entries))").first()[0]
        > 5 * max_entries
    )
    texts = [
        *(generate_text("new", 20, syllables) for syllables in SYLLABLES.values()),
        "",
        "k",
        "ne да 🚚 über\0",
    ]
    expected = [
        [
            reference_ppm_bits(
                [t.encode() for t, label in EXAMPLES if label == lang],
                text.encode(),
                order,
            )
            for text in texts
        ]
        for lang in SYLLABLES
    ]
    assert collect_code_lengths(spark, texts, pruned_model) == pytest.approx(
        np.transpose(expected)
    )


def test_pruned_trees_respect_max_entries_and_probabilities_sum_to_one(spark):
    pruned_model = train_languages(
        table(spark, LABELLED_TEXT_SCHEMA, [(generate_text(1, 3000), "aa"), *EXAMPLES]),
        max_entries=768,
    )
    assert sum(len(tree.entries) for tree in pruned_model.coder.trees.values()) <= 768
    for tree in pruned_model.coder.trees.values():
        for context in (b"kalo", b"ne n", b"????"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_long_text_is_encoded_without_truncation(spark, model):
    two_repeat_bits, three_repeat_bits, long_text_bits = collect_code_lengths(
        spark, ["kalo mine " * repeats for repeats in (2, 3, 500_000)], model
    )
    assert long_text_bits == pytest.approx(
        two_repeat_bits + (three_repeat_bits - two_repeat_bits) * 499_998
    )


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 ?!",
        "kalo",
        "kalo",
        "дане",
        f"{'kalo ' * 1000}{'schüber ' * 300_000}",
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, texts), "lang score lang_pred"
    )
    result_df = identify_languages(docs_df, model)
    assert collect_column_by_id(result_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "cc",
        "bb",
    ]
    assert collect_column_by_id(result_df, "score") == pytest.approx(
        [0, 0, 0, 1, 1, 1, 1], abs=0.01
    )
    assert identify_languages(docs_df.limit(0), model).count() == 0
    assert set(
        collect_column_by_id(
            identify_languages(docs_df, train_languages(docs_df.limit(0))), "lang_pred"
        )
    ) == {"und"}


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = train_languages(
        table(spark, LABELLED_TEXT_SCHEMA, [("same", "zz"), ("same", "yy")])
    )
    assert identify_languages(create_docs_df(spark, ["same"]), tied_model).first()[
        -2:
    ] == ("yy", 0.5)


def test_query_matches_reference_ppm_trained_on_same_split(spark, tmp_path):
    rows = [
        (n, generate_text(n, 1 + n % 2, ["ne", "ka", "lo"][: 2 + n % 2]), "ab"[n % 2])
        for n in range(40)
    ]
    table(spark, f"doc_id long, {LABELLED_TEXT_SCHEMA}", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    training_texts = {
        label: [
            text.encode()
            for n, text, lang in rows
            if lang == label and crc32(b"%d" % n) % 4 != 2
        ]
        for label in "ab"
    }
    for row in languages(spark, str(tmp_path)).collect():
        text = rows[row.doc_id][1].encode()
        scores = {
            label: sum(map(len, examples)) * 2 ** -reference_ppm_bits(examples, text, 4)
            for label, examples in training_texts.items()
        }
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(max(scores.values()) / sum(scores.values()))


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    held_out = [row for row in languages(spark, sample_dir).collect() if row.held_out]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        > 0.97 * len(held_out)
        > 200
    )
