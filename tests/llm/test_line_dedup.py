from collections import Counter
from random import Random

import numpy as np
import pytest

from doorstep.llm import queries
from doorstep.llm.bloom import FilterLayout, build_duplicate_filter
from doorstep.llm.line_dedup import (
    COMMON_LINES_SQL,
    LineDedupRule,
    drop_repeated_lines,
    find_candidate_lines,
)
from tests.llm.corpus import (
    DOC_SCHEMA,
    assert_matches_sql,
    collect_column_by_id,
    create_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import get_query_plan, unordered

ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def brute_force_line_dedup(texts, rule):
    keys_by_doc = [
        [
            line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)
            for line in text.split("\n")
        ]
        for text in texts
    ]
    doc_freqs = Counter(key for doc_keys in keys_by_doc for key in set(doc_keys))
    seen = set()
    deduped_texts = []
    for text, doc_keys in zip(texts, keys_by_doc):
        retained_lines = []
        for line, key in zip(text.split("\n"), doc_keys):
            if (
                doc_freqs[key] < rule.min_docs
                or len(key) < rule.min_chars
                or (rule.keep_first and key not in seen)
            ):
                retained_lines.append(line)
            seen.add(key)
        deduped_texts.append("\n".join(retained_lines))
    return deduped_texts


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20_000)
    duplicate_hashes = hashes[:2_000]
    unique_hashes = hashes[2_000:]
    rows = [
        (int(value),)
        for value in (*duplicate_hashes[:1_000], *hashes, *duplicate_hashes[1_000:])
    ]
    duplicate_filter = build_duplicate_filter(
        table(spark, "hash long", rows).repartition(5), shard_hashes=1_000
    )
    assert (
        duplicate_filter.layout.shards > 20
        and duplicate_filter.suspects(duplicate_hashes).all()
    )
    assert duplicate_filter.suspects(unique_hashes).mean() < 0.02


@pytest.mark.parametrize("hashes", [0, 1, 10**6, 10**12])
def test_first_filter_scales_with_input_while_folded_filter_and_shards_stay_bounded(
    hashes,
):
    layout = FilterLayout.fitting(hashes, max_bytes=1 << 26, shard_hashes=1 << 22)
    total_words = layout.shards * layout.shard_words
    assert 64 * total_words >= 16 * hashes and 8 * total_words // layout.fold <= 1 << 26
    assert 8 * layout.shard_words < 10 << 20


@pytest.mark.parametrize(
    "rule, filter_bytes",
    [
        (LineDedupRule(), 1 << 20),
        (LineDedupRule(3, min_chars=3), 8),
        *((LineDedupRule(5, 1, False), size) for size in (8, 1 << 20)),
    ],
)
def test_dedup_matches_brute_force_for_any_filter_size(spark, rule, filter_bytes):
    rng = Random(2)
    line_pool = [
        "",
        "é",
        "éé",
        "ÉÉÉ",
        " x",
        *(generate_text(seed, rng.choice([1, 12])) for seed in range(80)),
    ]

    def generate_line():
        return rng.choice(["{}", " {}\r", "\t{}\v"]).format(
            rng.choice([str, str.upper])(rng.choice(line_pool))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(90)
    ]
    deduped_df = drop_repeated_lines(create_docs_df(spark, texts), rule, filter_bytes)
    assert collect_column_by_id(deduped_df, "text") == brute_force_line_dedup(
        texts, rule
    )


def test_lines_unique_to_one_document_are_rarely_shuffled(spark):
    texts = [
        "\n".join(
            ["Shared", *(f"own {doc_id} {line_idx % 50}" for line_idx in range(100))]
        )
        for doc_id in range(100)
    ]
    candidates_df = find_candidate_lines(create_docs_df(spark, texts))
    assert (
        candidates_df.filter("key = binary('shared')").count() == 100
        and candidates_df.count() < 100 + 0.02 * 5_000
    )


def test_texts_are_not_shuffled_when_duplicate_key_set_is_small(spark):
    assert "Exchange" not in get_query_plan(
        drop_repeated_lines(create_docs_df(spark, ["a\nb", "b"]))
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 256])
def test_handles_edge_case_rows(spark, configure, filter_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = "\n".join(f"line {i}\nfooter" for i in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, "twin\ntwin"),
        (4, "twin\ntwin"),
        (5, "Footer"),
        (None, "x\nfooter "),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOC_SCHEMA, [*rows, (6, long_text)]),
        "lines dropped key data text_hash n_lines",
    )
    deduped_df = drop_repeated_lines(docs_df, filter_bytes=filter_bytes)
    assert unordered(deduped_df.filter("NOT doc_id <=> 6")) == [
        (1, "", 1, []),
        (2, "", 1, []),
        (3, "\n", 2, []),
        (4, "twin", 2, [1]),
        (4, "twin", 2, [1]),
        (5, "", 1, [0]),
        (None, "x\nfooter ", 2, []),
    ]
    assert deduped_df.filter("doc_id = 6").first()["text"] == long_text.replace(
        "\nfooter", ""
    )
    assert drop_repeated_lines(table(spark, DOC_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.common_lines(spark, sample_dir), COMMON_LINES_SQL, sample_dir
    )
