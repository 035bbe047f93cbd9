import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import repeats
from doorstep.llm.queries import repeated_spans
from doorstep.llm.repeats import remove_repeats
from doorstep.llm.suffix_order import Segmenter, longest_previous_factors
from tests.llm.corpus import (
    DOC_SCHEMA,
    collect_column_by_id,
    create_docs_df,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.rows import unordered
from tests.skew import force_salting


def brute_force_remove_repeats(texts, length, keep_first):
    """Return the removed spans and remaining bytes of each text by comparing all windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[pos : pos + length])
        for text in encoded_texts
        for pos in range(len(text) - length + 1)
    )
    seen, results = set(), []
    for text in encoded_texts:
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[window_hash := hash(text[pos : pos + length])] > 1:
                if window_hash in seen or not keep_first:
                    mask[pos : pos + length] = b"\1" * length
                seen.add(window_hash)
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                b"".join(text[slice(*run.span())] for run in re.finditer(b"\0+", mask)),
            )
        )
    return results


def removed(df):
    sorted_rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [(list(map(tuple, row.removed)), bytes(row.kept)) for row in sorted_rows]


def generate_repetitive_texts(seed, length):
    """Generate texts from shared passages, periodic runs and noise, each sized around the minimum repeat length."""
    rng = Random(seed)

    def generate_noise(size):
        return "".join(rng.choices("ab\0é", k=size))

    passages = [generate_noise(3 * length) for _ in range(3)]

    def generate_fragment():
        start = rng.randrange(length)
        size = rng.randrange(2 * length)
        return rng.choice(
            [
                rng.choice(passages)[start : start + size],
                generate_noise(size),
                (generate_noise(3) * size)[:size],
            ]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randrange(7)))
        for _ in range(120)
    ]


@pytest.mark.parametrize(
    "length, keep_first, bucket_size",
    [
        (400, False, 20_000),
        (400, True, 20_000),
        (25, True, 3),
        (25, False, 1),
        (1, True, 5),
    ],
)
def test_remove_repeats_matches_brute_force(spark, length, keep_first, bucket_size):
    texts = generate_repetitive_texts(length, length)
    result_df = remove_repeats(
        create_docs_df(spark, texts), length, keep_first, bucket_size
    )
    assert removed(result_df) == brute_force_remove_repeats(texts, length, keep_first)


def test_salting_hot_keys_does_not_change_output(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = generate_repetitive_texts(25, 25)
    salted_columns = force_salting(monkeypatch, repeats)
    assert removed(
        remove_repeats(create_docs_df(spark, texts), 25, bucket_size=3)
    ) == brute_force_remove_repeats(texts, 25, True)
    assert salted_columns == {"core", "kind"}


def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    shared = generate_text(1)[:400]
    other = generate_text(2)[:400]
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"({shared[:399]})",
        other[:200],
        other[200:],
        other,
    ]
    assert collect_column_by_id(
        remove_repeats(create_docs_df(spark, texts)), "text"
    ) == [texts[0], "[]", *texts[2:]]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ab", min_size=1, max_size=60))
def test_longest_previous_factors(text):
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [
        0,
        *(
            len(commonprefix([text[left:], text[right:]]))
            for left, right in zip(suffix_array, suffix_array[1:])
        ),
    ]
    factors, sources = longest_previous_factors(np.array(suffix_array), np.array(lcp))
    for pos, factor, source in zip(suffix_array, factors, sources):
        assert factor == max(
            (
                len(commonprefix([text[pos:], text[prev_pos:]]))
                for prev_pos in range(pos)
            ),
            default=0,
        )
        assert not factor or (
            suffix_array[source] < pos
            and text.startswith(text[pos : pos + factor], suffix_array[source])
        )


def test_periodic_text_produces_few_segments():
    assert (
        sum(len(segments.start) for segments in Segmenter(400).cut([b"abc" * 300_000]))
        < 100
    )


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_text("twice")
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, "é" * 300_000),
        (None, long_text),
        (5, f"{long_text}!"),
        (5, "x"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOC_SCHEMA, rows), "data start kind kept removed text_hash"
    )
    expected_remove_all = [
        (1, ""),
        (2, ""),
        (3, ""),
        (3, ""),
        (4, ""),
        (5, "!"),
        (5, "x"),
        (None, ""),
    ]
    assert (
        unordered(remove_repeats(docs_df, keep_first=False).select("doc_id", "text"))
        == expected_remove_all
    )
    expected_keep_first = [
        (1, ""),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, "é"),
        (5, "!"),
        (5, "x"),
        (None, long_text),
    ]
    assert (
        unordered(remove_repeats(docs_df).select("doc_id", "text"))
        == expected_keep_first
    )
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_repeated_spans_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = {
        (
            doc["doc_id"],
            size := len(doc["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_remove_repeats([doc["text"] for doc in docs], 400, False)
        )
    }
    result = repeated_spans(spark, sample_dir).collect()
    assert {row[:5] for row in result} == expected

    docs.sort(key=lambda doc: doc["doc_id"])
    expected_keep_first = brute_force_remove_repeats(
        [doc["text"] for doc in docs], 200, True
    )
    assert {row.doc_id: row[5:] for row in result} == {
        doc["doc_id"]: (
            bool(spans),
            len(doc["text"].encode()) - len(kept_bytes),
            kept_bytes.decode(errors="replace"),
        )
        for doc, (spans, kept_bytes) in zip(docs, expected_keep_first)
    }
