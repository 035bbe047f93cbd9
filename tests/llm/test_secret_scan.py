"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import re
from collections import Counter
from hashlib import sha256
from math import log2
from random import Random
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import col, size

from doorstep.llm.queries import secret_findings
from doorstep.llm.secret_scan import (
    SecretRules,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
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

HEX_SECRET = "9f8b2c71d04e5a36b7c8d9e0f1a2b3c4"
RANDOM_SECRET = "q7Rz2LmX9vK4tB1nW8cY5hJd"

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def known_shapes(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    return [
        list(map(tuple, spans))
        for spans in collect_column_by_id(
            scan_secrets(create_docs_df(spark, texts)), "secrets"
        )
    ]


def generate_fuzz_texts(count):
    rng = Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "🚚",
        "\ufeff",
        "AKIA",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[:31],
        "ABCDEFGH1234",
        "short",
        "secret=",
        "long.enough",
        RANDOM_SECRET,
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_patterns_return_leftmost_matches_with_code_point_offsets(spark):
    texts = [
        *generate_fuzz_texts(600),
        "token=secret:longvalue123",
        f'🚚 token = "{HEX_SECRET}"',
    ]
    pattern_spans = [
        [span for span in all_spans if span[0] != "entropy"]
        for all_spans in collect_secret_spans(spark, texts)
    ]
    assert pattern_spans == list(map(known_shapes, texts))
    assert pattern_spans[-2:] == [[], [("assign", 11, 43), ("hex", 11, 43)]]


def test_whole_matches_include_key_name_and_apply_min_length_to_value(spark):
    texts = [
        *generate_fuzz_texts(300),
        "password = short",
        f'🚚 token = "{HEX_SECRET}"',
    ]
    findings = collect_column_by_id(
        scan_secrets(create_docs_df(spark, texts), SecretRules(whole_matches=True)),
        "secrets",
    )
    pattern_spans = [
        [tuple(span) for span in all_spans if span[0] != "entropy"]
        for all_spans in findings
    ]
    assert pattern_spans == [known_shapes(text, whole=True) for text in texts]
    assert pattern_spans[-2:] == [[], [("assign", 2, 43), ("hex", 11, 43)]]


def test_peak_entropy_returns_maximum_over_sliding_windows(spark):
    def entropy(window):
        return -sum(
            n / len(window) * log2(n / len(window)) for n in Counter(window).values()
        )

    rng = Random(2)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(8, 60)))
        for _ in range(100)
    ]
    peaks_df = create_docs_df(spark, texts).withColumn(
        "peak", peak_entropy(col("text"), "abcdef", 8)
    )
    expected = [
        max(entropy(text[pos : pos + 8]) for pos in range(len(text) - 7))
        for text in texts
    ]
    assert collect_column_by_id(peaks_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_entropy_flags_random_strings_but_not_words_or_allowlisted_values(spark):
    rng = Random(3)
    keys = [
        "".join(rng.choices(ascii_letters + digits + "+/", k=40)) for _ in range(200)
    ]
    assert (
        sum(
            spans == [("entropy", 0, 40)] for spans in collect_secret_spans(spark, keys)
        )
        >= 195
    )
    assert collect_secret_spans(
        spark, ["z" * 80 + RANDOM_SECRET, HEX_SECRET.upper()]
    ) == [[("entropy", 0, 104)], [("entropy", 0, 32)]]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean",
        "https://example.org/blog/2019/why-quick-brown-foxes-jump 3141592653589793238462643383279",
        "3f2b8c1e-9d4a-4e7b-a6c5-0d1e2f3a4b5c",
        f"sha384-{RANDOM_SECRET} {RANDOM_SECRET}EXAMPLE",
        generate_text(1, 500),
    ]
    assert collect_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)


def test_redaction_replaces_exactly_the_detected_spans(spark):
    texts = generate_fuzz_texts(300)
    expected = []
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        secret_positions = {pos for _, start, end in spans for pos in range(start, end)}
        masked = "".join(
            "\0" if pos in secret_positions else char for pos, char in enumerate(text)
        )
        expected.append(re.sub("\0+", "[SECRET]", masked))
    assert (
        collect_column_by_id(redact_secrets(create_docs_df(spark, texts)), "text")
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 100_000)} " + "é token=long.enough " * 5000
    rows = [(1, None), (2, ""), (3, HEX_SECRET), (3, HEX_SECRET), (None, long_text)]
    docs_df = with_conflicting_columns(
        table(spark, DOC_SCHEMA, rows), "secrets start x span"
    )
    counts_df = scan_secrets(docs_df).select("doc_id", size("secrets"))
    assert unordered(counts_df) == [(1, 0), (2, 0), (3, 2), (3, 2), (None, 5000)]
    expected = [
        (1, None),
        (2, ""),
        (3, "[SECRET]"),
        (3, "[SECRET]"),
        (None, long_text.replace("long.enough", "[SECRET]")),
    ]
    assert unordered(redact_secrets(docs_df).select("doc_id", "text")) == expected
    assert scan_secrets(docs_df.limit(0)).count() == 0


def test_secret_findings_query_runs_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = secret_findings(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected = {
        row["doc_id"]: sha256(
            ",".join(
                ":".join(map(str, span)) for span in known_shapes(row["text"], True)
            ).encode()
        )
        for row in read_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.base_sha256 for row in result_df.collect()} == {
        doc_id: digest.hexdigest() for doc_id, digest in expected.items()
    }
