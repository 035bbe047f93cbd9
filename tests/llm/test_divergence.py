import re
from collections import Counter, defaultdict
from random import Random

import pytest

from doorstep.llm import queries
from doorstep.llm.divergence import (
    SOURCE_DIVERGENCE_SQL,
    _smoothed_probability_sql,
    audit_sources,
)
from tests.llm.corpus import (
    assert_matches_sql,
    generate_text,
    table,
    with_conflicting_columns,
)

DOC_SCHEMA = "lang string, source string, text string"


def brute_force_audit(rows, min_docs=3, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ((value or "" for value in row) for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text),
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    results = []
    for lang, sources in term_counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_docs
        ]
        probs = {}
        for name, counts in {**sources, None: sum(sources.values(), Counter())}.items():
            total = sum(counts[term] + 1 for term in vocabulary)
            probs[name] = {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }
        for source, counts in sources.items():
            p, q = probs[source], probs[None]
            pairs = {
                other: sum(
                    (p[term] - probs[other][term]) ** 2 // probs[other][term]
                    for term in vocabulary
                )
                for other in sources.keys() - {source}
            }
            terms = {
                term: (p[term] - q[term]) ** 2 // q[term]
                for term in vocabulary
                if counts[term] and p[term] > q[term]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(results)


def collect_source_audit(docs_df, **options):
    return sorted(map(tuple, audit_sources(docs_df, **options).collect()))


def test_two_source_audit_matches_hand_computed_example(spark):
    # Smoothed probabilities of "aa" and "bb": 4/5 and 1/5 in x, 2/5 and 3/5 in y, 5/8 and 3/8 across the language.
    docs_df = table(
        spark, DOC_SCHEMA, [("en", "x", "aa Aa, AA!"), ("en", "y", "aa bb2bb")]
    )
    assert collect_source_audit(docs_df, min_docs=1) == [
        ("en", "x", "pair", "y", 399_999_999 + 266_666_666, 1),
        ("en", "x", "term", "aa", 48_999_999, 1),
        ("en", "y", "pair", "x", 199_999_999 + 799_999_996, 1),
        ("en", "y", "term", "bb", 134_999_999, 1),
    ]


@pytest.mark.parametrize(
    "block_groups, block_terms", [(1, 10_000), (3, 25), (32, 8192)]
)
def test_audit_matches_brute_force_for_any_block_size(spark, block_groups, block_terms):
    rng = Random(3)
    sources = ["hot"] * 5 + [f"source {i}" for i in range(7)]
    rows = [
        (rng.choice("ab"), rng.choice(sources), generate_text(seed, rng.randrange(60)))
        for seed in range(120)
    ]
    actual = collect_source_audit(
        table(spark, DOC_SCHEMA, rows),
        top_terms=7,
        block_groups=block_groups,
        block_terms=block_terms,
    )
    assert actual == brute_force_audit(rows, top_terms=7)


def test_smoothed_probability_is_exact_for_counts_in_the_trillions(spark):
    term_count, total = 3 * 10**12 + 7, 9 * 10**13 + 1
    row = spark.sql(
        f"SELECT {_smoothed_probability_sql(f'{term_count}L', f'{total}L')} FROM VALUES (5L) AS known(vocabulary)"
    ).first()
    assert row[0] == 1 + 10**9 * (term_count + 1) // (total + 5)


def test_handles_edge_case_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tied_terms = "\U0001f600 ～ É é z"
    rows = [
        *[("en", "ties", tied_terms)] * 3,
        ("en", "long", "word " * 500_000 + "z"),
        ("en", None, "word"),
        ("en", "", "WORD z"),
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        (None, "a", "rare"),
        ("", "b", ""),
        ("alone", "only", "one one one"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOC_SCHEMA, rows), "term uses data value rank part item p q block"
    )
    actual = collect_source_audit(docs_df, block_groups=2, block_terms=2)
    assert actual == brute_force_audit(rows) and ("", "a", "pair", "b", 0, 1) in actual
    assert collect_source_audit(table(spark, DOC_SCHEMA, [])) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.source_divergence(spark, sample_dir), SOURCE_DIVERGENCE_SQL, sample_dir
    )
