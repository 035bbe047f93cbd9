import re
import tracemalloc
import unicodedata
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    normalize,
)
from doorstep.llm.edit_search import Probe, ProbeIndex, min_substring_distance
from doorstep.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    DOC_SCHEMA,
    create_docs_df,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.rows import get_query_plan, unordered

ITEM_SCHEMA = "item_id long, text string"


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["z"], ["z", chars[pos]]])
    return "".join(chars)


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abé", max_size=90), st.text("abé", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.text())
def test_normalize_returns_nfkc_casefolded_words(text):
    assert normalize(text) == " ".join(
        re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).casefold())
    )


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.3])
def test_probe_index_finds_all_matches_within_edit_budget(rate):
    rng = Random(rate)
    passages = [generate_text(n, rng.randint(4, 40)) for n in range(8)]
    probes = [Probe(passage, int(len(passage) * rate)) for passage in passages]
    texts = [
        generate_text(n, rng.randrange(3))
        + apply_random_edits(text, max_edits + rng.randrange(3), rng)
        + generate_text(-n, n % 2)
        for n, (text, max_edits) in enumerate(probes * 25)
    ]
    expected = {
        (text_idx, probe_idx)
        for text_idx, text in enumerate(texts)
        for probe_idx, probe in enumerate(probes)
        if min_substring_distance(probe.text, text) <= probe.budget
    }
    actual = {
        (text_idx, probe_idx)
        for text_idx, probe_idx, candidates in ProbeIndex(probes).suspects(texts)
        if min(
            min_substring_distance(probes[probe_idx].text, candidate)
            for candidate in candidates
        )
        <= probes[probe_idx].budget
    }
    assert actual == expected and len(expected) > 40


def test_periodic_text_is_searched_in_full_with_bounded_memory():
    index = ProbeIndex([Probe("0 " * 100, 20)])
    text = "0 " * 20_000
    tracemalloc.start()
    candidates = list(index.suspects([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert candidates == [(0, 0, [text])] and peak_bytes < 10_000_000


def matches(*args):
    return unordered(
        find_leaks(*args).select("doc_id", "item_id", "whole_item", "distance")
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(block_chars=300), LeakRule(pass_chars=300)]
)
def test_detects_copied_items_and_ignores_short_overlaps(spark, rule):
    items = [generate_text(("item", n), 40) for n in range(3)]
    texts = [
        f"{generate_text(1)} {items[0]} {generate_text(2)}",
        items[1].upper().replace(" ", ",\n "),
        items[2][:50] + "q" + items[2][50:120] + "q" + items[2][120:],
        f"{generate_text(3)} {items[0][:170]}",
        f"{generate_text(4)} {items[0][:60]} {generate_text(5)}",
        generate_text(6, 2000),
    ]
    docs_df = create_docs_df(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(items))
    expected = [(0, 0, True, 0), (1, 1, True, 0), (2, 2, True, 2), (3, 0, False, 0)]
    assert matches(docs_df, benchmark_df, rule) == expected
    assert (
        unordered(drop_contaminated(docs_df, benchmark_df, rule))
        == list(enumerate(texts))[4:]
    )


def test_detects_item_excerpt_at_any_offset(spark):
    item = "".join(Random(1).choices("abcdefghijklmnop", k=400))
    excerpts = [
        item[start : start + length] for length in (99, 98) for start in range(302)
    ]
    leaks = matches(
        create_docs_df(spark, excerpts), table(spark, ITEM_SCHEMA, [(0, item)])
    )
    assert len(leaks) == 302
    assert set(leaks) == {(n, 0, False, 11) for n in range(302)}


@pytest.mark.parametrize("length, rate", [(110, 0.1), (39, 0.2), (8, 0.13)])
def test_partial_matches_report_minimum_excerpt_distance(spark, length, rate):
    rng = Random(length)
    item = generate_text("item", 50)
    max_edits = int(length * rate)
    excerpts = [item[start : start + length] for start in range(len(item) - length + 1)]
    texts = [
        normalize(
            f"{generate_text(n, n % 9)} {apply_random_edits(rng.choice(excerpts), max_edits + n % 5 - 1, rng)} {generate_text(-n, n % 4)}"
        )
        for n in range(60)
    ]
    distances = [
        min(min_substring_distance(excerpt, text) for excerpt in excerpts)
        for text in texts
    ]
    leaks = matches(
        create_docs_df(spark, texts),
        table(spark, ITEM_SCHEMA, [(0, item)]),
        LeakRule(rate, length),
    )
    assert set(leaks) == {
        (n, 0, False, distance)
        for n, distance in enumerate(distances)
        if distance <= max_edits
    }


def test_detects_short_items_and_keeps_documents_with_incidental_matches(spark):
    items = ["What is 17 * 23 + 5?", "中国的首都是哪里？", "Yes."]
    docs_df = create_docs_df(
        spark,
        [
            f"{generate_text(n)} {item} {generate_text(-n)}"
            for n, item in enumerate(items)
        ]
        + ["YES!"],
    )
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(items))
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "item_id", "match_chars", "telling"
    )
    assert unordered(leaks_df) == [
        (0, 0, 15, True),
        (1, 1, 8, True),
        (2, 2, 3, False),
        (3, 2, 3, True),
    ]
    assert unordered(drop_contaminated(docs_df, benchmark_df).select("doc_id")) == [
        (2,)
    ]


def test_twenty_blocks_run_in_one_pass_and_query_matches_brute_force(spark, tmp_path):
    rng = Random(5)
    items = [generate_text(("item", n), rng.choice([2, 9, 25])) for n in range(20)]
    texts = [
        normalize(
            " ".join(
                [
                    generate_text(n, 5),
                    *(
                        apply_random_edits(item, rng.randrange(14), rng)
                        for item in sampled_items
                    ),
                ]
            )
        )
        for n, sampled_items in enumerate(rng.sample(items, n % 3) for n in range(24))
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            excerpts = [item[start : start + 110] for start in range(len(item) - 109)]
            for is_whole_item, passages in (
                (True, [item]),
                (False, excerpts or [item]),
            ):
                if (
                    distance := min(
                        min_substring_distance(passage, text) for passage in passages
                    )
                ) <= len(passages[0]) // 10:
                    expected.append(
                        (
                            doc_id,
                            item_id,
                            is_whole_item,
                            distance,
                            len(passages[0]),
                            len(item) >= 10,
                        )
                    )
                    break

    docs_df = create_docs_df(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(items))
    leaks_df = find_leaks(docs_df, benchmark_df, LeakRule(block_chars=1))
    assert (
        get_query_plan(leaks_df, "simple").count("ArrowEvalPython") == 1
        and leaks_df.inputFiles() == []
    )
    assert sorted(map(tuple, leaks_df.collect())) == expected and len(expected) > 8

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    for doc_id, *actual in benchmark_leaks(spark, str(tmp_path)).collect():
        _, item_ids, _, distance, match_chars, significant = (
            list(zip(*(leak for leak in expected if leak[0] == doc_id))) or [()] * 6
        )
        item_ids_csv = ",".join(map(str, item_ids))
        assert actual == [
            any(significant),
            len(item_ids),
            item_ids_csv,
            min(distance, default=None),
            max(match_chars, default=None),
        ]


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 15)
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "yes"),
        (None, item),
        (4, f"{generate_text(1, 400_000)} {item}"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOC_SCHEMA, rows), "item_id distance digest"
    )
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(1, None), (2, ""), (3, "Yes."), (None, item), (None, item)],
    )
    assert matches(docs_df, benchmark_df) == [
        (3, 3, True, 0),
        *((n, None, True, 0) for n in (3, 4, None)),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df, LeakRule(pass_chars=100))
    assert clean_df.columns == docs_df.columns and unordered(
        clean_df.select("doc_id", "text")
    ) == [(1, None), (2, "")]
    assert (
        find_leaks(docs_df, benchmark_df.limit(0)).count()
        == find_leaks(docs_df.limit(0), benchmark_df).count()
        == 0
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [normalize(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    excerpts = [
        item[start : start + 50]
        for item in items
        for start in range(0, len(item) - 50, 10)
    ]
    assert full_match_ids and full_match_ids <= flagged_ids
    assert all(
        any(excerpt in texts[doc_id] for excerpt in excerpts) for doc_id in flagged_ids
    )
