"""Test the studies that cannot be expressed in SQL against brute-force reference results."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from doorstep.analysis import reasons as grouping
from doorstep.analysis.effects import driver_hub_effects
from doorstep.analysis.sketches import PERCENTILES
from doorstep.operators.components import connected_components
from doorstep.queries import studies as queries
from doorstep.queries.statements import load_statement
from tests.comparison import connect
from tests.rows import attempt, create_df, get_query_plan, unordered


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def normalize_text(text):
    return unicodedata.normalize("NFC", text).lower()


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = Random(3).sample(range(-500, 500), 700)
    chain, star = nodes[:400], nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (chain[5], chain[4]),
        (900, 900),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    expected = [
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    ]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)


def test_only_valid_phone_numbers_link_driver_accounts(spark, data_dir):
    driver_phones = [
        (5, "111111111"),
        (3, "111111111"),
        (3, "222222222"),
        (9, "222222222"),
    ]
    driver_phones += [
        (1, "-"),
        (2, "-"),
        (1, "12345678"),
        (2, "12345678"),
        (1, None),
        (2, None),
    ]
    rows = [
        attempt(driver_id % 2, driver_id=driver_id, driver_contact=phone)
        for driver_id, phone in driver_phones
    ]
    groups_df = queries.driver_identity_groups(spark, data_dir(attempts=rows))
    assert unordered(groups_df) == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 3, 3, 1),
        (5, 3, 3, 1),
        (9, 3, 3, 1),
    ]


def test_effects_match_closed_form_ridge_regression(spark):
    rng = Random(4)
    rows = []
    for waypoint_id in range(20_000):
        driver_id = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        hub_id = (
            rng.randrange(9)
            if driver_id == 0
            else driver_id // 5 + (rng.random() < 0.3)
        )
        is_fake = int(rng.random() < 0.05 * hub_id + 0.1 * (driver_id % 5))
        rows.append(
            (driver_id, hub_id, waypoint_id, rng.choice(["qualified", None]), is_fake)
        )
    ignored_rows = [
        (None, 1, 1, "fake_fail", 1),
        (77, 1, 1, "need_to_check", 0),
        (*rows[0][:4], 0),
    ]
    schema = "driver_id bigint, hub_id bigint, waypoint_id bigint, driver_result string, final_result int"
    result = driver_hub_effects(create_df(spark, schema, rows + ignored_rows)).collect()

    column_index = {(row.kind, row.entity_id): i for i, row in enumerate(result)}
    design = np.zeros((len(rows), 49))
    outcomes = np.array([row[4] for row in rows])
    for i, (driver_id, hub_id, *_) in enumerate(rows):
        design[i, [column_index["driver", driver_id], column_index["hub", hub_id]]] = 1
    expected = np.linalg.solve(
        design.T @ design + 20 * np.eye(49), design.T @ (outcomes - outcomes.mean())
    )
    assert [row.effect for row in result] == pytest.approx(expected, abs=0.001)
    assert [row.attempts for row in result] == design.sum(axis=0).tolist()
    assert [row.raw_rate for row in result] == pytest.approx(
        outcomes @ design / design.sum(axis=0)
    )


def test_single_observation_yields_zero_effects(spark, data_dir):
    effects_df = queries.driver_hub_effects(
        spark, data_dir(attempts=[attempt(1), attempt(1)])
    )
    assert unordered(effects_df) == [
        ("driver", 1, 1, 1.0, 0.0),
        ("hub", 1, 1, 1.0, 0.0),
    ]


def test_variants_of_new_reason_share_proposed_code(spark, data_dir):
    # Synthetic failure reasons.
    gate_reasons = ["The gate of the building was locked"] * 3
    gate_reasons += [
        "the gate of the building was locked!",
        "The gate of the bilding was locked",
    ]
    dog_reasons = ["A large dog is loose in the yard"] * 2 + [
        "A large dog is loose in the front yard"
    ]
    reasons = [*gate_reasons, *dog_reasons, "Rain", "", "No answer", "no anser", None]
    folder = data_dir(
        attempts=[attempt(n, reason=reason) for n, reason in enumerate(reasons)],
        reason_codes=[{"reason_code": 1, "phrase": "No answer"}],
    )
    groups = queries.discover_reason_groups(spark, folder).collect()
    assert {row.clean_reason: row.attempts for row in groups} == Counter(
        [*gate_reasons, *dog_reasons, "Rain", ""]
    )
    assert {row[2:] for row in groups} == {
        (17, gate_reasons[0], 3, 5),
        (18, dog_reasons[0], 2, 3),
        (19, "", 1, 1),
        (20, "Rain", 1, 1),
    }


def test_groups_variants_among_texts_with_common_prefix(spark, data_dir):
    rng = Random(5)

    def generate_words(count):
        return " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
            for _ in range(count)
        )

    prefix = generate_words(10)
    texts = [
        f"{prefix} {body} {generate_words(4)}"
        for body in map(generate_words, [3] * 300)
        for _ in range(2)
    ]
    shingles = {
        text: {f" {text} "[i : i + 5] for i in range(len(text) - 2)} for text in texts
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(texts, 2)
        if 2 * len(shingles[left] & shingles[right])
        >= len(shingles[left] | shingles[right])
    ]
    folder = data_dir(
        reason_remarks=[
            {"waypoint_id": n, "reason": text} for n, text in enumerate(texts)
        ]
    )
    codes = {
        row.clean_reason: row.proposed_code
        for row in queries.discover_remark_groups(spark, folder).collect()
    }
    assert len(similar_pairs) == len(set(codes.values())) == 300
    assert all(codes[left] == codes[right] for left, right in similar_pairs)


def test_groups_dissimilar_variants_transitively_through_base_phrase(spark, data_dir):
    rng = Random(6)

    def generate_words(count):
        return " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
            for _ in range(count)
        )

    phrase = generate_words(10)
    variants = [phrase, *(f"{phrase} {generate_words(7)}" for _ in range(600))]
    below_threshold = [f"{phrase} {generate_words(11)}" for _ in range(20)]
    remarks = [
        {"waypoint_id": n, "reason": text}
        for n, text in enumerate(variants + below_threshold)
    ]
    groups = queries.discover_remark_groups(
        spark, data_dir(reason_remarks=remarks)
    ).collect()
    assert len({row.proposed_code for row in groups}) == 21
    assert {row.clean_reason for row in groups if row.group_texts == 601} == set(
        variants
    )


def test_small_candidate_cells_match_brute_force_without_neighbour_pairs(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        grouping,
        "_neighbour_pairs",
        lambda df: df.selectExpr("text_id", "text_id AS other_id"),
    )
    monkeypatch.setattr(grouping, "_BLOCK_TEXTS", 8)
    rng = Random(7)
    vocabulary = [
        "".join(rng.choices("abcđéf𠀀", k=rng.randint(1, 9))) for _ in range(14)
    ]
    texts = {
        "a",
        "b",
        *(" ".join(rng.sample(vocabulary, rng.randint(1, 7))) for _ in range(150)),
    }
    shingles = {
        text: {f" {text} "[i : i + 5] for i in range(max(1, len(text) - 2))}
        for text in texts
    }
    expected = {text: frozenset([text]) for text in texts}
    for left, right in combinations(texts, 2):
        if 2 * len(shingles[left] & shingles[right]) >= len(
            shingles[left] | shingles[right]
        ):
            merged = expected[left] | expected[right]
            expected |= dict.fromkeys(merged, merged)
    folder = data_dir(
        reason_remarks=[
            {"waypoint_id": n, "reason": text} for n, text in enumerate(texts)
        ]
    )
    actual = defaultdict(set)
    for row in queries.discover_remark_groups(spark, folder).collect():
        actual[row.proposed_code].add(row.clean_reason)
    assert 10 < len(actual) < len(texts) - 10
    assert set(map(frozenset, actual.values())) == set(expected.values())


def generate_remark(rng, words, onsets="bgkz"):
    """Generate a synthetic remark from a small syllable set, so that dissimilar remarks share many shingles."""
    return " ".join(
        "".join(map(rng.choice, (onsets, "aiơ", "lmv"))) for _ in range(words)
    )


def char_shingles(text):
    return {f" {text} "[i : i + 5] for i in range(max(1, len(text) - 2))}


def test_long_texts_and_dissimilar_short_texts_get_few_candidate_cells(spark):
    rng = Random(8)
    shingle_sets = [
        char_shingles(generate_remark(rng, word_count))
        for word_count in [200] * 20 + [15] * 300
    ]
    rows = [
        (n, n, len(shingles), sorted(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    texts_df = spark.createDataFrame(
        rows, "text_id bigint, component bigint, size int, pieces array<string>"
    )
    cells_per_text = Counter(
        row.text_id for row in grouping._build_candidate_cells(texts_df, 0.5).collect()
    )
    assert max(cells_per_text[n] for n in range(20)) <= 3
    assert sum(cells_per_text[n] for n in range(20, 320)) < 30


def test_groups_match_brute_force_across_short_and_long_texts(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        grouping,
        "_neighbour_pairs",
        lambda df: df.selectExpr("text_id", "text_id AS other_id"),
    )
    monkeypatch.setattr(grouping, "_BLOCK_TEXTS", 16)
    monkeypatch.setattr(grouping, "_MATRIX_PIECES", 100)
    rng = Random(9)
    remarks = [
        generate_remark(rng, rng.randint(10, 160), "bcdfghjkpqrstwxz")
        for _ in range(60)
    ]
    texts = {
        *remarks,
        *(
            remark[: int(len(remark) * rng.uniform(0.35, 0.55))].strip()
            for remark in remarks
        ),
    }
    shingles = {text: char_shingles(text) for text in texts}
    expected = {text: frozenset([text]) for text in texts}
    for left, right in combinations(texts, 2):
        if 2 * len(shingles[left] & shingles[right]) >= len(
            shingles[left] | shingles[right]
        ):
            merged = expected[left] | expected[right]
            expected |= dict.fromkeys(merged, merged)
    folder = data_dir(
        reason_remarks=[
            {"waypoint_id": n, "reason": text} for n, text in enumerate(texts)
        ]
    )
    actual = defaultdict(set)
    for row in queries.discover_remark_groups(spark, folder).collect():
        actual[row.proposed_code].add(row.clean_reason)
    assert 60 < len(actual) < len(texts) - 10
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_finds_similar_pairs_without_shuffling_array_columns(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(10)
    remarks = [
        remark + suffix
        for remark in (generate_remark(rng, 20) for _ in range(30))
        for suffix in ("", " zam")
    ]
    rows = [
        (n, f" {text} ", len(char_shingles(text)), sorted(char_shingles(text)))
        for n, text in enumerate(remarks)
    ]
    texts_df = spark.createDataFrame(
        rows, "text_id bigint, words string, size int, pieces array<string>"
    )
    pairs_df = grouping._filter_similar_pairs(
        grouping._neighbour_pairs(texts_df), texts_df, 0.5
    )
    assert not re.search(
        r"\) Exchange\nInput.*(pieces|minima)", get_query_plan(pairs_df)
    )
    assert sorted(unordered(pairs_df)) == [(n, n + 1) for n in range(0, 60, 2)]


def test_cell_of_similar_texts_yields_single_star_graph(spark):
    texts_df = spark.range(100, 300).selectExpr(
        "string(id) AS text_id", "concat(' the gate was locked ', id) AS words"
    )
    cell_df = texts_df.selectExpr(
        "0 AS cell",
        "text_id",
        "text_id AS component",
        "20 AS size",
        "20 AS rest",
        "text_id < '200' AS is_shorter",
    )
    assert unordered(grouping._build_star_edges(cell_df, texts_df, 0.5)) == [
        (str(n), "100") for n in range(101, 300)
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    routes_sql = f"""
        SELECT date_trunc('month', route_date)::DATE, {load_statement("driver_type_of_name")},
               coalesce(fail_waypoints_on_route, 0) AS failed,
               failed + coalesce(success_waypoints_on_route, 0) AS total
        FROM route_stats WHERE route_date IS NOT NULL AND total > 0
    """
    rates_by_group = defaultdict(list)
    for month, driver_type, failed, total in connect(folder).sql(routes_sql).fetchall():
        rates_by_group[month, driver_type].append(failed * 100 / total)
    quantiles = queries.approx_fail_rate_quantiles(spark, folder).collect()
    assert len(quantiles) == len(rates_by_group) * len(PERCENTILES)
    for month, driver_type, percentile, size, value in quantiles:
        rates = sorted(rates_by_group[month, driver_type])
        ranks = range(bisect_left(rates, value) + 1, bisect_right(rates, value) + 1)
        assert size == len(rates)
        assert any(
            abs(rank - size * percentile / 100) <= 0.005 * size + 1 for rank in ranks
        )
