"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from georec.llm import jaccard, queries, queries_sql
from georec.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_pairs
from georec.llm.shingles import ranked_sets
from georec.llm.token_groups import TokenGroup
from georec.plans.lineage import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", f"new{seed}x{edit}"])
    return " ".join(words)


def edge_case_texts():
    words = random_text(1, 400).split()
    long_text = random_text(2, 40_000)
    boilerplate = random_text(3, 70)
    return [
        *(
            None,
            "",
            " \t\n",
            "",
            "one",
            "ONE\n",
            "one two",
            "two one",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 60, 4)),
        *(" ".join(words[200 : 200 + size]) for size in (10, 11, 12, 14, 20, 22, 24)),
        *(
            apply_random_edits(random_text(4, 120), seed, seed % 4)
            for seed in range(300)
        ),
        *(f"{boilerplate} {random_text(100 + seed, seed % 12)}" for seed in range(60)),
        *[random_text(5, 30)] * 20,
        *(long_text, apply_random_edits(long_text, 1, 300), "la " * 500, "la " * 9),
    ]


def brute_force_similar_pairs(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= round(100 * threshold) * union_size
        ):
            yield a, b, intersection_size / union_size


def make_near_duplicate_versions(edit_intervals, copies):
    """Return one version of a base text per edit interval, plus ``copies`` near-duplicates in total."""
    words = random_text(1, 200).split()
    versions = [
        " ".join(
            f"v{v}w{n}" if n % interval == 5 * v else word
            for n, word in enumerate(words)
        )
        for v, interval in enumerate(edit_intervals)
    ]
    return versions + [
        apply_random_edits(versions[seed % len(versions)], seed, 1)
        for seed in range(copies)
    ]


def assert_components_equal_brute_force(spark, texts, width, threshold):
    component_ids = np.arange(len(texts))
    for a, b, _ in brute_force_similar_pairs(texts, width, threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids[component_ids == high] = low
    expected = [
        (n, len(shingles(text, width)), int(component_ids[n]))
        for n, text in enumerate(texts)
    ]
    actual = jaccard_components(make_documents(spark, texts), width, threshold)
    assert_same_rows(actual.select("doc_id", "n_shingles", "component_id"), expected)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, width, threshold):
    assert_components_equal_brute_force(spark, edge_case_texts(), width, threshold)


def test_components_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_TEXTS", 16)
    texts = make_near_duplicate_versions([200, 100, 100, 70, 50, 40], copies=480)
    texts += [
        apply_random_edits(text, seed, 3)
        for seed, text in enumerate(texts[:100], start=1_000)
    ]
    assert_components_equal_brute_force(spark, texts, 3, 0.9)


def test_pairs_match_brute_force_with_small_groups_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_TEXTS", 16)
    monkeypatch.setattr(jaccard, "QUERIES_PER_TILE", 20)
    texts = edge_case_texts()
    canonical_ids = {texts.index(text) for text in texts}
    expected = [
        pair
        for pair in brute_force_similar_pairs(texts, 3, 0.9)
        if canonical_ids.issuperset(pair[:2])
    ]
    assert_same_rows(jaccard_pairs(make_documents(spark, texts), 3, 0.9), expected)


def test_avoids_quadratic_candidates_for_near_duplicates_and_boilerplate(spark):
    base = random_text(1, 150)
    boilerplate = random_text(2, 100)
    texts = [base, *(apply_random_edits(base, seed, 1) for seed in range(2_000))]
    texts += [f"{boilerplate} {random_text(10 + seed, 40)}" for seed in range(2_000)]
    shingle_sets = materialize(
        ranked_sets(make_documents(spark, texts), 3, Fraction(9, 10))
    )
    members = jaccard._assign_groups(
        shingle_sets.filter("size(prefix) > 0"), Fraction(9, 10), spanning=True
    )
    assert members.count() <= 2_001
    assert jaccard._candidate_node_group_pairs(members, Fraction(9, 10)).count() < 2_000


def test_avoids_quadratic_candidates_for_heavily_duplicated_versions(spark):
    texts = make_near_duplicate_versions([40] * 4, copies=4_000)
    shingle_sets = materialize(
        ranked_sets(make_documents(spark, texts), 3, Fraction(9, 10))
    )
    members = jaccard._assign_groups(shingle_sets, Fraction(9, 10), spanning=True)
    assert members.count() == len(set(texts))
    assert jaccard._candidate_node_group_pairs(members, Fraction(9, 10)).count() < 4_000


def test_near_duplicates_with_recurring_edits_share_one_family(spark):
    words = random_text(1, 200).split()
    edit_positions = [
        set(random.Random(seed).sample(range(200), seed % 4)) for seed in range(2_000)
    ]
    texts = [
        " ".join("the" if n in positions else word for n, word in enumerate(words))
        for positions in edit_positions
    ]
    shingle_sets = materialize(
        ranked_sets(make_documents(spark, texts), 3, Fraction(9, 10))
    )
    families = (
        jaccard._assign_groups(shingle_sets, Fraction(9, 10), spanning=True)
        .select("family")
        .distinct()
    )
    (row,) = families.collect()
    assert row.family != jaccard.NO_FAMILY


def test_group_is_pruned_when_token_union_cannot_match():
    membership_bits = np.packbits([[1] * 10 + [0] * 2, [0] * 2 + [1] * 10], axis=1)
    group = TokenGroup(np.arange(12), np.array([70, 71]), membership_bits.tobytes())
    assert group.similar_members(np.arange(9), Fraction(9, 10)).tolist() == [[0, 9, 10]]
    group.bits = None
    assert not len(group.similar_members(np.arange(5, 15), Fraction(9, 10)))


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    a = random_text(1, 100)
    b = random_text(2, 100)
    c = random_text(3, 100)
    rows = [
        *((None, a), (5, f"{a} x"), (5, f"{a} x"), (6, a)),
        *((None, b), (None, f"{b} y")),
        *((5, c), (8, None), (9, ""), (9, "")),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    deduped_rows = drop_near_duplicates(docs).collect()
    assert_extra_columns_preserved(deduped_rows)
    assert deduped_rows[0].__fields__ == docs.columns
    assert_same_rows(
        [(row.doc_id, row.text and row.text[:20]) for row in deduped_rows],
        [(5, a[:20]), (None, b[:20]), (5, c[:20]), (8, None), (9, ""), (9, "")],
    )

    component_rows = jaccard_components(docs).collect()
    assert_extra_columns_preserved(component_rows)
    assert_same_rows(
        [(row.doc_id, row.component_id) for row in component_rows],
        zip(
            [row[0] for row in rows], [5, 5, 5, 5, None, None, 5, 8, 9, 9], strict=True
        ),
    )


def test_empty_input(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)
