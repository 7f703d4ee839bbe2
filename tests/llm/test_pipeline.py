"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import corpus_pipeline
from georec.plans.lineage import materialize
from tests.llm.corpora import (
    documents,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_packs


def ids_after_each_stage(spark, docs):
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage[name] = sorted((row.doc_id for row in docs.collect()), key=str)
    return ids_by_stage


def test_each_stage_drops_expected_documents(spark):
    def make_text(n):
        return random_text(n, 100, ("abcdefgh", "stuvwxyz")[n % 2])

    clean = [
        (n, make_text(n), ("aa", "zz")[n % 2], "big" if n > 9 else "small")
        for n in range(100)
    ]
    clean += [
        (None, make_text(200), None, None),
        (201, f"{make_text(201)} " * 3, "zz", "big"),
    ]
    no_language = [(300, None, "aa"), (301, "", "aa"), (302, "1 2 3", "aa")]
    exact_duplicates = [clean[4], (400, make_text(2).replace(" ", "\n"), "aa", "big")]
    near_duplicates = [
        (500, f"{make_text(6)} abc", "aa", "big"),
        (501, make_text(6).upper(), "aa", "small"),
    ]
    docs = documents(spark, clean + no_language + exact_duplicates + near_duplicates)
    conflicting_names = (
        "score",
        "lang_pred",
        "kept",
        "keep_id",
        "component_id",
        "draw",
        "epoch",
        "cluster",
    )
    ids_by_stage = ids_after_each_stage(
        spark, with_conflicting_columns(docs, *conflicting_names)
    )

    def get_sorted_ids(rows):
        return sorted((row[0] for row in rows), key=str)

    assert ids_by_stage["language_id"] == get_sorted_ids(
        clean + exact_duplicates + near_duplicates
    )
    assert ids_by_stage["exact_dedup"] == get_sorted_ids(clean + near_duplicates)
    assert ids_by_stage["near_dedup"] == get_sorted_ids(clean)
    assert ids_by_stage["mixing"].count(0) > 1
    assert len(set(ids_by_stage["mixing"])) < len(clean)
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_input(spark):
    assert not any(ids_after_each_stage(spark, make_documents(spark, [])).values())


def test_end_to_end_run_produces_valid_packs(spark, data_dir):
    assert assert_valid_packs(corpus_pipeline.run(spark, data_dir).collect(), 1024)
