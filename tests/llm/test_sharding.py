"""Tests for Hilbert curve indexing, shard balancing and file pruning."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from georec.llm import queries
from georec.llm.sharding import hilbert_index, write_shards
from georec.plans.lineage import new_checkpoint_path
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, run_duckdb_query, table


def write_hilbert_shards(docs, dimensions, num_shards, **options):
    return write_shards(
        docs,
        new_checkpoint_path(docs.sparkSession, "test"),
        dimensions,
        num_shards,
        **options,
    )


def assert_balanced_shards(rows, sizes, num_shards):
    ordered = sorted(
        zip(rows, sizes, strict=True), key=lambda pair: (pair[0].shard, pair[0].slot)
    )
    assert all(a.curve_index <= b.curve_index for (a, _), (b, _) in pairwise(ordered))
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for row, size in ordered:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert shard_sizes == pytest.approx(
        [sum(sizes) / num_shards] * num_shards, abs=max(sizes)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = [f"x{i}" for i in range(dimensions)]
    points = product(range(2**bits), repeat=dimensions)
    grid = table(spark, ", ".join(f"{column} int" for column in columns), points)
    curve = grid.withColumns(
        {"point": F.array(*columns), "step": hilbert_index(columns, bits)}
    )
    rows = curve.orderBy("step").collect()
    assert [row.step for row in rows] == list(range(2 ** (bits * dimensions)))
    for a, b in pairwise(rows):
        assert sum(abs(x - y) for x, y in zip(a.point, b.point, strict=True)) == 1


def test_filter_on_any_dimension_prunes_most_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.expovariate(1), f"site{rng.randrange(500):03}") for _ in range(6_400)]
    pages = table(spark, "age double, site string", rows)
    result = write_shards(
        pages, f"{tmp_path}/shards", ["age", "site"], 4, F.lit(1), 6, 100
    )
    assert_balanced_shards(result.collect(), [1] * 6_400, 4)

    files = [
        pq.read_table(file).to_pydict() for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert [len(file["age"]) for file in files] == [100] * 64
    for column, value in (("age", 0.3), ("site", "site321")):
        assert (
            sum(min(file[column]) <= value <= max(file[column]) for file in files) <= 16
        )


def test_sharding_handles_nulls_duplicates_and_skew(spark):
    rows = [(n, "x" * (n % 7), None, "hot") for n in range(500)]
    rows += [(None, None, None, None)] * 3 + [
        (1, "é" * 100, "de", "a"),
        (2, "b", "en", None),
    ] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "slot", "_metadata"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = write_hilbert_shards(docs, ["lang", "source"], 4, bits=3).collect()
    assert_extra_columns_preserved(result)
    assert_balanced_shards(
        result, [len((row.text or "").encode()) + 1 for row in result], 4
    )

    rerun = write_hilbert_shards(
        docs.repartition(3, "text"), ["lang", "source"], 4, bits=3
    )
    assignments = [(row.doc_id, row.shard, row.slot) for row in result]
    assert len(assignments) == len(rows)
    assert_same_rows(rerun.select("doc_id", "shard", "slot"), assignments)


def test_sharding_handles_oversized_document_and_empty_input(spark):
    result = write_hilbert_shards(
        make_documents(spark, ["a", "b" * 10**6, "c"]), ["doc_id"], 8
    ).collect()
    assert sorted((row.doc_id, row.shard) for row in result) == [(0, 0), (1, 4), (2, 7)]
    assert (
        write_hilbert_shards(
            make_documents(spark, []), ["lang", "source", "text"], 8
        ).collect()
        == []
    )


def test_sharding_handles_constant_dimensions(spark):
    result = write_hilbert_shards(
        make_documents(spark, "aaaa"), ["lang", "source", "text"], 2
    ).collect()
    assert_balanced_shards(result, [2] * 4, 2)


def test_single_shard_is_sorted_by_curve_index(spark):
    docs = documents(spark, [(n * 37 % 101, "a") for n in range(101)])
    assert_balanced_shards(
        write_hilbert_shards(docs, ["doc_id"], 1).collect(), [2] * 101, 1
    )


def test_curve_shards_query_balances_by_byte_size(spark, data_dir):
    result = queries.curve_shards(spark, data_dir).collect()
    texts = run_duckdb_query("SELECT doc_id, encode(text) FROM documents", data_dir)
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in result
        ],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts
        ],
    )
    assert_balanced_shards(result, [row.size for row in result], 8)
