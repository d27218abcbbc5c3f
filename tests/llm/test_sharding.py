from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chalkline.llm.queries import hilbert_shards
from chalkline.llm.sharding import hilbert_index, shard_by_hilbert_curve, write_shards
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows


def assert_balanced_and_gapless(rows: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert set(np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_filter_on_either_dimension_can_skip_most_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.expovariate(1), f"site{rng.randrange(200):03}")
        for doc_id in range(6400)
    ]
    df = spark.createDataFrame(rows, "doc_id long, size double, source string")
    write_shards(
        shard_by_hilbert_curve(df, ["size", "source"], 64, ["doc_id"]),
        str(tmp_path / "shards"),
    )

    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(row_group.num_rows for row_group in row_groups) == len(rows)
    for column_index, value in ((1, 0.55), (2, "site160")):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            <= len(row_groups) / 4
        )


def test_handles_edge_case_rows_skewed_cell_and_conflicting_columns(
    spark, many_partitions
):
    rows = [*EDGE_CASE_ROWS, *((doc_id, "the same") for doc_id in range(60))]
    docs_df = make_documents_df(
        spark, rows, ["shard", "row", "number", "tie_0", "value", "_range"]
    )
    dimensions = [
        "text",
        F.length("text"),
        F.lit(None).cast("string"),
        F.lit(float("nan")),
    ]

    actual = shard_by_hilbert_curve(docs_df, dimensions, 7, ["doc_id"]).collect()

    assert_balanced_and_gapless(actual, 7)
    assert_same_rows(
        [(row.doc_id, row.text, row.number) for row in actual],
        [(*row, "mine") for row in rows],
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    actual = shard_by_hilbert_curve(
        make_documents_df(spark, EDGE_CASE_ROWS[:count]), ["text"], 40, ["doc_id"]
    ).collect()
    assert len(actual) == count
    assert_balanced_and_gapless(actual, 40)


def test_corpus_sharding_preserves_all_documents(spark, medium):
    actual = hilbert_shards(spark, medium).collect()
    docs = pq.read_table(f"{medium}/documents.parquet").to_pylist()
    assert {row.doc_id: row.size for row in actual} == {
        doc["doc_id"]: len(doc["text"].encode()) + 16 for doc in docs
    }
    assert_balanced_and_gapless(actual, 40)
