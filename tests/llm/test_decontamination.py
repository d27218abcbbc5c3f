from __future__ import annotations

import zlib

import pytest

from chalkline.llm.decontamination import decontaminate, find_contamination
from chalkline.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (9, "three four five"),
    (9, "Éa b"),
    (3, "?!"),
    (4, None),
    (None, "stray"),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 25])
def test_finds_ngram_matches_regardless_of_broadcast_size(spark, broadcast_bytes):
    rows = [
        (1, "zero ONE_two,three\nfour five six"),
        (2, "one two three"),
        (3, "four five"),
        (4, "éa b, Éa B stray"),
        (5, generate_text(5, 30_000) + " two three four five"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows).coalesce(1),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        4,
        broadcast_bytes,
    )
    assert collect_rows(
        result_df, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    ) == [
        (1, 7, 5, [(1, 6)], ["10", "9"]),
        (2, 3, 0, [], []),
        (3, 2, 0, [], []),
        (4, 5, 3, [(2, 5)], ["9"]),
        (5, 30_004, 4, [(30_000, 30_004)], ["10", "9"]),
    ]


def test_hash_collision_is_not_a_match(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    docs_df = make_documents_df(spark, [(1, "a plumless day"), (2, "a buckeroo day")])
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, "a buckeroo")])
    )
    assert collect_rows(result_df, "doc_id", "n_hit") == [(1, 0), (2, 2)]
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_contaminated_documents_or_spans_and_keeps_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, "Ä: three, four five! Ö")],
        ["n_hit", "hit_spans", "row", "kept_text"],
    )
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS * 2)

    assert_same_rows(
        decontaminate(docs_df, benchmark_df).collect(),
        [(*row, *["mine"] * 4) for row in EDGE_CASE_ROWS],
    )
    spans_removed_df = decontaminate(docs_df, benchmark_df, whole_documents=False)
    assert spans_removed_df.columns == docs_df.columns
    assert_same_rows(
        spans_removed_df.select("doc_id", "text").collect(),
        [*EDGE_CASE_ROWS, (1, "Ä: ! Ö")],
    )
    assert (
        find_contamination(docs_df, benchmark_df)
        .filter("n_hit = 0 AND n_words = 0")
        .count()
        == 4
    )


def test_handles_empty_tables(spark):
    assert decontaminate(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_benchmark_contamination_matches_reference_sql(spark, medium):
    assert_matches_corpus_sql(
        benchmark_contamination(spark, medium), medium, BENCHMARK_CONTAMINATION_SQL
    )
