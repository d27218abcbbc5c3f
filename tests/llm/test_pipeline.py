from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows

CONFLICTING_COLUMNS = [
    "row",
    "key",
    "toxicity",
    "n_clauses",
    "fingerprint",
    "kept_text",
    "n_hit",
    "length",
    "results",
    "a.b",
]


def write_tables(spark, data_dir, rows, benchmark_rows=()) -> list[str]:
    docs_df = make_documents_df(spark, rows, CONFLICTING_COLUMNS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(
        list(benchmark_rows), "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return docs_df.dtypes


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    passage = generate_text(50, 60)
    benchmark_text = generate_text(51, 14)
    texts = {
        # The insult is synthetic test data.
        1: generate_text(1, 300) + ". You idiot!",
        2: generate_text(1, 300),
        3: generate_text(3, 2000),
        4: generate_text(3, 2000) + " ka",
        5: f"{generate_text(5, 200)}<{passage}>",
        6: f"{generate_text(6, 200)}[{passage}]",
        7: passage,
        8: f"{generate_text(8, 100)} {benchmark_text}",
    }
    input_dtypes = write_tables(
        spark, tmp_path, [*texts.items(), *EDGE_CASE_ROWS], [(1, benchmark_text)]
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_dtypes for stage_df in stage_dfs)
    ids_by_stage = [
        {row.doc_id for row in stage_df.collect()} & texts.keys()
        for stage_df in stage_dfs
    ]
    assert ids_by_stage == [
        {2, 3, 4, 5, 6, 7, 8},
        {2, 3, 5, 6, 7, 8},
        {2, 3, 5, 6, 8},
        {2, 3, 5, 6},
    ]

    retained_rows = {(n, texts[n]) for n in (2, 3, 5)} | {
        (6, f"{generate_text(6, 200)}[]"),
        (9001, None),
    }
    retained_rows |= {row for row in EDGE_CASE_ROWS if row[1] and row[1].strip()}
    expected = [
        (doc_id, text, *["mine"] * len(CONFLICTING_COLUMNS), text and len(text))
        for doc_id, text in retained_rows
    ]
    assert_same_rows(stage_dfs[-1].collect(), expected)
    assert collect_rows(packed_df.filter("piece = 0"), "doc_id") == collect_rows(
        stage_dfs[-1], "doc_id"
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()
        == packed_df.count()
    )


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
