"""Turn raw documents into packed training sequences: toxicity filtering, deduplication, decontamination, packing.

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve their input columns, including extra ones. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm import queries
from chalkline.llm.decontamination import decontaminate
from chalkline.llm.frames import read_table, unwrap_rows, wrap_rows
from chalkline.llm.packing import pack_chunks
from chalkline.llm.repeats import remove_duplicate_substrings
from chalkline.llm.simhash import drop_near_duplicates
from chalkline.llm.toxicity import score_toxicity
from chalkline.session import build_session
from chalkline.storage import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    scored_df = score_toxicity(
        wrap_rows(docs, "doc_id", "text"), queries.train_toxicity_model(spark, sf_dir)
    )
    return unwrap_rows(
        scored_df.filter(
            (F.col("toxicity") < queries.TOXIC_FROM) | (F.col("n_clauses") == 0)
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_DISTANCE
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings after their first occurrence, recompute ``n_chars`` and drop documents left empty.

    Rows with null or empty input text, or with a null id, pass through unchanged.
    """
    deduped_df = remove_duplicate_substrings(
        wrap_rows(docs, "doc_id", "text"), queries.MIN_REPEAT_BYTES
    )
    is_unchanged = F.size("removed_spans") == 0
    column_updates = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("kept_text"))
    return unwrap_rows(
        deduped_df.filter(is_unchanged | (F.length("kept_bytes") > 0)), **column_updates
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_NGRAM_SIZE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its sequence id, offset and token ids. Null or empty text yields only EOS."""
    packed_df = pack_chunks(queries.build_token_chunks(docs), queries.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_root / name).exists():
            with (output_root / name).drafted() as staging_path:
                stage(spark, docs, sf_dir).write.parquet(str(staging_path))
        docs = spark.read.parquet(str(output_root / name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
