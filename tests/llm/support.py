"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tests.support import SQL_TYPES, assert_same_rows

_SYLLABLES = (
    "an be ción do er fi ga hé in ka lo mü na os pe ra sch ti un ve 文 ß".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences that share no long substring with those from another seed."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).rstrip()


# Nulls, blanks, a very long text, a duplicate row, a duplicate id and min/max ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, generate_text(9004, 40)),
    (None, None),
    (9005, generate_text(9005, 30_000)),
    (9006, generate_text(9006, 50)),
    (9006, generate_text(9006, 50)),
    (9007, generate_text(9007, 30)),
    (9007, generate_text(9008, 35)),
    (-(2**63), "Ünïcode 🙂 text"),
    (2**63 - 1, "last"),
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with several partitions. Using Arrow avoids running a Python task on every scan."""
    struct_array = pa.array(list(rows), to_arrow_type(StructType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array)).coalesce(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a documents DataFrame, adding constant string ``extra_columns`` to test column name collisions."""
    df = make_df(spark, rows, "doc_id long, text string")
    return df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, label int")


def held_out_confusion_matrix(
    spark: SparkSession, scores_df: DataFrame, sf_dir: str, label_col: str
) -> dict[tuple[int, int], int]:
    """Count held-out documents by true and predicted label."""
    labeled_df = scores_df.where("held_out").join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    counts = {(label, predicted): 0 for label in (0, 1) for predicted in (0, 1)}
    return counts | {
        (label, predicted): n
        for label, predicted, n in labeled_df.groupBy(label_col, "predicted")
        .count()
        .collect()
    }


def assert_matches_corpus_sql(df: DataFrame, sf_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sf_dir}/{name}.parquet'")
        expected = connection.sql(query)
        expected_types = [
            SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect(), expected.fetchall())
