"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from chalkline.llm.arrays import unpack_binary_array, is_run_start
from chalkline.session import supplied_settings
from chalkline.storage import set_down

_ANALYSIS_BATCH_BYTES = 1 << 20
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python is held off-heap three times: as Arrow vectors, serialised, and in the worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared scratch storage and immediately clean up the upstream shuffle files."""
    with supplied_settings(rows.sparkSession, _CHECKPOINT_CONF):
        return set_down(rows)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows that share an id."""
    return F.xxhash64(text_bytes())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def wrap_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``columns``, so temporary columns cannot collide with its fields."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Flatten the ``row`` struct back into columns, adding or replacing the fields named in ``overrides``."""
    row = reduce(
        lambda struct, override: struct.withField(*override),
        overrides.items(),
        F.col("row"),
    )
    return rows.select(row.alias("row")).select("row.*")


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array into slices of about ``target_bytes`` each. Individual texts are never split."""
    offsets = unpack_binary_array(texts)[1]
    starts = np.flatnonzero(is_run_start(offsets[:-1] // target_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def _release_memory() -> None:
    """Return freed memory to the OS, since Python workers are reused across tasks and later stages need it."""
    pa.default_memory_pool().release_unused()
    if hasattr(ctypes.pythonapi, "malloc_trim"):
        ctypes.pythonapi.malloc_trim(0)


def map_batches(
    rows: DataFrame,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: DataType | str,
) -> DataFrame:
    """Apply a memory-intensive ``func`` with ``mapInArrow`` and release the worker's unused memory afterwards."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return rows.mapInArrow(run_and_release, schema)


def with_text_analysis(
    docs: DataFrame,
    analyse: Callable[..., Iterable[tuple]],
    output_ddl: str,
    *extra_columns: Column,
    text: Column | None = None,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing any with the same names, without a shuffle.

    ``analyse`` receives an Arrow array of texts as bytes, plus one array for each of ``extra_columns``, and yields
    one tuple per text.
    """
    schema = StructType.fromDDL(output_ddl)
    row_type = to_arrow_type(schema)

    def analyse_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(arrays[0], _ANALYSIS_BATCH_BYTES):
                yield pa.array(
                    list(analyse(*(array[row_slice] for array in arrays))), row_type
                )
        _release_memory()

    analysis = F.arrow_udf(analyse_batches, schema)(
        text_bytes() if text is None else text, *extra_columns
    )
    name = unique_column_name(docs, "results")
    # The explode blocks predicate pushdown, which would evaluate the UDF again for downstream filters.
    return (
        docs.withColumn(name, F.explode(F.array(analysis)))
        .drop(*schema.names)
        .select("*", f"{name}.*")
        .drop(name)
    )
