"""Executor-side parsing of document formats that Spark has no reader for."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum number of documents whose parsed rows are held as Python objects at once.
_DOCUMENTS_PER_BATCH = 32


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def explode_documents(
    documents_df: DataFrame,
    content_column: str,
    parser: Callable[[Any], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Replace each document's ``content_column`` with the rows returned by ``parser``, typed by ``schema_ddl``.

    Predicate pushdown and column pruning do not apply across this step, so filter and select beforehand.
    """
    parsed_schema = StructType.fromDDL(schema_ddl)
    output_schema = StructType(
        [*documents_df.drop(content_column).schema, *parsed_schema]
    )
    column_names = output_schema.fieldNames()
    row_type = to_arrow_type(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
                chunk = batch.slice(offset, _DOCUMENTS_PER_BATCH)
                indexed_rows = [
                    (i, row)
                    for i, doc in enumerate(chunk[content_column])
                    for row in parser(doc.as_py())
                ]
                if indexed_rows:
                    doc_indices, rows = zip(*indexed_rows)
                    metadata = chunk.drop_columns(content_column).take(
                        list(doc_indices)
                    )
                    yield pa.RecordBatch.from_arrays(
                        [*metadata.columns, *pa.array(rows, row_type).flatten()],
                        column_names,
                    )

    return documents_df.mapInArrow(parse_batches, output_schema)
