"""The folder of landed tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import to_local_epoch_seconds
from chalkline.functions.text import clean_string_columns
from chalkline.sources.documents import register_pickle_by_value
from chalkline.sources.layouts import SCHEMAS, get_schema_ddl
from chalkline.storage import SharedPath

register_pickle_by_value(__name__)

# These columns hold entire documents, which are cleaned cell by cell after parsing.
_DOCUMENT_COLUMNS = ("csv_text", "html")

SMALL_DIMENSION_BYTES = 1 << 20


class SchemaMismatchError(ValueError):
    """Raised when a landing table does not match its declared schema."""


def clean_landed(rows: DataFrame) -> DataFrame:
    """Trim the string columns of a landing table and convert blanks to null."""
    return clean_string_columns(rows, skip=_DOCUMENT_COLUMNS)


def _describe_schema_errors(
    expected_schema: dict[str, str], is_string: dict[str, bool]
) -> str:
    """Describe schema mismatches, or return an empty string. ``is_string`` has a flag for each actual column."""
    errors = {
        "missing": [name for name in expected_schema if name not in is_string],
        "unexpected": [name for name in is_string if name not in expected_schema],
        "not text": [
            name
            for name in is_string
            if expected_schema.get(name) == "string" and not is_string[name]
        ],
    }
    return "; ".join(
        f"{error_type}: {', '.join(columns)}"
        for error_type, columns in errors.items()
        if columns
    )


def _find_file_schema_errors(
    folder: SharedPath, expected_schema: dict[str, str]
) -> str:
    """Return the schema errors of one invalid file under ``folder``, if any. Tasks read only the Parquet footers."""

    def validate_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            filesystem, path = arrow_files.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            file_schema = pq.read_metadata(path, filesystem=filesystem).schema
            string_columns = {
                column.path
                for column in file_schema
                if column.logical_type.type == "STRING"
            }
            partition_columns = {
                name: True
                for name in re.findall(r"/(\w+)=", path)
                if name in expected_schema
            }
            file_columns = {
                name: name in string_columns
                for name in file_schema.to_arrow_schema().names
            }
            if errors := _describe_schema_errors(
                expected_schema, partition_columns | file_columns
            ):
                yield pa.record_batch({"faults": [f"{errors}; in {path}"]})
                return

    paths_df = (
        folder.spark.read.format("binaryFile")
        .load(str(folder))
        .select("_metadata.file_path")
    )
    return (
        paths_df.mapInArrow(validate_footers, "faults string")
        .agg(F.min("faults"))
        .first()[0]
        or ""
    )


class LandingReader:
    """Reads landed tables with their declared layouts.

    With ``strict``, the columns of every file are first compared with the layout, as every load does.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.spark = spark
        self.folder = folder
        self._unchecked = set(SCHEMAS) if strict else set()

    def path(self, table: str) -> SharedPath:
        """Return the path of a landing table."""
        return SharedPath(self.spark, f"{self.folder}/{table}.parquet")

    def raw(self, table: str) -> DataFrame:
        """Read a table without cleaning it."""
        if table in self._unchecked:
            self.check_layout(table)
            self._unchecked.discard(table)
        return self.spark.read.schema(get_schema_ddl(table)).parquet(
            str(self.path(table))
        )

    def cleaned(self, table: str) -> DataFrame:
        """Read a table with strings trimmed and blanks converted to null."""
        return clean_landed(self.raw(table))

    def dimension(self, table: str) -> DataFrame:
        """Read a cleaned dimension table, adding a broadcast hint only if its size on disk is small."""
        df = self.cleaned(table)
        return (
            F.broadcast(df.coalesce(1))
            if self.path(table).size() <= SMALL_DIMENSION_BYTES
            else df
        )

    def check_layout(self, table: str) -> None:
        """Raise ``SchemaMismatchError`` if any file has a missing column, an extra one, or a mistyped string column."""
        path = self.path(table)
        if path.exists() and path.is_folder():
            errors = _find_file_schema_errors(path, SCHEMAS[table])
        else:
            actual_dtypes = self.spark.read.parquet(str(path)).dtypes
            errors = _describe_schema_errors(
                SCHEMAS[table],
                {name: dtype == "string" for name, dtype in actual_dtypes},
            )
        if errors:
            raise SchemaMismatchError(
                f"{table} differs from its declared layout ({errors})"
            )


def delivery_batch_number(rows: DataFrame, num_batches: int) -> Column:
    """Return a 0-based batch number that splits a landing table by ``landed_at`` into roughly equal batches."""
    landed_seconds = to_local_epoch_seconds("landed_at")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        rows.agg(F.percentile_approx(landed_seconds, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sum(
        ((landed_seconds > boundary).cast("int") for boundary in boundaries or ()),
        F.lit(0),
    )
