"""Landing folders: documents lying as files, named ``school_id=7/academic_year=2025-26/<id>-<name>``.

The id sets the source order. A file without one gets a stable id made from its path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import clean_text
from chalkline.sources.documents import register_pickle_by_value
from chalkline.storage import SharedPath

register_pickle_by_value(__name__)

# File names too long for one path segment are split into several, joined by this separator.
_SEGMENT_LENGTH = 200
_SEGMENT_SEPARATOR = "/+"


def _relative_path(document: dict) -> str:
    encoded_name = quote(document["file_name"] or "", safe=" ()")
    end_offsets = range(len(encoded_name), 0, -_SEGMENT_LENGTH)
    segments = [
        encoded_name[max(end - _SEGMENT_LENGTH, 0) : end]
        for end in reversed(end_offsets)
    ]
    year = quote(document["academic_year"] or "", safe="")
    return f"school_id={document['school_id']}/academic_year={year}/{document['file_id']}-{_SEGMENT_SEPARATOR.join(segments)}"


def write_landing_files(
    documents_df: DataFrame, folder: SharedPath, id_column: str, content_column: str
) -> int:
    """Write each document to a file in a landing folder from the executors, and return the file count.

    Each file is written atomically, and task retries are idempotent.
    """
    uri = folder.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_files.FileSystem.from_uri(uri)
        for batch in batches:
            for document in batch.to_pylist():
                path = f"{root}/{_relative_path(document)}"
                parent_dir = path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(document["content"] or b"")
                filesystem.move(temp_path, path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    files_df = documents_df.select(
        F.col(id_column).alias("file_id"),
        "school_id",
        "academic_year",
        "file_name",
        F.col(content_column).cast("binary").alias("content"),
    )
    file_count = (
        files_df.mapInArrow(write_batches, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )
    (folder / "_SUCCESS").write_text("")
    return file_count


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_files(spark: SparkSession, folder: str | None, pattern: str) -> DataFrame:
    """Read the non-empty files in a landing folder whose names match the glob ``pattern``.

    Columns: ``file_id``, ``school_id``, ``academic_year``, ``file_name``, ``landed_at`` and the binary
    ``content``. A file outside a ``school_id=<number>`` directory fails the job. If no ``folder`` is given,
    the result is empty.
    """
    folders = [folder] if folder else []
    files_df = spark.read.format("binaryFile").load(
        folders, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    path = F.replace("path", F.lit(_SEGMENT_SEPARATOR))

    def extract_from_path(regex: str) -> Column:
        return F.nullif(F.regexp_extract(path, regex, 1), F.lit(""))

    path_hash = F.shiftrightunsigned(
        F.xxhash64(F.substring_index(path, "/school_id=", -1)), 1
    )
    missing_school_error = F.raise_error(
        F.concat(F.lit("not in a school_id=<number> folder: "), F.col("path"))
    )
    return files_df.select(
        F.coalesce(
            extract_from_path(r"/(-?\d+)-[^/]*$").try_cast("bigint"), path_hash
        ).alias("file_id"),
        F.coalesce(
            extract_from_path(r"/school_id=(-?\d+)/").try_cast("bigint"),
            missing_school_error,
        ).alias("school_id"),
        clean_text(_url_decode(extract_from_path(r"/academic_year=([^/]*)/"))).alias(
            "academic_year"
        ),
        _url_decode(extract_from_path(r"/(?:-?\d+-)?([^/]*)$")).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def _read_text_files(
    spark: SparkSession, folder: str | None, pattern: str, text_column: str
) -> DataFrame:
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return (
        read_files(spark, folder, pattern).withColumn(text_column, text).drop("content")
    )


def read_csv_files(
    spark: SparkSession, folder: str | None, pattern: str = "*.csv"
) -> DataFrame:
    """Read UTF-8 CSV files from a landing folder, with each file's content in ``csv_text``."""
    return _read_text_files(spark, folder, pattern, "csv_text")


def read_html_files(
    spark: SparkSession, folder: str | None, pattern: str = "*.html"
) -> DataFrame:
    """Read saved report pages from a landing folder, with ``page_id`` and ``html`` columns."""
    return _read_text_files(spark, folder, pattern, "html").withColumnRenamed(
        "file_id", "page_id"
    )


def read_workbook_files(
    spark: SparkSession, folder: str | None, pattern: str = "*.xlsx"
) -> DataFrame:
    """Read workbooks from a landing folder, with ``workbook_id`` and ``xlsx`` columns."""
    return read_files(spark, folder, pattern).withColumnsRenamed(
        {"file_id": "workbook_id", "content": "xlsx"}
    )
