"""Parse CSV text into ordered rows of cells.

Spark's CSV reader provides no record numbers and applies one file's header to a whole directory. These files each
have their own header, with banner rows above it and footer rows at the end, so they are split with JVM regexes.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.screening import with_reject_reason

# RFC 4180 with LF or CRLF line endings. All quantifiers are possessive, so long fields cannot overflow the stack.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD_PATTERN = (
    rf"(?>{_UNQUOTED_LINE_PATTERN}|(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_LINE_BREAKS_PATTERN = r"(?:\r?\n)*+"
_BYTE_ORDER_MARK = "\ufeff"

_RECORDS_PER_CHUNK = 1000

# Sheets exported by the school office have two banner rows above the header.
SHEET_HEADER_ROW = 3


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_record_at(text: Column | str, row_no: int) -> Column:
    """Return the cells of a record near the start of the text, such as the header, or null if it is missing."""
    prefix_pattern = rf"\A{_BYTE_ORDER_MARK}?+(?:{_LINE_BREAKS_PATTERN}{_RECORD_PATTERN}){{{row_no - 1}}}+"
    record = F.regexp_extract(
        text, f"{prefix_pattern}{_LINE_BREAKS_PATTERN}({_RECORD_PATTERN})", 1
    )
    return F.get(F.transform(F.array_remove(F.array(record), ""), _fields), 0)


def split_csv_chunks(files_df: DataFrame, footer_rows: int = 0) -> DataFrame:
    """Split each ``csv_text`` into chunks of raw ``records``, numbered by ``part_no``, for parallel parsing.

    A leading byte order mark and empty lines are ignored. The last ``footer_rows`` of each file are dropped.
    """
    text = F.when(
        F.col("csv_text").startswith(_BYTE_ORDER_MARK), F.substr("csv_text", F.lit(2))
    )
    split_df = files_df.withColumn(
        "_all",
        F.regexp_extract_all(
            text.otherwise(F.col("csv_text")), F.lit(_RECORD_PATTERN), 0
        ),
    )
    record_count = F.array_size("_all") - footer_rows
    chunk_size = F.lit(_RECORDS_PER_CHUNK)
    offsets = F.when(
        record_count > 0, F.sequence(F.lit(0), record_count - 1, chunk_size)
    )
    chunks = F.transform(
        offsets,
        lambda offset: F.slice(
            "_all", offset + 1, F.least(record_count - offset, chunk_size)
        ),
    )
    return split_df.select("*", F.posexplode(chunks).alias("part_no", "records")).drop(
        "csv_text", "_all"
    )


def parse_csv_chunks(chunks_df: DataFrame) -> DataFrame:
    """Parse ``split_csv_chunks`` output into records with a 1-based ``row_no`` per file and unquoted ``cells``."""
    records_df = chunks_df.select(
        "*", F.posexplode(F.transform("records", _fields)).alias("row_no", "cells")
    ).drop("records")
    return records_df.withColumn(
        "row_no",
        F.col("part_no").cast("bigint") * _RECORDS_PER_CHUNK + F.col("row_no") + 1,
    )


def parse_csv_records(files_df: DataFrame, footer_rows: int = 0) -> DataFrame:
    """Parse ``csv_text`` into one row per record, with ``row_no``, ``cells`` and the other input columns."""
    return parse_csv_chunks(split_csv_chunks(files_df, footer_rows)).drop("part_no")


def validate_sheet_headers(
    files_df: DataFrame, allowed_widths: Collection[int]
) -> DataFrame:
    """Add a reject reason to sheets whose header is missing or whose column count is not in ``allowed_widths``."""
    width = F.array_size(parse_record_at("csv_text", SHEET_HEADER_ROW))
    return with_reject_reason(
        files_df, {"width": ~width.isin(*allowed_widths).eqNullSafe(True)}
    )


def parse_sheet_records(sheets_df: DataFrame, footer_rows: int = 0) -> DataFrame:
    """Parse the records between the header and the footer of each exported sheet."""
    return parse_csv_records(sheets_df, footer_rows).filter(
        F.col("row_no") > SHEET_HEADER_ROW
    )
