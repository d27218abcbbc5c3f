"""Append fee sheets of any layout to a single typed table, matching columns by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from chalkline.functions.cells import map_cells_by_header, find_header_positions
from chalkline.functions.dates import parse_date
from chalkline.functions.numbers import MONEY_TYPE, parse_integer, parse_number
from chalkline.operators.columns import with_columns_no_pushdown, with_defaults
from chalkline.operators.joins import anti_join
from chalkline.operators.layout import drop_footer_rows
from chalkline.operators.screening import (
    filter_valid,
    filter_rejected,
    with_reject_reason,
)
from chalkline.records import Records
from chalkline.records.fees import FOOTER_ROWS, MONEY_COLUMNS
from chalkline.session import ConcurrentActions
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.csv_records import (
    SHEET_HEADER_ROW,
    parse_record_at,
    parse_sheet_records,
)
from chalkline.sources.layouts import FEE_SHEET_COLUMNS

SOURCE_KEY = ["source_table", "source_id"]
FEE_ARCHIVE = TableSpec("fee_archive", key=[*SOURCE_KEY, "row_no"])

_AMOUNTS_SCHEMA = ", ".join(f"{name} {MONEY_TYPE}" for name in MONEY_COLUMNS)
ARCHIVE_SCHEMA = (
    f"adm_no string, student_name string, fb_no string, {_AMOUNTS_SCHEMA}, "
    "class_no bigint, payment_status string, concession_type string, staff_name string"
)

_LINEAGE_SCHEMA = "source_table string, source_id bigint, row_no bigint, school_id bigint, academic_year string"
_TYPE_PARSERS = {
    DecimalType: parse_number,
    IntegralType: parse_integer,
    DateType: parse_date,
}


def _read(field: StructField) -> Column:
    parser = next(
        (
            parser
            for type_cls, parser in _TYPE_PARSERS.items()
            if isinstance(field.dataType, type_cls)
        ),
        F.col,
    )
    return parser(field.name).try_cast(field.dataType)


def _find_column_positions(headers: Column | str, schema: StructType) -> Column:
    return find_header_positions(headers, schema.names, "any_separators")


def _validate_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Map ``cells`` to named columns using ``positions``, and add a reject reason to rows with a blank key or name."""
    mapped = df.withColumns(map_cells_by_header(schema.names))
    projected = mapped.select(
        *StructType.fromDDL(_LINEAGE_SCHEMA).names, *schema.names, "positions"
    )
    return with_reject_reason(
        projected,
        {"blank key": F.isnull("adm_no"), "blank name": F.isnull("student_name")},
    )


def _cast_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each cell to its column's type, and count the missing columns and unparseable cells in each row."""
    parsed = with_columns_no_pushdown(
        df, {"values": F.struct(*(_read(field).alias(field.name) for field in schema))}
    )
    parse_failures = (
        (F.isnotnull(name) & F.col("values")[name].isNull()).cast("int")
        for name in schema.names
    )
    missing_count = len(schema) - F.size(F.array_remove("positions", -1))
    with_counts = parsed.withColumns(
        {"n_missing": missing_count, "n_unreadable": sum(parse_failures, F.lit(0))}
    )
    return with_counts.drop(*schema.names).select("*", "values.*")


def _build_column_report(sources: DataFrame, schema: StructType) -> DataFrame:
    missing = F.filter(
        F.lit(schema.names), lambda _, index: F.get("positions", index) < 0
    )
    dropped = F.filter(
        "headers", lambda _, index: ~F.array_contains("positions", index)
    )
    return sources.select(
        *SOURCE_KEY, missing.alias("missing_columns"), dropped.alias("dropped_columns")
    )


def _lineage_columns(table: str, id_column: str) -> Mapping[str, Column]:
    return {"source_table": F.lit(table), "source_id": F.col(id_column)}


def conform_fee_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    columns: str = ARCHIVE_SCHEMA,
    defaults: dict | None = None,
) -> DataFrame:
    """Append the landed fee sheets and the older CSV exports to ``fee_archive``, and return the full table.

    ``columns`` is the target schema as DDL and must include ``adm_no`` and ``student_name``. Each column maps to
    the first source column with the same name, ignoring case, spaces and separators. Missing columns and blank or
    unparseable cells are filled from ``defaults``, falling back to 0 for decimals and null otherwise. Sources that
    are already in the table are skipped. The rejects list each source's missing and dropped ``columns``, the
    ``rows`` without a key or name, and the ``files`` without a header.
    """
    records = Records(spark, input_dir, strict=True)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(FEE_ARCHIVE)
    data_schema = StructType.fromDDL(columns)
    decimal_defaults = {
        field.name: 0
        for field in data_schema
        if isinstance(field.dataType, DecimalType)
    }
    table_schema = StructType.fromDDL(
        f"{_LINEAGE_SCHEMA}, {columns}, n_missing int, n_unreadable int"
    )
    table.create_if_absent(
        with_defaults(table_schema, decimal_defaults | (defaults or {}))
    )

    # All landed sheets share the same header, so compute their column positions once.
    (landed_positions,) = (
        spark.range(1)
        .select(_find_column_positions(F.lit(FEE_SHEET_COLUMNS), data_schema))
        .first()
    )
    header_columns = {
        "headers": F.lit(FEE_SHEET_COLUMNS),
        "positions": F.lit(landed_positions),
    }
    landed = records.landing.cleaned("fee_sheet_rows").withColumns(
        _lineage_columns("fee_sheet_rows", "sheet_id")
    )
    landed_rows = drop_footer_rows(landed, "sheet_id", FOOTER_ROWS).withColumn(
        "cells", F.array(*FEE_SHEET_COLUMNS)
    )

    files = records.csv_files("fee_sheet").withColumns(
        _lineage_columns("csv_files", "file_id")
    )
    files = with_columns_no_pushdown(
        files, {"headers": parse_record_at("csv_text", SHEET_HEADER_ROW)}
    )
    files = with_reject_reason(
        files.withColumn("positions", _find_column_positions("headers", data_schema)),
        {"no header": F.isnull("headers")},
    )

    sources = (
        landed.select(*SOURCE_KEY)
        .distinct()
        .withColumns(header_columns)
        .union(filter_valid(files).select(*SOURCE_KEY, *header_columns))
    )
    batches = [
        _validate_rows(landed_rows.withColumns(header_columns), data_schema),
        _validate_rows(
            parse_sheet_records(filter_valid(files), FOOTER_ROWS), data_schema
        ),
    ]
    rejects = {
        "columns": _build_column_report(sources, data_schema),
        "files": filter_rejected(files).drop("csv_text", *header_columns),
        "rows": filter_rejected(DataFrame.union(*batches)).drop("positions"),
    }
    with ConcurrentActions(spark) as background:
        for name, rows in rejects.items():
            background.start(
                warehouse.rejects(f"{FEE_ARCHIVE.name}/{name}").replace, rows
            )
        for batch in batches:
            table.append(
                anti_join(
                    _cast_cells(filter_valid(batch), data_schema),
                    table.read(),
                    SOURCE_KEY,
                )
            )
    return table.read()
