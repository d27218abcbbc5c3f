"""Helpers for adding columns and conforming DataFrames to a schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_DEFAULT_METADATA_KEY = "default"


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown from downstream filters and joins.

    Catalyst pushes a filter below a projection by inlining the expressions, so they would be evaluated once per
    reference. It does not push past a generator, and a single-row generator has negligible overhead.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def with_defaults(schema: StructType, defaults: Mapping[str, Any]) -> StructType:
    """Add column defaults to the schema metadata, which is stored with the table and used by ``conform_to_schema``."""
    metadata = {
        name: {_DEFAULT_METADATA_KEY: str(value)}
        for name, value in defaults.items()
        if value is not None
    }
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata.get(field.name))
            for field in schema
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, dropping any extra columns.

    Missing columns, nulls and values that fail to cast become the column's default, or null if it has none.
    """
    if df.schema.simpleString() == schema.simpleString() and not any(
        _DEFAULT_METADATA_KEY in field.metadata for field in schema
    ):
        return df
    existing_cols = set(df.columns)

    def conform_field(field: StructField) -> Column:
        cast_value = (
            F.col(field.name) if field.name in existing_cols else F.lit(None)
        ).try_cast(field.dataType)
        default = field.metadata.get(_DEFAULT_METADATA_KEY)
        return (
            cast_value
            if default is None
            else F.coalesce(cast_value, F.lit(default).cast(field.dataType))
        )

    return df.select(*(conform_field(field).alias(field.name) for field in schema))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return conform_to_schema(
        spark.range(1).limit(0).select(),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )
