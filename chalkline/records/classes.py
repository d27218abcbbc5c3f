"""The class dimension table: class sections with their grade, branch and fee structure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ClassSections:
    """Left-join lookups against the class table. Rows with an unknown class get nulls in the added columns."""

    def __init__(self, table: DataFrame):
        self.table = table

    def by_label(self, df: DataFrame) -> DataFrame:
        """Add ``class_no`` by joining on ``class_label``."""
        class_numbers_df = self.table.groupBy("class_label").agg(
            F.min("class_no").alias("class_no")
        )
        return df.join(class_numbers_df, "class_label", "left")

    def with_details(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given class table columns by joining on ``class_no``."""
        return df.join(self.table.select("class_no", *columns), "class_no", "left")
