"""Cleaning the landed tables once for all the reports of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.stacking import count_table_rows
from chalkline.records import Records
from chalkline.records.keys import YEAR
from chalkline.records.landed import SOURCE_FILE, STORED_RECORDS
from chalkline.session import ConcurrentActions
from chalkline.sinks.tables import Table
from chalkline.storage import SharedPath, resolve_output_folder


def store_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the commonly used cleaned records, partitioned by year, and return each table's row count.

    ``output_dir`` must be new. Any job can then use it as its ``input_dir`` and read typed columns for only
    the years it needs, instead of parsing the landed tables and shuffling to deduplicate them again.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if (output_path / SOURCE_FILE).exists():
        raise FileExistsError(f"{output_path} holds stored records already")
    records = Records(spark, input_dir, strict=True)

    def write_table(name: str) -> DataFrame:
        df = getattr(records, name)
        table = Table(output_path / name, YEAR if YEAR in df.columns else None)
        table.replace(df)
        return table.read()

    with ConcurrentActions(spark) as actions:
        futures = {name: actions.start(write_table, name) for name in STORED_RECORDS}
    with (output_path / SOURCE_FILE).drafted() as temp_path:
        temp_path.write_text(str(SharedPath(spark, records.landing.folder)))
    return count_table_rows({name: future.result() for name, future in futures.items()})
