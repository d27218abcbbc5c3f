"""CSV exports that round-trip losslessly and are replaced atomically."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.functions.text import as_column
from chalkline.session import get_shuffle_partitions
from chalkline.storage import SharedPath

# RFC 4180 quoting with ISO dates. Spark's defaults would trim text and escape quotes with backslashes, and
# without a fixed line separator the reader would rewrite the line breaks inside a field.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Use RawLocalFileSystem to skip the checksum layer that writes a hidden .crc sidecar for each local file.
# Bypass Hadoop's FileSystem cache so that other writes are not affected.
_NO_CRC_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_SUCCESS_MARKER = "_SUCCESS"


def safe_folder_name(label: Column | str) -> Column:
    """Convert free text to a folder name, using its MD5 hash if the text might be invalid on some filesystem."""
    return F.when(
        as_column(label).rlike(r"^[\w -]{1,100}\z"), as_column(label)
    ).otherwise(F.md5(label))


@dataclass(frozen=True)
class CsvExport:
    """A versioned CSV export: a folder of numbered versions, where the latest complete version is current.

    Each write adds a new version, so a failed run leaves the previous one current and nothing in the output
    location is ever deleted. A ``compressed`` export is written as ``.csv.gz`` files; reads accept either
    format. Disabling ``crc_files`` halves the file count on a local or mounted filesystem, but Hadoop can then
    no longer verify checksums on read. HDFS and object stores keep their own checksums either way.
    """

    folder: SharedPath
    header: bool = True
    sep: str = ","
    compressed: bool = False
    crc_files: bool = True

    def write(
        self,
        rows: DataFrame,
        split_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> None:
        """Write a new version of the export, partitioned by ``split_by``.

        With ``order_by``, each partition folder's rows are sorted when its files are read in name order. Range
        partitioning keeps the write parallel for both a single large folder and many small ones.
        """
        if order_by:
            sort_cols = [*split_by, *order_by]
            rows = rows.repartitionByRange(
                get_shuffle_partitions(rows.sparkSession), *sort_cols
            ).sortWithinPartitions(*sort_cols)
        version_dir = self.folder.next_numbered()
        writer = rows.write.options(
            **_CSV_OPTIONS, **(_GZIP_OPTIONS if self.compressed else {})
        ).partitionBy(*split_by)
        if not self.crc_files:
            writer = writer.options(**_NO_CRC_OPTIONS)
        writer.csv(str(version_dir), header=self.header, sep=self.sep)
        if not (version_dir / _SUCCESS_MARKER).exists():
            (version_dir / _SUCCESS_MARKER).write_text("")

    def current(self) -> SharedPath:
        """Return the folder of the latest version that has a ``_SUCCESS`` marker."""
        for version in reversed(self.folder.names()):
            if (self.folder / f"{version}/{_SUCCESS_MARKER}").exists():
                return self.folder / version
        raise FileNotFoundError(f"nothing has been exported to {self.folder}")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current version with an explicit schema, failing on a header mismatch or malformed value."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = self.folder.spark.read.schema(schema).options(
            **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        )
        df = reader.csv(
            str(self.current()), header=self.header, sep=self.sep, multiLine=True
        )
        return df.select(*schema.fieldNames())
