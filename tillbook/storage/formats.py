"""File formats and partitioning layouts for stored tables."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import date_format, ifnull, lit, rtrim, spark_partition_id
from pyspark.sql.types import DecimalType, StructField, TimestampNTZType

_UNDATED_PARTITION = "undated"
_KEY_SAMPLE_SIZE = 100_000
_MIN_KEYS_PER_RUN = 50
# Above this scale, small decimals may be formatted in scientific notation.
_MAX_PLAIN_NOTATION_SCALE = 6


class FileLayout(NamedTuple):
    """How rows are partitioned and clustered into files, so that an upsert rewrites few of them."""

    ranges_of: tuple[str, ...] = ()
    """Columns to range-partition by. Each file in a write covers one range."""
    months_of: str | None = None
    """Date column to partition by, with one directory per month."""

    def is_met_by(self, rows: DataFrame) -> bool:
        """Estimate from a sample whether ``rows`` is already partitioned into long key ranges."""
        if not self.ranges_of or rows.rdd.getNumPartitions() < 2:
            return False
        month = self._month() if self.months_of else lit(_UNDATED_PARTITION)
        keys_df = rows.select(month, self.ranges_of[0], spark_partition_id())
        sample_df = keys_df.sample(
            _KEY_SAMPLE_SIZE / max(rows.count(), _KEY_SAMPLE_SIZE), seed=0
        )
        sample = sample_df.toDF("month", "key", "task").toArrow()
        sample = sample.sort_by([("month", "ascending"), ("key", "ascending")])
        months = sample["month"].to_numpy()
        partition_ids = sample["task"].to_numpy()
        num_runs = (
            np.count_nonzero(
                (months[1:] != months[:-1]) | (partition_ids[1:] != partition_ids[:-1])
            )
            + 1
        )
        return (
            len(np.unique(partition_ids)) > 1
            and num_runs <= len(partition_ids) / _MIN_KEYS_PER_RUN
        )

    def writer(
        self, rows: DataFrame, in_ranges: bool = False, **partition_cols: Column
    ) -> DataFrameWriter:
        """Return a writer for ``rows`` in this layout, partitioned first by ``partition_cols``.

        Set ``in_ranges`` to skip the shuffle if the rows are already range-partitioned.
        """
        range_cols = list(self.ranges_of)
        if self.months_of:
            partition_cols["month"] = self._month()
            range_cols.insert(0, "month")
        rows = rows.withColumns(partition_cols)
        if range_cols and not in_ranges:
            rows = rows.repartitionByRange(*range_cols).sortWithinPartitions(
                *partition_cols, *self.ranges_of
            )
        elif self.months_of:
            rows = rows.sortWithinPartitions(*partition_cols, *self.ranges_of)
        return rows.write.partitionBy(*partition_cols)

    def write_empty(self, df: DataFrame, path: str, options: Mapping[str, str]) -> None:
        """Write an empty file with the columns of ``df``, so other tools can infer the schema."""
        df.limit(0).write.save(
            f"{path}/month={_UNDATED_PARTITION}" if self.months_of else path, **options
        )

    def _month(self) -> Column:
        return ifnull(date_format(self.months_of, "yyyy-MM"), lit(_UNDATED_PARTITION))


UNORDERED_LAYOUT = FileLayout()


class FileFormat(NamedTuple):
    """A Spark file format with its read and write options."""

    name: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str]
    spell: Callable[[DataFrame], DataFrame] = lambda rows: rows
    """Formats values before they are written."""


def _strip_trailing_zeros(rows: DataFrame) -> DataFrame:
    """Format decimals and timestamps as lossless strings without trailing fractional zeros."""

    def format_column(index: int, field: StructField) -> Column:
        string_col = rows[index].cast("string")
        if (
            isinstance(field.dataType, DecimalType)
            and 0 < field.dataType.scale <= _MAX_PLAIN_NOTATION_SCALE
        ):
            return rtrim(rtrim(string_col, lit("0")), lit("."))
        return (
            string_col if isinstance(field.dataType, TimestampNTZType) else rows[index]
        )

    return rows.select(
        *(format_column(*field) for field in enumerate(rows.schema))
    ).toDF(*rows.columns)


# Cap the file size because an upsert rewrites whole files.
PARQUET = FileFormat(
    "parquet", {}, {"maxRecordsPerFile": "4000000", "compression": "zstd"}
)

# RFC 4180 quoting, as used by pandas and spreadsheets. By default Spark would escape quotes with a
# backslash, trim surrounding whitespace, drop microseconds and rewrite line breaks inside a field.
CSV_QUOTE_OPTIONS = {"escape": '"'}
CSV_FIELD_WRITE_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_FILE_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
CSV = FileFormat(
    "csv",
    {
        **_CSV_FILE_OPTIONS,
        "multiLine": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    },
    # Cap the file size because multiline CSV isn't splittable, so each file is read by one task.
    {**_CSV_FILE_OPTIONS, **CSV_FIELD_WRITE_OPTIONS, "maxRecordsPerFile": "2000000"},
    _strip_trailing_zeros,
)
