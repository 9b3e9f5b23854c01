"""Lossless reading and writing of UTF-8 CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when

from quayside.functions.archive_text import missing_as_null
from quayside.operators.numbering import add_row_numbers
from quayside.sources.storage import Storage
from quayside.sources.tables import to_ddl

LINE_NO = "line_no"

# Multiline CSV files are not splittable, so limit the size of each file.
ROWS_PER_FILE = 2_000_000
BYTES_PER_TASK = 128 * 2**20

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Used as nullValue so that only missing fields become null. Spark's default also nulls "".
_MISSING_FIELD_SENTINEL = uuid.uuid4().hex


@dataclass(frozen=True)
class CsvLayout:
    """Format options that vary between deliveries. The defaults match :func:`write_csv` output.

    Files that are not ``numbered`` have no ``line_no`` field. Their rows are numbered from 1
    across all files in a directory, in filename order. Unless fields may contain ``line_breaks``,
    files of any size can be split across tasks; ``None`` defers to each archive file's setting.
    """

    numbered: bool = True
    line_breaks: bool | None = True


AS_LANDED = CsvLayout()


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new directory of CSV files."""
    rows.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    layout: CsvLayout = AS_LANDED,
) -> DataFrame:
    """Read a CSV file or directory. A header mismatch or malformed row fails the job."""
    fields = {
        name: dtype
        for name, dtype in schema.items()
        if layout.numbered or name != LINE_NO
    }
    reader = spark.read.schema(to_ddl(dict.fromkeys(fields, "string"))).options(
        **_DIALECT,
        multiLine=bool(layout.line_breaks),
        mode="FAILFAST",
        enforceSchema=False,
    )
    raw_df = reader.csv(path, nullValue=_MISSING_FIELD_SENTINEL)
    df = raw_df.withColumns(
        {n: _cast_or_fail(n, t) for n, t in fields.items() if t != "string"}
    )
    if not layout.numbered:
        split_key = format_string(
            "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
        )
        df = add_row_numbers(df, split_key, LINE_NO)
    if layout.line_breaks:
        # Each multiline file is parsed by one task, so repartition to parallelise downstream work.
        num_partitions = Storage(spark, path).size("") // BYTES_PER_TASK
        if num_partitions > 1 and num_partitions > len(raw_df.inputFiles()):
            df = df.repartition(num_partitions, LINE_NO)
    return df.select(*schema)


def _cast_or_fail(name: str, dtype: str) -> Column:
    value = missing_as_null(col(name))
    error_message = format_string(
        f"%s: {name} is no {dtype}: %s", "_metadata.file_path", value
    )
    return coalesce(
        value.try_cast(dtype), when(value.isNotNull(), raise_error(error_message))
    )
