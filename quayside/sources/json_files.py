"""Read and write API responses as files. Bodies are kept as raw text, even if not valid JSON."""

from __future__ import annotations

import fnmatch
from collections.abc import Container
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, split, substring_index

from quayside.functions.times import ISO_MICROS, timestamp
from quayside.sources.inputs import INPUT_COLUMNS
from quayside.sources.storage import Storage
from quayside.sources.tables import ALL, by_day, to_ddl

# Gzip files are not splittable, so cap the number of records per file.
RESPONSES_PER_FILE = 20_000

_RESPONSE_COLUMNS = INPUT_COLUMNS["api_sellers"]
_BY_FETCH_DATE = by_day("load_date", "job_ts")
_RESPONSE_FILE_GLOB = "*.json"


def land_responses(responses_df: DataFrame, folder: str) -> None:
    """Append responses to a landing folder as gzipped JSON Lines, partitioned by fetch date.

    Responses that have already landed are skipped, so the write is idempotent.
    """
    spark = responses_df.sparkSession
    date_column = _BY_FETCH_DATE.column
    incoming_df = responses_df.select(
        *_RESPONSE_COLUMNS, expr(_BY_FETCH_DATE.expression).alias(date_column)
    )
    if Storage(spark, folder).exists(""):
        load_dates = {
            value for (value,) in incoming_df.select(date_column).distinct().collect()
        }
        existing_df = read_responses(spark, folder, load_dates)
        incoming_df = incoming_df.join(
            existing_df, ["response_id", "job_ts"], "left_anti"
        )
    writer = incoming_df.hint("rebalance", date_column).write.option(
        "timestampNTZFormat", ISO_MICROS
    )
    writer = writer.options(compression="gzip", maxRecordsPerFile=RESPONSES_PER_FILE)
    writer.mode("append").partitionBy(date_column).json(folder)


def read_responses(
    spark: SparkSession, folder: str, load_dates: Container[date] = ALL
) -> DataFrame:
    """Read the landed responses for ``load_dates`` without listing files in other partitions."""
    storage = Storage(spark, folder)
    if not storage.exists(""):
        raise FileNotFoundError(folder)
    paths = [
        storage.url(name)
        for name in storage.names("")
        if _BY_FETCH_DATE.value_of(name) in load_dates
    ]
    reader = spark.read.schema(to_ddl(_RESPONSE_COLUMNS)).option(
        "timestampNTZFormat", ISO_MICROS
    )
    return reader.json(paths, mode="FAILFAST")


def read_response_files(
    spark: SparkSession, folder: str, job_ts: datetime
) -> DataFrame:
    """Read the raw responses of one run, each saved as a ``<response_id>.json`` file."""
    files_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter=_RESPONSE_FILE_GLOB
    )
    bodies_df = files_df.select(
        col("_metadata.file_name").alias("name"), col("value").alias("body")
    )
    # Spark's readers skip zero-byte files, so recover them from the directory listing.
    file_names = "/".join(
        fnmatch.filter(Storage(spark, folder).names(""), _RESPONSE_FILE_GLOB)
    )
    listing_df = spark.range(1).select(
        explode(split(lit(file_names), "/")).alias("name")
    )
    empty_files_df = listing_df.filter("name != ''").join(
        bodies_df, "name", "left_anti"
    )
    bodies_df = bodies_df.union(empty_files_df.withColumn("body", lit("")))
    response_id = substring_index("name", ".", 1).cast("bigint")
    return bodies_df.select(
        response_id.alias("response_id"), timestamp(job_ts).alias("job_ts"), "body"
    )
