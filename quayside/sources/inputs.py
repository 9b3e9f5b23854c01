"""Schemas and readers for the raw tables at ``<folder>/<table>.parquet`` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.storage import Storage
from quayside.sources.tables import TIMESTAMP_TYPE, to_ddl

LIVE_TABLES = ("users", "products", "orders", "order_items", "user_actions")

_SPLIT_BYTES = 128 * 2**20

INPUT_COLUMNS = {
    # Rows of the four archived CSV files, with their raw field values.
    "csv_users": {
        "line_no": "bigint",
        "user_id": "bigint",
        "birth_date": "string",
        "gender": "string",
    },
    "csv_products": {
        "line_no": "bigint",
        "product_id": "bigint",
        "name": "string",
        "price": "string",
    },
    "csv_orders": {
        "line_no": "bigint",
        "order_id": "bigint",
        "creation_time": "string",
        "product_ids": "string",
        "product_quant": "string",
    },
    "csv_user_actions": {
        "line_no": "bigint",
        "user_id": "bigint",
        "order_id": "bigint",
        "action": "string",
        "action_time": "string",
    },
    # Live database tables. Users and products are change logs, ordered by written_at.
    "src_users": {
        "user_id": "bigint",
        "birth_date": "date",
        "gender": "string",
        "reg_date": "date",
        "update_ts": TIMESTAMP_TYPE,
        "written_at": TIMESTAMP_TYPE,
    },
    "src_products": {
        "product_id": "bigint",
        "name": "string",
        "price": "int",
        "update_ts": TIMESTAMP_TYPE,
        "written_at": TIMESTAMP_TYPE,
    },
    "src_orders": {"order_id": "bigint", "creation_time": TIMESTAMP_TYPE},
    "src_order_items": {
        "order_id": "bigint",
        "product_id": "bigint",
        "product_quant": "smallint",
        "creation_time": TIMESTAMP_TYPE,
    },
    "src_user_actions": {
        "user_id": "bigint",
        "order_id": "bigint",
        "action": "string",
        "action_time": TIMESTAMP_TYPE,
        "written_at": TIMESTAMP_TYPE,
    },
    "product_id_changes": {
        "change_no": "bigint",
        "old_product_id": "bigint",
        "new_product_id": "bigint",
    },
    # Seller rating API responses, and the scheduler's log of load attempts.
    "api_sellers": {
        "response_id": "bigint",
        "job_ts": TIMESTAMP_TYPE,
        "body": "string",
    },
    "load_runs": {
        "run_no": "bigint",
        "job_ts": TIMESTAMP_TYPE,
        "started_at": TIMESTAMP_TYPE,
        "state": "string",
    },
}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_COLUMNS[table])).parquet(
        f"{folder}/{table}.parquet"
    )


def read_inputs(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, folder, table) for table in tables]


def read_live_tables(
    spark: SparkSession, folder: str, *tables: str
) -> dict[str, DataFrame]:
    """Read live database tables, keyed by unprefixed name (e.g. ``users``). Defaults to all."""
    return {
        table: read_input(spark, folder, f"src_{table}")
        for table in tables or LIVE_TABLES
    }


def read_input_repartitioned(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an expensive-to-parse table, repartitioning it if it has fewer splits than cores."""
    return repartition_if_small(read_input(spark, folder, table), folder, table)


def repartition_if_small(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Repartition ``df`` across all cores, unless its raw table already has enough input splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (
        Storage(df.sparkSession, folder).size(f"{table}.parquet") // _SPLIT_BYTES
    )
    return df.repartition(num_cores) if num_splits < num_cores else df
