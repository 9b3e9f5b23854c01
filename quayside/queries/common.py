"""Default dates and setup helpers shared by the queries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.times import DAY, timestamp
from quayside.plans import daily
from quayside.plans.staging import WRITTEN_AT
from quayside.runtime import new_scratch_path
from quayside.sources.inputs import read_input, read_live_tables
from quayside.sources.json_files import land_responses
from quayside.sources.warehouse import Warehouse

# The date range of the live source, and the daily runs that load it.
FIRST_DAY = date(2022, 9, 1)
LAST_DAY = date(2022, 10, 12)
FIRST_RUN = datetime(2022, 9, 2)
LAST_RUN = datetime(2022, 10, 13)

# Rows written before this cutoff are treated as already loaded; the rest form the catch-up batch.
CATCH_UP_FROM = datetime(2022, 10, 1)


def build_loaded_warehouse(
    spark: SparkSession, folder: str, *tables: str, step: timedelta = DAY
) -> Warehouse:
    """Create a scratch warehouse and backfill the given live ``tables`` (all five by default)."""
    warehouse = Warehouse.scratch(spark)
    daily.backfill_all(
        warehouse, read_live_tables(spark, folder, *tables), LAST_RUN, step
    )
    return warehouse


def land_seller_feed(spark: SparkSession, folder: str) -> str:
    """Write all seller responses as JSON files to a new landing folder and return its path."""
    landing_path = new_scratch_path(spark, "responses")
    land_responses(read_input(spark, folder, "api_sellers"), landing_path)
    return landing_path


def split_at_time(
    df: DataFrame, cutoff: datetime, time_column: str = WRITTEN_AT
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two batches: rows before ``cutoff``, and rows at or after it."""
    is_before_cutoff = col(time_column) < timestamp(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
