"""Queries that load the seller feed and analyse its ratings.

A valid record has a non-negative integer ``seller_id``, a known ``status`` and a ``risk_score``
between 0 and 1, which is rounded to four decimals. Duplicate ratings of a seller within a run are
resolved by keeping the most recently fetched record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.marts import sellers
from quayside.plans import seller_feed
from quayside.queries.common import land_seller_feed
from quayside.runtime import materialise
from quayside.sources.inputs import read_input_repartitioned
from quayside.sources.tables import ALL
from quayside.sources.warehouse import Warehouse


def seller_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed responses through nested staging into the flat ratings table.

    Returns one row per seller and run. Invalid response bodies and records are quarantined.
    """
    warehouse = Warehouse.scratch(spark)
    seller_feed.load_feed(warehouse, land_seller_feed(spark, folder))
    return warehouse.read(seller_feed.SELLERS)


def seller_feed_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each valid response as one nested row.

    ``seller_info`` holds the valid records in source order; ``records_rejected`` counts the rest.
    """
    warehouse = Warehouse.scratch(spark)
    seller_feed.stage_responses(warehouse, _read_responses(spark, folder), ALL)
    return warehouse.read(seller_feed.STAGED_RESPONSES)


def seller_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rejected response and record with its rejection reason.

    Record numbers start at 1; 0 denotes an entire response body. The quarantine table also stores
    the raw text.
    """
    warehouse = Warehouse.scratch(spark)
    seller_feed.validate_responses(warehouse, _read_responses(spark, folder), ALL)
    return warehouse.read(seller_feed.REJECTS).drop("raw_text")


def seller_current_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's latest status and risk score, with the span of its ratings.

    A seller is ``stale`` if it has no rating in the latest run.
    """
    return sellers.current_risk(materialise(_read_ratings(spark, folder)))


def seller_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each seller's status was unchanged."""
    return sellers.status_history(_read_ratings(spark, folder))


def seller_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare consecutive runs for added or removed sellers, status changes and risk jumps.

    A jump is a change of 0.2 or more. Runs with no ratings are skipped.
    """
    return sellers.snapshot_changes(materialise(_read_ratings(spark, folder)))


def seller_risk_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the distribution of seller risk scores per run and status.

    For even counts, the median is the lower middle score. Scores of 0.8 or more are high risk.
    """
    return sellers.risk_per_run(_read_ratings(spark, folder))


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_input_repartitioned(spark, folder, "api_sellers")


def _read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return seller_feed.get_latest_ratings(
        seller_feed.nest_records(seller_feed.parse(_read_responses(spark, folder)))
    )
