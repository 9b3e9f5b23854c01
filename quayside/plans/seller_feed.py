"""Load landed seller feed responses into nested staging, then flatten them into a ratings table.

A response is rejected entirely if its body is not a single valid JSON array. Otherwise each element
is validated independently, so an invalid record does not affect the rest of the response.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from quayside.functions.json_values import (
    parse_json_array,
    parse_json_fraction,
    parse_json_integer,
)
from quayside.operators.latest import get_latest_range_partitioned
from quayside.operators.rules import REASON, first_failure_reason
from quayside.plans.merge import upsert
from quayside.plans.runs import STAMP, DateRanges
from quayside.runtime import ALLOW_DUPLICATE_JSON_KEYS, cached
from quayside.shop import SELLER_STATUSES
from quayside.sources.json_files import read_responses
from quayside.sources.tables import (
    ALL,
    BY_LOAD_DATE,
    TIMESTAMP_TYPE,
    Table,
    by_day,
    overwrite,
)
from quayside.sources.warehouse import Warehouse

RISK_TYPE = "decimal(9,4)"

STAGED_RESPONSES = Table(
    "stage/sellers",
    {
        "response_id": "bigint",
        "seller_info": f"array<struct<seller_id:bigint,status:string,risk_score:{RISK_TYPE}>>",
        "records_rejected": "int",
        STAMP: TIMESTAMP_TYPE,
        "load_date": "date",
    },
    BY_LOAD_DATE,
)
REJECTS = Table(
    "quarantine/sellers",
    {
        "response_id": "bigint",
        "record_no": "int",
        "job_ts": TIMESTAMP_TYPE,
        REASON: "string",
        "raw_text": "string",
    },
    by_day("load_date", "job_ts"),
)
SELLERS = Table(
    "target/sellers",
    {
        "seller_id": "bigint",
        "seller_status": "string",
        "risk_score": RISK_TYPE,
        STAMP: TIMESTAMP_TYPE,
    },
    BY_LOAD_DATE,
    key=("seller_id", STAMP),
)

# Ordering used to deduplicate a seller's records within a run; the highest value is kept.
RECORD_PRECEDENCE = ("response_id", "position")

_RAW_RECORD_SCHEMA = "struct<seller_id:variant,status:string,risk_score:variant>"


def load_feed(
    warehouse: Warehouse, landing_folder: str, days: DateRanges = ALL
) -> None:
    """Load the responses that landed for ``days``. Reloading a day is idempotent."""
    load_responses(
        warehouse, read_responses(warehouse.spark, landing_folder, days), days
    )


def load_responses(
    warehouse: Warehouse, responses: DataFrame, days: DateRanges
) -> None:
    """Stage all responses for ``days``, then upsert their records into the target."""
    warehouse.create(STAGED_RESPONSES, REJECTS, SELLERS)
    stage_responses(warehouse, responses, days)
    staged = warehouse.read(STAGED_RESPONSES, days)
    range_columns = () if warehouse.partitions(SELLERS) else (STAMP, "seller_id")
    change = upsert(warehouse, SELLERS, get_latest_ratings(staged, range_columns))
    warehouse.publish(replace(change, laid_out=bool(range_columns)))


def stage_responses(
    warehouse: Warehouse, responses: DataFrame, days: DateRanges
) -> None:
    """Overwrite the staging and quarantine partitions for ``days``."""
    with cached(parse(responses)) as parsed:
        warehouse.publish(
            overwrite(STAGED_RESPONSES, nest_records(parsed), days),
            overwrite(REJECTS, extract_rejects(parsed), days),
        )


def validate_responses(
    warehouse: Warehouse, responses: DataFrame, days: DateRanges
) -> None:
    """Dry-run the staging step, writing only the rejected bodies and records to quarantine."""
    warehouse.publish(overwrite(REJECTS, extract_rejects(parse(responses)), days))


def parse(responses: DataFrame) -> DataFrame:
    """Parse each body into a ``records`` column. Malformed bodies and invalid fields become null.

    Enables duplicate JSON keys for the whole session, because Spark has no per-call option for it.
    """
    responses.sparkSession.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
    elements = parse_json_array(col("body"), _RAW_RECORD_SCHEMA)
    return responses.withColumn("records", transform(elements, _parse_record))


def nest_records(parsed: DataFrame) -> DataFrame:
    """Return one staging row per valid response, with its valid records in their original order."""
    # Use a generator to drop rows: a filter would be pushed down and parse the JSON twice.
    non_null_records = explode(array_compact(array("records"))).alias("records")
    valid_responses = parsed.select(
        "response_id", col("job_ts").alias(STAMP), non_null_records
    )
    valid_records = F.filter(
        "records", lambda record: _rejection_reason(record).isNull()
    )
    return valid_responses.withColumn("seller_info", valid_records).select(
        "response_id",
        "seller_info",
        (size("records") - size("seller_info")).alias("records_rejected"),
        STAMP,
    )


def extract_rejects(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid record (numbered from 1) or malformed body (record 0)."""

    def build_reject(record_no: Column, reason: Column, text: Column) -> Column:
        return struct(
            record_no.alias("record_no"), reason.alias(REASON), text.alias("raw_text")
        )

    def reject_if_invalid(element: Column, index: Column) -> Column:
        reason = _rejection_reason(get("records", index))
        return when(
            reason.isNotNull(), build_reject(index + 1, reason, to_json(element))
        )

    body = col("body")
    # Re-parse a body only when it has an invalid record, to recover that record's raw text.
    has_invalid_record = exists(
        "records", lambda record: _rejection_reason(record).isNotNull()
    )
    rejects = when(
        col("records").isNull(), array(build_reject(lit(0), lit("bad_body"), body))
    ).when(
        has_invalid_record,
        array_compact(transform(parse_json_array(body), reject_if_invalid)),
    )
    return parsed.select("response_id", "job_ts", inline(rejects)).select(
        *REJECTS.columns
    )


def explode_records(staged: DataFrame) -> DataFrame:
    """Return one row per staged record, with its ``position`` in the response."""
    exploded = staged.select("*", posexplode("seller_info").alias("position", "record"))
    return exploded.select(
        "record.seller_id",
        col("record.status").alias("seller_status"),
        "record.risk_score",
        STAMP,
        *RECORD_PRECEDENCE,
    )


def get_latest_ratings(
    staged: DataFrame, range_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one rating per seller and run, keeping the last record of the latest response."""
    latest = get_latest_range_partitioned(
        explode_records(staged), SELLERS.key, RECORD_PRECEDENCE, range_columns
    )
    return latest.select(*SELLERS.columns)


def _parse_record(element: Column) -> Column:
    return struct(
        parse_json_integer(element["seller_id"]).alias("seller_id"),
        when(element["status"].isin(*SELLER_STATUSES), element["status"]).alias(
            "status"
        ),
        parse_json_fraction(element["risk_score"], RISK_TYPE).alias("risk_score"),
    )


def _rejection_reason(record: Column) -> Column:
    return first_failure_reason(
        bad_seller_id=coalesce(record["seller_id"] < 0, lit(True)),
        bad_status=record["status"].isNull(),
        bad_risk_score=record["risk_score"].isNull(),
    )
