"""Joins that broadcast based on measured size, and otherwise salt hot keys to handle skew."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from quayside.operators.skew import find_hot_keys, salt_column

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"

_BYTES_PER_FIELD = 16


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Broadcast join to ``dimension`` if it is small enough, otherwise use :func:`salted_join`."""
    if is_broadcastable(dimension):
        return _join(rows, broadcast(dimension), [key], how, where)
    return salted_join(rows, dimension, key, how, where)


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    where: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` with few rows per key, spreading hot keys across tasks.

    Rows with hot keys are salted, and only those keys' dimension rows are replicated per salt.
    Adaptive query execution (AQE) cannot do this when the dimension is an aggregate, as it usually
    is. The task count scales with ``rows``, so the sort size per task stays bounded.

    ``where`` is an additional join condition. Pass ``keys_from`` to detect hot keys from a
    DataFrame that is cheaper to scan than ``rows``.
    """
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, key)
    if not hot_keys:
        return _join(
            hot_keys.deal(rows, key), hot_keys.deal(dimension, key), [key], how, where
        )
    num_splits = hot_keys.pieces_of(key)
    salted_df = rows.withColumn(
        "_salt", when(hot_keys.contain(key), salt_column(rows, num_splits)).otherwise(0)
    )
    replicated_df = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_splits - 1))
    )
    keys = [key, "_salt"]
    return _join(
        hot_keys.deal(salted_df, *keys),
        hot_keys.deal(replicated_df, *keys),
        keys,
        how,
        where,
    ).drop("_salt")


def split_by_keys(
    existing_df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into rows that may share a key with ``batch`` and rows that cannot.

    Only the former need to be shuffled with the batch, and there are few of them if its keys can
    be broadcast. For a larger batch, all existing rows are treated as possible matches.
    """
    key_hash = xxhash64(*key)
    batch_keys = batch.select(
        *(col(name).cast(existing_df.schema[name].dataType) for name in key)
    )
    hashes_df = batch_keys.select(key_hash.alias("_fingerprint"))
    if not is_broadcastable(hashes_df):
        return existing_df, existing_df.limit(0)
    broadcast_df = broadcast(hashes_df)
    condition = key_hash == col("_fingerprint")
    return existing_df.join(broadcast_df, condition, "left_semi"), existing_df.join(
        broadcast_df, condition, "left_anti"
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows`` is within :func:`get_broadcast_threshold`.

    Spark greatly overestimates the size of an aggregate, and by the time AQE has runtime
    statistics, the large side of the join has already been shuffled.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    return (
        threshold > 0
        and (rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0) <= threshold
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_THRESHOLD_CONF).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = lit(_BYTES_PER_FIELD * len(rows.columns))
    for field in rows.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType) or not isinstance(
            data_type, AtomicType
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def _join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated dimension rows")
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    conditions = key_conditions if where is None else [*key_conditions, where]
    return rows.join(dimension.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
