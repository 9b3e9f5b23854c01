"""Read and write relational database tables over JDBC.

Timestamps are transferred as strings. JDBC timestamps are converted through the JVM time zone,
which shifts their values with some databases.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quayside.functions.times import SECOND
from quayside.runtime import is_local_mode, new_scratch_path
from quayside.sources.tables import TIMESTAMP_TYPE

CONFIG_PREFIX = "spark.quayside.database."
BATCH_SIZE = 1000
MAX_APPEND_ATTEMPTS = 3

_DERBY_URL_PREFIX = "jdbc:derby:"
_TIMESTAMP_TEXT_TYPE = "VARCHAR(29)"
_WINDOW_TIME_COLUMN = "window_time"

log = logging.getLogger(__name__)


def create_embedded_db_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL of a new embedded Derby database, for testing without a server.

    Returns ``None`` on a cluster, where executors in other processes could not access it.
    """
    if not is_local_mode(spark):
        return None
    db_path = urlparse(new_scratch_path(spark, "database")).path
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    return f"{_DERBY_URL_PREFIX}{db_path};create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, connection properties and a per-job connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> Database:
        """Create a client for the database configured in ``spark.quayside.database.url``.

        ``spark.quayside.database.connections`` sets the connection limit. Any other setting with
        this prefix, such as ``user`` or ``password``, is passed on as a connection property.
        """
        settings = {
            name.removeprefix(CONFIG_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(CONFIG_PREFIX)
        }
        if not (url := settings.pop("url", default_url)):
            raise ValueError(
                f"Set {CONFIG_PREFIX}url to the JDBC address of the database"
            )
        max_connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, max_connections)

    @staticmethod
    def new_name(prefix: str) -> str:
        """Generate a unique table name with the given prefix."""
        return f"{prefix}_{uuid.uuid4().hex[:12]}"

    def read(self, table: str, time_col: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on ``time_col``."""
        source_col = self._quote(time_col)
        window_col = self._quote(_WINDOW_TIME_COLUMN)
        min_expr = self._as_text(f"MIN({source_col})")
        max_expr = self._as_text(f"MAX({source_col})")
        bounds_query = (
            f"(SELECT {min_expr} AS earliest, {max_expr} AS latest FROM {table}) t"
        )
        earliest, latest = self._reader().jdbc(self.url, bounds_query).first()
        if earliest is None:
            return self._read(table, time_col)
        bounds = self._cuts(
            datetime.fromisoformat(earliest), datetime.fromisoformat(latest)
        )
        # The outer partitions are unbounded, so an inexact or stale min/max cannot drop rows.
        first_predicate = (
            f"{window_col} < {self._literal(bounds[0])} OR {window_col} IS NULL"
        )
        last_predicate = f"{window_col} >= {self._literal(bounds[-1])}"
        return self._read(
            table, time_col, [first_predicate, *self._between(bounds), last_predicate]
        )

    def read_windows(
        self, table: str, time_col: str, windows: Sequence[tuple[datetime, datetime]]
    ) -> DataFrame:
        """Read rows whose ``time_col`` is in the half-open windows, using predicate pushdown."""
        predicates = [
            pred
            for start, end in windows
            for pred in self._between([*self._cuts(start, end), end])
        ]
        return self._read(table, time_col, predicates or ["1 = 0"])

    def create(self, table: str, template_df: DataFrame) -> None:
        """Create a table with the schema of ``template_df`` if it does not exist."""
        self._write(template_df.limit(0), table, "ignore")

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append ``df`` to a table by column name, creating the table if needed."""
        self.append_together({table: df})

    def append_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically append rows to multiple tables.

        Tasks write their rows in batches to staging tables. A single transaction then copies them
        to the targets in the given order, so list parent tables before their children. If a task
        commits twice, for example after executor loss, the row counts will not match; the
        transaction is then rolled back and the write is retried.
        """
        for table, df in tables.items():
            self.create(table, df)
        expected_counts = [df.count() for df in tables.values()]
        for _ in range(MAX_APPEND_ATTEMPTS):
            with self._sent(tables) as statements, self._transaction() as connection:
                inserted_counts = [
                    connection.createStatement().executeLargeUpdate(sql)
                    for sql in statements
                ]
                if inserted_counts == expected_counts:
                    connection.commit()
                    return
            log.warning(
                "%s rows arrived for %s instead of %s",
                inserted_counts,
                list(tables),
                expected_counts,
            )
        raise RuntimeError(
            f"The rows for {list(tables)} did not arrive whole; none was added"
        )

    @contextmanager
    def _sent(self, tables: Mapping[str, DataFrame]) -> Iterator[list[str]]:
        """Load a temporary staging table per target and yield the INSERTs that copy from them."""
        staging_tables, statements = [], []
        try:
            for table, df in tables.items():
                time_cols = [
                    name for name, dtype in df.dtypes if dtype == TIMESTAMP_TYPE
                ]
                # Encode null timestamps as "": some databases reject Spark's JDBC type for that null.
                casts = {
                    name: coalesce(col(name).cast("string"), lit(""))
                    for name in time_cols
                }
                encoded_df, staging_table = df.withColumns(casts), self.new_name(table)
                self._write(
                    encoded_df.limit(0), staging_table, "errorifexists", time_cols
                )
                staging_tables.append(staging_table)
                self._write(encoded_df, staging_table, "append")
                statements.append(self._copy_statement(staging_table, table, df))
            yield statements
        finally:
            with self._transaction() as connection:
                for staging_table in staging_tables:
                    connection.createStatement().execute(f"DROP TABLE {staging_table}")
                connection.commit()

    def _copy_statement(self, work: str, table: str, df: DataFrame) -> str:
        columns = {self._quote(name): dtype for name, dtype in df.dtypes}
        select_exprs = (
            self._as_time(f"NULLIF({name}, '')") if dtype == TIMESTAMP_TYPE else name
            for name, dtype in columns.items()
        )
        return f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(select_exprs)} FROM {work}"

    def _read(
        self, table: str, time_col: str, predicates: list[str] | None = None
    ) -> DataFrame:
        dtypes = dict(self._reader().jdbc(self.url, table).dtypes)
        columns = {self._quote(name): dtype for name, dtype in dtypes.items()}
        select_exprs = [
            f"{self._as_text(name)} AS {name}" if dtype == TIMESTAMP_TYPE else name
            for name, dtype in columns.items()
        ]
        select_exprs.append(
            f"{self._quote(time_col)} AS {self._quote(_WINDOW_TIME_COLUMN)}"
        )
        query = f"(SELECT {', '.join(select_exprs)} FROM {table}) t"
        raw_df = self._reader().jdbc(self.url, query, predicates=predicates)
        typed_df = raw_df.select(
            *(col(name).cast(dtype) for name, dtype in dtypes.items())
        )
        return typed_df.coalesce(self.connections)

    def _reader(self) -> DataFrameReader:
        options = {
            "preferTimestampNTZ": True,
            "fetchsize": BATCH_SIZE,
            **self.properties,
        }
        return self.spark.read.options(**options)

    def _write(
        self, df: DataFrame, table: str, mode: str, time_cols: Sequence[str] = ()
    ) -> None:
        writer = df.write.options(
            batchsize=BATCH_SIZE,
            numPartitions=self.connections,
            preferTimestampNTZ=True,
            **self.properties,
        )
        if time_cols:
            column_types = ", ".join(
                f"`{name}` {_TIMESTAMP_TEXT_TYPE}" for name in time_cols
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, mode)

    def _cuts(self, start: datetime, end: datetime) -> list[datetime]:
        """Return evenly spaced partition lower bounds for a range, at most one per connection."""
        seconds = (end - start) // SECOND
        offsets = {seconds * i // self.connections for i in range(self.connections)}
        return [start + offset * SECOND for offset in sorted(offsets)]

    def _between(self, bounds: Sequence[datetime]) -> list[str]:
        window_col = self._quote(_WINDOW_TIME_COLUMN)
        literals = map(self._literal, bounds)
        return [
            f"{window_col} >= {lower} AND {window_col} < {upper}"
            for lower, upper in pairwise(literals)
        ]

    def _literal(self, timestamp: datetime) -> str:
        return self._as_time(f"'{timestamp.isoformat(sep=' ')}'")

    def _as_time(self, expr: str) -> str:
        # Derby's CAST applies the JVM time zone, but its TIMESTAMP function does not.
        return (
            f"TIMESTAMP({expr})"
            if self.url.startswith(_DERBY_URL_PREFIX)
            else f"CAST({expr} AS TIMESTAMP)"
        )

    def _as_text(self, expr: str) -> str:
        string_expr = f"CAST({expr} AS {_TIMESTAMP_TEXT_TYPE})"
        if not self.url.startswith(_DERBY_URL_PREFIX):
            return string_expr
        # Derby applies the JVM time zone when formatting a timestamp, but not its date or time part.
        date_expr = f"CAST(DATE({expr}) AS CHAR(10))"
        time_expr = f"CAST(TIME({expr}) AS CHAR(8))"
        return f"{date_expr} || ' ' || {time_expr} || SUBSTR({string_expr}, 20)"

    def _quote(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a connection whose transaction is rolled back unless the caller commits it."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
