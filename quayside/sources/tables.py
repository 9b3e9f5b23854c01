"""Table definitions, partitioning schemes and write operations (append, overwrite, drop)."""

from __future__ import annotations

from collections.abc import Container, Mapping, Sized
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

TIMESTAMP_TYPE = "timestamp_ntz"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_IDS_PER_RANGE = 65_536
_MAX_ID_RANGES = 1024


class _UniversalContainer:
    def __contains__(self, value: object) -> bool:
        return True


ALL: Container = _UniversalContainer()


@dataclass(frozen=True)
class Partitioning:
    """A partition column of type ``date`` or ``bigint`` and the SQL that derives it on write."""

    column: str
    type: str
    expression: str

    def value_of(self, folder: str) -> date | int | None:
        raw_value = folder.rpartition("=")[2]
        if raw_value == _NULL_PARTITION:
            return None
        return date.fromisoformat(raw_value) if self.type == "date" else int(raw_value)


def by_day(partition_column: str, time_column: str) -> Partitioning:
    """Partition by the calendar date of ``time_column``."""
    return Partitioning(partition_column, "date", f"to_date({time_column})")


def by_id_range(id_column: str) -> Partitioning:
    """Partition by ID range so that new IDs touch few partitions. Uses at most 1024 partitions."""
    expression = f"pmod({id_column} div {_IDS_PER_RANGE}, {_MAX_ID_RANGES})"
    return Partitioning("id_range", "bigint", expression)


BY_LOAD_DATE = by_day("load_date", "insertion_ts")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Readers see the partition column only if ``columns`` lists it.

    Among rows with the same ``key``, the one with the highest ``order`` values takes precedence.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @classmethod
    def declared_as(cls, name: str, declaration: Mapping[str, Any]) -> Table:
        partitioning = declaration["partitioning"]
        key = tuple(declaration["key"])
        order = tuple(declaration["order"])
        return cls(
            name,
            declaration["columns"],
            partitioning and Partitioning(**partitioning),
            key,
            order,
        )

    @property
    def layer(self) -> str:
        return self.name.rpartition("/")[0]

    @property
    def short_name(self) -> str:
        return self.name.rpartition("/")[2]

    @property
    def declaration(self) -> dict[str, Any]:
        return {
            "columns": dict(self.columns),
            "partitioning": self.partitioning and asdict(self.partitioning),
            "key": list(self.key),
            "order": list(self.order),
        }

    @property
    def stored_columns(self) -> dict[str, str]:
        partitioning = self.partitioning
        return {
            **self.columns,
            **({partitioning.column: partitioning.type} if partitioning else {}),
        }

    def with_columns(self, columns: Mapping[str, str]) -> Table:
        """Return a copy of the table with any new ``columns`` added to its schema."""
        new_columns = {
            name: type_ for name, type_ in columns.items() if name not in self.columns
        }
        return replace(self, columns={**self.columns, **new_columns})

    def filled(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as typed nulls."""
        missing_columns = {
            name: type_
            for name, type_ in self.columns.items()
            if name not in df.columns
        }
        null_columns = {
            name: lit(None).cast(type_) for name, type_ in missing_columns.items()
        }
        return df.withColumns(null_columns) if null_columns else df

    def partition_value(self) -> Column:
        """Return the partition expression, or a null literal if the table is unpartitioned."""
        return expr(self.partitioning.expression) if self.partitioning else lit(None)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Derive the partition column and cast ``df`` to the stored schema by column name."""
        if self.partitioning:
            df = df.withColumn(self.partitioning.column, self.partition_value())
        columns = self.stored_columns.items()
        return df.selectExpr(
            *(f"CAST(`{name}` AS {type_}) `{name}`" for name, type_ in columns)
        )

    def partition_of(self, folder: str) -> date | int | None:
        return self.partitioning.value_of(folder) if self.partitioning else None


@dataclass(frozen=True)
class TableChange:
    """New rows for a table, and the partitions that they replace.

    ``carried_over`` holds existing rows to retain in those partitions. They are already colocated,
    so they are written without a shuffle. ``persisted`` is unpersisted after the write.
    ``laid_out`` means ``rows`` is already range-partitioned by partition value and needs no shuffle.
    """

    table: Table
    rows: DataFrame | None = None
    replaces: Container | None = None
    carried_over: DataFrame | None = None
    persisted: DataFrame | None = None
    laid_out: bool = False

    @property
    def fills_one_partition(self) -> bool:
        """Whether exactly one partition is replaced, as in a daily run, so no shuffle is needed."""
        return isinstance(self.replaces, Sized) and len(self.replaces) == 1


def append(table: Table, df: DataFrame) -> TableChange:
    """Return a change that appends ``df`` to the table."""
    return TableChange(table, df)


def overwrite(table: Table, df: DataFrame, partitions: Container = ALL) -> TableChange:
    """Return a change that overwrites ``partitions``, including those with no rows in ``df``."""
    return TableChange(table, df, partitions)


def drop(table: Table, partitions: Container) -> TableChange:
    """Return a change that drops ``partitions``. Their files remain until they are cleaned up."""
    return TableChange(table, None, partitions)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {type_}" for name, type_ in columns.items())
