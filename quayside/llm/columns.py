"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    # translate() is several times slower than lower(), which is equivalent for ASCII-only text.
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def source_key(column: str = "source") -> Column:
    """Encode a source name as a non-null key that sorts by code point, with null sources last."""
    return coalesce(concat(lit("+"), col(column).cast("string")), lit("-"))


def encode_source_key(source: str | None) -> str:
    """Encode a source name in Python, matching :func:`source_key`."""
    return "-" if source is None else f"+{source}"


def carried() -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("carried")


def unpack_carried(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Unpack the :func:`carried` struct and add ``results``, replacing columns of the same name."""
    names = rows.schema["carried"].dataType.names
    fields = {name: col("carried").getField(name) for name in names}
    columns = {
        name.lower() if name.lower() in results else name: fields[name]
        for name in names
    }
    return rows.select(
        *(value.alias(name) for name, value in (columns | results).items())
    )
