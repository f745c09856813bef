"""Column expressions shared by several operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct

from wardlake.frames import alias_columns

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that they cannot collide with the added working columns."""
    return df.select(struct("*").alias("row"), *alias_columns(working_columns))


def unwrap_rows(
    df: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``wrap_rows``, in order. ``outputs`` replace same-named columns or are appended."""
    output_columns = {
        name.lower(): column.alias(name) for name, column in (outputs or {}).items()
    }
    row_columns = [
        output_columns.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_columns, *output_columns.values())
