"""Keyset pagination: each page starts after the last id of the previous page instead of at a row offset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.operators.skew import with_row_number

PAGE_SIZE = 500


def build_page_index(
    df: DataFrame, id_column: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split the sorted distinct ids into pages and return each page's cursor, first and last id, and row count."""
    id_counts = (
        df.filter(col(id_column).isNotNull())
        .groupBy(col(id_column).alias("id"))
        .count()
    )
    # The last id of a full page is also emitted as the cursor for the next page.
    paged_ids = with_row_number(id_counts, ["id"], "number").selectExpr(
        f"stack(2, (number - 1) div {page_size} + 1, id, count, NULL,"
        f" if(number % {page_size} = 0, number div {page_size} + 1, NULL), NULL, NULL, id)"
        " AS (page_number, id, count, cursor)"
    )
    return (
        paged_ids.filter(col("page_number").isNotNull())
        .groupBy("page_number")
        .agg(
            F.max("cursor").alias("after_cursor"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("count").alias("row_count"),
        )
        .filter(col("row_count").isNotNull())
    )


def fetch_page(
    df: DataFrame, id_column: str, after_cursor: str | None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return all rows for the next ``page_size`` ids after a cursor. Both range bounds are pushed down to the scan."""
    key = col(id_column)
    remaining = df.filter(
        key.isNotNull() if after_cursor is None else key > after_cursor
    )
    last_id = (
        remaining.select(key)
        .distinct()
        .orderBy(key)
        .limit(page_size)
        .agg(F.max(key))
        .first()[0]
    )
    return remaining.filter(key <= last_id)
