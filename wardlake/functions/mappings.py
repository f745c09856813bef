"""Small static lookup tables expressed as map literals to avoid a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    map_column = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_column, key)
